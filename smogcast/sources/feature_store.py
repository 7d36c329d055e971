"""Feature store with versioned tables and views, and a CSV fallback for read failures."""

import json
import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from smogcast.functions.numbers import normalize_nans
from smogcast.operators.series import distinct_rows
from smogcast.schema import KEY, OBSERVATION_DDL, VALUE_COLUMNS
from smogcast.sources.keyed_table import KeyedTable, period_partition_expr
from smogcast.sources.storage import Location

log = logging.getLogger(__name__)


class Definition(NamedTuple):
    """Metadata for a table, or a view that selects `columns` from a version of the `source` table."""

    name: str
    version: int = 1
    description: str = ""
    source: str | None = None
    source_version: int = 1
    columns: tuple[str, ...] = (*KEY, *VALUE_COLUMNS)
    key: tuple[str, ...] = tuple(KEY)
    event_time: str = "ts"


# The default feature table and its view.
TABLE = Definition(
    "aqi_features", 1, "AQI features - weather, pollutants, time-based features"
)
VIEW = Definition(
    "aqi_feature_view", 1, "AQI feature view - all raw features", TABLE.name
)


class FeatureTable:
    """A named, versioned table with one observation per station and wall-clock time.

    Rows from the live stream store their `live_seq`, so a late-arriving older row cannot
    overwrite a correction.
    """

    def __init__(
        self, store_dir: Location, name: str = TABLE.name, version: int = TABLE.version
    ):
        ddl = f"{OBSERVATION_DDL}, live_seq bigint"
        self.table = KeyedTable(
            store_dir / f"{name}_v{version}",
            ddl,
            KEY,
            sequence="live_seq",
            is_series=True,
        )

    def exists(self) -> bool:
        return self.table.exists()

    def open(
        self, load_initial: Callable[[], DataFrame], period: str = "month"
    ) -> "FeatureTable":
        """Open the table for writing. If missing, create it from deduplicated `load_initial` rows."""
        deduplicate = partial(distinct_rows, gather_by="part")
        self.table.open(
            period_partition_expr("ts", period),
            lambda: _with_null_live_seq(normalize_nans(load_initial())),
            deduplicate,
        )
        return self

    def read(self) -> DataFrame:
        """Return the current snapshot of all observations."""
        return self.table.read().drop("live_seq")

    def upsert(self, observations_df: DataFrame, order: str | None = None) -> None:
        """Upsert observations by key, replacing matched rows in full.

        For duplicate keys in the input, the row with the highest value in the `order` column is kept.
        """
        self.table.upsert(_with_null_live_seq(observations_df), order=order)

    def upsert_live(self, readings_df: DataFrame) -> None:
        """Upsert live readings, except where the stored row has a higher `seq`."""
        self.table.upsert(readings_df.withColumn("live_seq", col("seq")))


def _with_null_live_seq(observations_df: DataFrame) -> DataFrame:
    return observations_df.withColumn("live_seq", lit(None).cast("bigint"))


class FeatureStore:
    """A directory of feature tables. Definitions are stored as files, so any session can read them."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._catalog = folder / "definitions"

    def _load(self, file_name: str) -> Definition | None:
        """Load a definition, or return None if its file is missing or partially written."""
        file = self._catalog / file_name
        text = file.read_text() if file.exists() else ""
        return Definition(**json.loads(text)) if text.endswith("\n") else None

    def find(self, name: str, version: int = 1) -> Definition | None:
        return self._load(f"{name}_v{version}.json")

    def definitions(self) -> list[Definition]:
        return list(filter(None, map(self._load, sorted(self._catalog.names()))))

    def define(self, definition: Definition) -> None:
        """Register a table or view, unless that name and version already exist."""
        if not self.find(definition.name, definition.version):
            file = self._catalog / f"{definition.name}_v{definition.version}.json"
            file.write_text(json.dumps(definition._asdict()) + "\n")

    def open_table(
        self,
        definition: Definition,
        load_initial: Callable[[], DataFrame],
        period: str = "month",
    ) -> FeatureTable:
        """Open a table for writing, creating it from `load_initial` only if it doesn't exist."""
        table = FeatureTable(self.folder, definition.name, definition.version)
        table.open(load_initial, period)
        self.define(definition)
        return table

    def read(self, name: str = VIEW.name, version: int = VIEW.version) -> DataFrame:
        """Return the current snapshot of a table or view."""
        definition = self.find(name, version)
        if not definition:
            raise LookupError(f"{self.folder.path} has no version {version} of {name}")
        if definition.source:
            return self.read(definition.source, definition.source_version).select(
                definition.columns
            )
        return FeatureTable(self.folder, name, version).read()

    def describe(self) -> DataFrame:
        """Return metadata, row count and non-null count for each column of every table and view."""
        return reduce(DataFrame.union, map(self._describe, self.definitions()))

    def _describe(self, definition: Definition) -> DataFrame:
        column_stats = [
            struct(
                lit(definition.name).alias("object_name"),
                lit(definition.version).alias("version"),
                lit(name).alias("column_name"),
                lit("view" if definition.source else "table").alias("object_kind"),
                lit(definition.description).alias("description"),
                lit(definition.source).cast("string").alias("source_name"),
                lit(index).alias("column_no"),
                lit(name in definition.key).alias("is_key"),
                lit(name == definition.event_time).alias("is_event_time"),
                count("*").alias("n_rows"),
                count(name).alias("n_present"),
            )
            for index, name in enumerate(definition.columns)
        ]
        stats_df = self.read(definition.name, definition.version).agg(
            array(column_stats).alias("all")
        )
        return stats_df.select(inline("all"))


class LoadResult(NamedTuple):
    """Loaded observations, their source (`store` or `csv`) and the error behind any fallback."""

    rows: DataFrame
    source: str
    failure: str | None = None


def load_with_fallback(
    read_store: Callable[[], DataFrame], read_csv: Callable[[], DataFrame]
) -> LoadResult:
    """Load from the feature table, falling back to the training CSV if the table can't be read.

    The table is probed by reading one row. A failure later in a job still fails that job, so a
    single load never mixes the two sources.
    """
    try:
        df = read_store()
        df.isEmpty()
    except (PySparkException, Py4JJavaError) as error:
        error_message = str(error).strip().partition("\n")[0]
        log.warning(
            "Reading the training CSV because the feature table failed: %s",
            error_message,
        )
        return LoadResult(read_csv(), "csv", error_message)
    return LoadResult(df, "store")
