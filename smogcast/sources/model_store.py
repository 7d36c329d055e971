"""Load, save and register models."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from smogcast.models.model import MODEL_SCHEMA, RIDGE, Model, EvaluationResult, Trees
from smogcast.schema import HORIZONS, target_name
from smogcast.session import create_small_df, run_concurrently
from smogcast.sources.storage import Location

# Models are shipped to every task. This limit allows twelve full forests of 200 trees of depth 12.
MAX_LOADED_NODES = 20_000_000

REGISTRY_DDL = (
    "horizon int, model_name string, model_version int, model_id bigint, kind string, "
    "description string, rmse double, mae double, r2 double, location string"
)


class ModelVersion(NamedTuple):
    """A model version for one horizon. `folder` is None for models stored in the input tables."""

    horizon: int
    version: int
    model_id: int
    kind: str
    folder: str | None = None


def load_from_tables(
    spark: SparkSession,
    entries: Sequence[ModelVersion],
    table: Callable[[str], DataFrame],
) -> list[Model]:
    """Load model versions from `model_weights` and `tree_nodes`. `table` reads a table by name."""

    def collect_parameters(table_name: str, is_linear: bool) -> pa.Table | None:
        ids = [
            entry.model_id for entry in entries if (entry.kind == RIDGE) == is_linear
        ]
        if not ids:
            return None
        rows = (
            table(table_name)
            .where(col("model_id").isin(ids))
            .limit(MAX_LOADED_NODES + 1)
            .toArrow()
        )
        if len(rows) > MAX_LOADED_NODES:
            raise ValueError(
                f"Models {ids} have more than {MAX_LOADED_NODES:,} nodes together"
            )
        return rows

    weight_rows, node_rows, intercepts = run_concurrently(
        spark,
        lambda: collect_parameters("model_weights", True),
        lambda: collect_parameters("tree_nodes", False),
        lambda: entries
        and dict(table("saved_models").select("model_id", "intercept").collect()),
    )

    def build_model(entry: ModelVersion) -> Model:
        model_filter = pc.field("model_id") == entry.model_id
        model = Model(entry.horizon, entry.kind, intercepts[entry.model_id])
        model = replace(model, model_id=entry.model_id, version=entry.version)
        if entry.kind != RIDGE:
            return replace(
                model, trees=Trees.from_nodes(node_rows.filter(model_filter))
            )
        weights = weight_rows.filter(model_filter).sort_by("feature_index")["weight"]
        return replace(model, weights=weights.to_numpy())

    return [build_model(entry) for entry in entries]


def save_models(models: Sequence[Model], folder: Location) -> None:
    """Save each model as one Parquet row, overwriting its `horizon=H` partition."""
    records = pa.Table.from_pylist(
        [model.to_record() for model in models], MODEL_SCHEMA
    )
    writer = folder.spark.createDataFrame(records).write.partitionBy("horizon")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        folder.path, mode="overwrite"
    )


def _read_model_records(folder: Location) -> DataFrame:
    return folder.spark.read.schema(from_arrow_schema(MODEL_SCHEMA)).parquet(
        folder.path
    )


def load_models(
    folder: Location, horizons: Sequence[int] = tuple(HORIZONS)
) -> list[Model]:
    """Load the models written by `save_models`, sorted by horizon."""
    records = (
        _read_model_records(folder).where(col("horizon").isin(*horizons)).toArrow()
    )
    rows = [row for batch in records.to_batches() for row in batch.to_struct_array()]
    return sorted(map(Model.from_record, rows), key=lambda model: model.horizon)


def list_versions(folder: Location) -> list[ModelVersion]:
    """List the versions written by `save_models` without loading the models."""
    versions_df = (
        _read_model_records(folder)
        .where("version is not null")
        .select(*ModelVersion._fields[:-1])
    )
    return [ModelVersion(*row, folder.path) for row in versions_df.collect()]


def get_current_versions(versions: Iterable[ModelVersion]) -> list[ModelVersion]:
    """Return the highest version per horizon. Ties go to the highest model ID, then the last entry."""
    return list(
        {
            entry.horizon: entry for entry in sorted(versions, key=lambda v: v[:3])
        }.values()
    )


def assign_next_versions(
    results: Sequence[EvaluationResult], existing: Sequence[ModelVersion]
) -> list[EvaluationResult]:
    """Assign each model the next version for its horizon, and a new ID if it has none."""
    latest_versions = {
        current.horizon: current.version for current in get_current_versions(existing)
    }
    id_counter = count(max((version.model_id for version in existing), default=0) + 1)

    def assign_version(model: Model) -> Model:
        model_id = next(id_counter) if model.model_id is None else model.model_id
        return replace(
            model, model_id=model_id, version=latest_versions.get(model.horizon, 0) + 1
        )

    return [result._replace(model=assign_version(result.model)) for result in results]


def model_name(horizon: int) -> str:
    return f"aqi_{target_name(horizon)}_model"


def describe_saved(saved_models_df: DataFrame) -> DataFrame:
    """Project a `saved_models` table onto the leading columns of the registry schema."""
    name = coalesce(*[when(col("horizon") == h, model_name(h)) for h in HORIZONS])
    return saved_models_df.select(
        "horizon", name.alias("model_name"), "model_version", "model_id", "kind"
    )


class Registry:
    """An append-only registry of model versions with their metrics and artifacts."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.table = folder / "entries"

    def entries(self) -> DataFrame:
        return self.table.read(REGISTRY_DDL)

    def registered(self) -> DataFrame:
        """Return the entries created by `register`, excluding those imported by `adopt`."""
        return self.entries().where("description is not null")

    def versions(self) -> list[ModelVersion]:
        """Return the versions whose artifacts are stored in this registry."""
        rows = (
            self.registered()
            .select("horizon", "model_version", "model_id", "kind")
            .collect()
        )
        return [ModelVersion(*row, self._folder_of(*row[:2]).path) for row in rows]

    def adopt(self, saved_models_df: DataFrame, location: str) -> None:
        """Import entries from a `saved_models` table, skipping versions already in the registry."""
        entries_df = describe_saved(saved_models_df).withColumn(
            "location", lit(location)
        )
        new_entries_df = entries_df.join(
            self.entries(), ["horizon", "model_version"], "left_anti"
        )
        self._append(
            self.entries()
            .limit(0)
            .unionByName(new_entries_df, allowMissingColumns=True)
        )

    def register(self, results: Sequence[EvaluationResult]) -> DataFrame:
        """Save and register models that already have IDs and versions, and return the new entries.

        Each model is saved before its entry is written, so every registered version can be loaded.
        """

        def save_artifact(result: EvaluationResult) -> tuple:
            model = result.model
            horizon = result.model.horizon
            folder = self._folder_of(horizon, model.version)
            save_models([model], folder)
            description = (
                f"Best model ({model.kind}) for {target_name(horizon)} AQI forecast"
            )
            metadata = (
                horizon,
                model_name(horizon),
                model.version,
                model.model_id,
                model.kind,
            )
            return (
                *metadata,
                description,
                result.rmse,
                result.mae,
                result.r2,
                folder.path,
            )

        spark = self.folder.spark
        entries = run_concurrently(
            spark, *[partial(save_artifact, result) for result in results]
        )
        return self._append(create_small_df(spark, entries, REGISTRY_DDL))

    def _folder_of(self, horizon: int, version: int) -> Location:
        return self.folder / model_name(horizon) / f"v{version}"

    def _append(self, entries: DataFrame) -> DataFrame:
        entries.coalesce(1).write.parquet(self.table.path, mode="append")
        return entries
