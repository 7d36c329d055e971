"""Run context that resolves a job's inputs and outputs."""

import json
import logging
from collections.abc import Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from smogcast.functions.numbers import normalize_nans
from smogcast.models.model import MODEL_KINDS, Model, EvaluationResult
from smogcast.operators.merge import combine_logs, keep_first, merge_logs
from smogcast.schema import HORIZONS, INPUT_TABLES, KEY
from smogcast.session import DAILY_PARTITIONS_ABOVE, run_concurrently
from smogcast.sources import csv_files, model_store
from smogcast.sources.csv_files import CsvFolder
from smogcast.sources.feature_store import (
    TABLE,
    VIEW,
    FeatureStore,
    FeatureTable,
    LoadResult,
    load_with_fallback,
)
from smogcast.sources.inputs import read_table, table_path
from smogcast.sources.model_store import ModelVersion
from smogcast.sources.storage import Location, new_folder

log = logging.getLogger(__name__)


class Run:
    """Context for a single job run.

    `data_dir` holds the input tables and is read-only. Outputs go to `workspace`, by default a
    new folder under `spark.checkpoint.dir`. Jobs that share a workspace share state: rows ingested
    there extend the logs, its feature table overrides `stored_features`, and its models are
    newer versions of the saved models.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, workspace: str | None = None
    ):
        self.spark, self.data_dir = spark, data_dir
        self._workspace = Location(spark, workspace) if workspace else None
        self._lock = Lock()

    @property
    def workspace(self) -> Location:
        """The output folder. The default is initialized lazily, as read-only jobs don't need it."""
        with self._lock:
            if self._workspace is None:
                self._workspace = new_folder(self.spark, "smogcast")
                log.info("Outputs go to %s", self._workspace.path)
            return self._workspace

    def has(self, name: str) -> bool:
        """Return whether the named output exists in the workspace."""
        return self._workspace is not None and (self._workspace / name).exists()

    @property
    def history_csv(self) -> CsvFolder:
        return CsvFolder(self.workspace / "history_csv", csv_files.HISTORY_DDL)

    @property
    def live_csv(self) -> CsvFolder:
        return CsvFolder(self.workspace / "live_csv", csv_files.LIVE_DDL)

    @property
    def training_csv(self) -> CsvFolder:
        return CsvFolder(self.workspace / "training_csv")

    @property
    def store(self) -> FeatureStore:
        return FeatureStore(self.workspace / "store")

    @property
    def registry(self) -> model_store.Registry:
        return model_store.Registry(self.workspace / "registry")

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def save(self, df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        """Overwrite an output table and return the written data."""
        return (self.workspace / name).save(df, *partition_by)

    def report(self, name: str, **metrics) -> None:
        """Log a job's metrics and write them to `reports/NAME.json`."""
        report_json = json.dumps(metrics, default=str)
        log.info("%s: %s", name, report_json)
        (self.workspace / "reports" / f"{name}.json").write_text(report_json)

    def input_logs(self, strict: bool = False) -> DataFrame:
        """Return the union of `history_rows` and `live_rows`, with `seq` unique per source."""
        return combine_logs(
            self.table("history_rows"), self.table("live_rows"), strict=strict
        )

    def logs(self) -> DataFrame:
        """Return the input logs combined with any rows ingested into the workspace."""
        fetched_df = self.history_csv.read() if self.has("history_csv") else None
        polled_df = self.live_csv.read() if self.has("live_csv") else None
        return combine_logs(
            self.table("history_rows"), self.table("live_rows"), fetched_df, polled_df
        )

    def merged_logs(self) -> DataFrame:
        """Return the history and live logs, deduplicated to one row per key."""
        return merge_logs(self.logs())

    def period_for(self, name: str) -> str:
        """Choose the partition granularity for a table derived from the named input table.

        Finer partitions make compaction cheaper, but would split a small table into tiny files.
        """
        n_rows = self.table(name).count()
        daily_threshold = DAILY_PARTITIONS_ABOVE.get(self.spark)
        if n_rows > daily_threshold:
            return "day"
        return "month" if n_rows > daily_threshold / 30 else "year"

    def feature_table(self) -> FeatureTable:
        """Open the feature table and define its view, seeding it from `stored_features` if new."""
        period = self.period_for("stored_features")
        table = self.store.open_table(
            TABLE, lambda: self.table("stored_features"), period
        )
        self.store.define(VIEW)
        return table

    def stored(self) -> DataFrame:
        """Read the feature view if it exists, else `stored_features`, which may have duplicates."""
        if self.has("store") and self.store.find(VIEW.name, VIEW.version):
            return self.store.read(VIEW.name, VIEW.version)
        return normalize_nans(self.table("stored_features"))

    def checked_csv_lines(self) -> DataFrame:
        """Read and validate lines from `station_csv` if it exists, else `training_csv_lines`."""
        csv_dir = Location(self.spark, self.data_dir) / "station_csv"
        if csv_dir.exists():
            return csv_files.validate_lines(
                csv_files.read_station_files(self.spark, csv_dir.path)
            )
        return csv_files.validate_lines(self.table("training_csv_lines"))

    def csv_observations(self) -> DataFrame:
        """Return the CSV observations, keeping the first valid line for each key."""
        return keep_first(csv_files.get_valid_lines(self.checked_csv_lines()), "seq")

    def _all_csv_observations(self) -> DataFrame:
        """Return the CSV observations with any rows in the workspace's `training_csv` upserted."""
        if not self.has("training_csv"):
            return self.csv_observations()
        merged_df = self.training_csv.read()
        return merged_df.unionByName(
            self.csv_observations().join(merged_df, KEY, "left_anti")
        )

    def load(self) -> LoadResult:
        """Load the stored observations, falling back to the CSV files if the read fails."""
        return load_with_fallback(self.stored, self._all_csv_observations)

    def saved_entries(self) -> DataFrame:
        """Read the `saved_models` table, which is optional as training needs no earlier models."""
        path = table_path(self.data_dir, "saved_models")
        return Location(self.spark, path).read(INPUT_TABLES["saved_models"])

    def _saved_versions(self) -> list[ModelVersion]:
        saved_df = self.saved_entries().select(
            "horizon", "model_version", "model_id", "kind"
        )
        return [ModelVersion(*row) for row in sorted(saved_df.collect())]

    def versions(self) -> list[ModelVersion]:
        """List all model versions in the input tables, the `models` folder and the registry."""
        trained = (
            model_store.list_versions(self.workspace / "models")
            if self.has("models")
            else []
        )
        registered = self.registry.versions() if self.has("registry") else []
        return [*self._saved_versions(), *trained, *registered]

    def saved_models(self, kinds: Sequence[str] = MODEL_KINDS) -> list[Model]:
        """Load models of the given `kinds` from the input tables."""
        selected = [
            version for version in self._saved_versions() if version.kind in kinds
        ]
        return model_store.load_from_tables(self.spark, selected, self.table)

    def current_models(self, kinds: Sequence[str] = MODEL_KINDS) -> list[Model]:
        """Load the latest model version for each horizon, if its kind is in `kinds`."""
        current = model_store.get_current_versions(self.versions())
        if missing := sorted(set(HORIZONS) - {version.horizon for version in current}):
            raise ValueError(
                f"There is no model for horizons {missing}; train one first"
            )
        selected = [version for version in current if version.kind in kinds]
        table_versions = [version for version in selected if not version.folder]
        loaders = [
            partial(
                model_store.load_from_tables, self.spark, table_versions, self.table
            )
        ] + [
            partial(
                model_store.load_models,
                Location(self.spark, version.folder),
                [version.horizon],
            )
            for version in selected
            if version.folder
        ]
        models = [
            model
            for loaded in run_concurrently(self.spark, *loaders)
            for model in loaded
        ]
        return sorted(models, key=lambda model: model.horizon)

    def register(self, versioned_results: Sequence[EvaluationResult]) -> DataFrame:
        """Import any unregistered saved models, then register and return the new versions."""
        self.registry.adopt(self.saved_entries(), self.data_dir)
        return self.registry.register(versioned_results)
