"""Streaming jobs. Each processes all available input files and returns its output table.

When rerun with the same workspace, a job resumes from its checkpoint and reads only new files.
With a trigger interval such as `every="1 hour"`, it keeps running instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smogcast.operators.backfill import FAILED
from smogcast.plans.run import Run
from smogcast.sources.inputs import stream_table
from smogcast.streaming import batches, pairing
from smogcast.streaming.monitors import FrozenFeedMonitor, QualityMonitor
from smogcast.streaming.upserts import FeatureUpsert, ForecastRefresh


def _run_stream(
    run: Run,
    table_name: str,
    batch_handler: Callable[[batches.Batch], object],
    checkpoint_name: str,
    every: str | None,
) -> None:
    stream_df = stream_table(run.spark, run.data_dir, table_name)
    batches.start(
        stream_df, batch_handler, run.workspace / "checkpoints" / checkpoint_name, every
    ).awaitTermination()


def stream_live_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Pair live snapshots as they arrive and write one observation per poll."""
    run = Run(spark, data_dir, workspace)
    ingest = pairing.live_ingest(run.workspace / "live_ingest", run.table("stations"))
    _run_stream(run, "snapshot_payloads", ingest, "live_ingest", every)
    return ingest.observations()


def stream_backfill_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse hourly responses into history rows and statuses while a backfill is in progress."""
    run = Run(spark, data_dir, workspace)
    ingest = pairing.backfill_ingest(run.workspace / "backfill_ingest")

    def ingest_and_report(batch: batches.Batch) -> None:
        ingest(batch)
        run.save(ingest.statuses().where(col("status").isin(FAILED)), "failed_fetches")

    _run_stream(run, "hourly_payloads", ingest_and_report, "backfill_ingest", every)
    return ingest.observations()


def stream_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert new, late-arriving and corrected live rows into the feature table."""
    run = Run(spark, data_dir, workspace)
    upsert = FeatureUpsert(
        run.feature_table(), run.workspace / "quarantine/feature_upsert"
    )
    _run_stream(run, "live_rows", upsert, "feature_upsert", every)
    return upsert.features.read()


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert live rows into the feature table and keep each station's forecast up to date."""
    run = Run(spark, data_dir, workspace)
    upsert = FeatureUpsert(
        run.feature_table(), run.workspace / "quarantine/forecast_refresh"
    )
    refresh = ForecastRefresh(
        upsert, run.current_models(), run.workspace / "live_forecasts"
    )
    _run_stream(run, "live_rows", refresh, "forecast_refresh", every)
    return refresh.forecasts.read()


def stream_frozen_feed(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the live log for stations whose latest 24 AQI readings are identical."""
    run = Run(spark, data_dir, workspace)
    monitor = FrozenFeedMonitor(run.workspace / "frozen_feeds")
    _run_stream(run, "live_rows", monitor, "frozen_feeds", every)
    return monitor.report()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of received, duplicate and incomplete live rows per station."""
    run = Run(spark, data_dir, workspace)
    monitor = QualityMonitor(
        run.workspace / "live_quality", run.period_for("live_rows")
    )
    _run_stream(run, "live_rows", monitor, "live_quality", every)
    return monitor.report()
