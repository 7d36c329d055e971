"""Jobs that report on the data quality of the logs and the stored history."""

from pyspark.sql import DataFrame, SparkSession

from smogcast.operators import merge, quality
from smogcast.operators.features import split_frame
from smogcast.plans.run import Run
from smogcast.sources.storage import materialize


def duplicate_audit(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List duplicate timestamps in the logs, their first and last rows, and any values lost."""
    return quality.audit_duplicates(Run(spark, data_dir, workspace).logs())


def null_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count missing values in the merged logs per station and column."""
    return quality.count_missing(Run(spark, data_dir, workspace).merged_logs())


def coverage_summary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each station's date range, row count and missing hours in the merged logs."""
    return quality.coverage(Run(spark, data_dir, workspace).merged_logs())


def row_attrition(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Reconcile each station's row counts across the log, merge, cleaning and training stages."""
    run = Run(spark, data_dir, workspace)
    merged_df = materialize(merge.preview_upsert(run.stored(), run.logs()))
    return quality.reconcile_row_counts(run.logs(), merged_df)


def live_history_agreement(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare live polls (serving data) with the backfill (training data) to detect skew."""
    run = Run(spark, data_dir, workspace)
    history_df = merge.with_timestamp(run.table("history_rows"))
    live_df = merge.with_timestamp(run.table("live_rows"))
    return quality.compare_sources(history_df, live_df)


def frozen_feed_runs(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find runs of 24 or more consecutive readings in which a station's stored AQI is constant."""
    return quality.find_constant_runs(Run(spark, data_dir, workspace).stored())


def series_gaps(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List the gaps in each clean series, where row-based lags differ from lags in hours."""
    return quality.find_gaps(Run(spark, data_dir, workspace).stored())


def aqi_category_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count each station's readings by month and health category."""
    return quality.count_categories(Run(spark, data_dir, workspace).stored())


def approx_feed_variety(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Screen for stuck sensors using approximate distinct counts per station and measure."""
    return quality.estimate_cardinality(Run(spark, data_dir, workspace).stored())


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate each feature's quantiles in the train and test sets, to show drift between them."""
    return quality.estimate_quantiles(
        split_frame(Run(spark, data_dir, workspace).stored())
    )
