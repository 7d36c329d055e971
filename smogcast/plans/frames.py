"""Jobs that build features, targets, and the training and serving DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from smogcast.operators import features, merge
from smogcast.operators.series import distinct_rows, extend_lookback, rows_since
from smogcast.operators.skew import split_by_spans, time_spans
from smogcast.plans.run import Run
from smogcast.schema import FEATURES, KEY, TARGETS, TRAINING_FRAME_DDL
from smogcast.session import run_concurrently
from smogcast.sources.keyed_table import KeyedTable, period_partition_expr, clustered
from smogcast.sources.storage import materialize


def drop_incomplete_pollutants(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the clean series: deduplicated observations that have all required pollutants."""
    return distinct_rows(
        features.clean_observations(Run(spark, data_dir, workspace).stored())
    )


def lags_and_trends(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute the AQI and pressure lag and change features for each clean observation."""
    aqi_cols = ["aqi", "aqi_lag_1h", "aqi_lag_3h", "aqi_lag_24h", "aqi_change_rate_1h"]
    pressure_cols = ["pressure", "pressure_lag_24h", "pressure_change_24h"]
    features_df = features.featurize(Run(spark, data_dir, workspace).stored())
    return features_df.select(*KEY, *aqi_cols, *pressure_cols)


def aqi_rolling_means(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute rolling AQI means over 6, 24, 48 and 72 readings for each clean observation."""
    mean_cols = [
        f"aqi_roll_mean_{window_size}h" for window_size in features.MEAN_WINDOWS
    ]
    return features.featurize(Run(spark, data_dir, workspace).stored()).select(
        *KEY, *mean_cols
    )


def horizon_targets(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Label every clean observation with the AQI 24, 48 and 72 readings later."""
    return features.featurize(Run(spark, data_dir, workspace).stored()).select(
        *KEY, *TARGETS
    )


def training_frame(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the training frame, with 25 features and three targets."""
    return features.training_frame(Run(spark, data_dir, workspace).stored())


def complete_cases(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return all rows that a model can score, including recent rows with no targets yet."""
    return features.scoring_frame(Run(spark, data_dir, workspace).stored())


def feature_matrix(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the training frame with features in one ordered array, for other ML libraries."""
    training_df = training_frame(spark, data_dir, workspace)
    return training_df.select(*KEY, array(FEATURES).alias("features"), *TARGETS)


def recent_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each station's latest 82 clean observations, the full forecast lookback window."""
    return features.recent_rows(Run(spark, data_dir, workspace).stored()).drop(
        "slice_no"
    )


def latest_complete_row(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each station's latest complete feature row, which is the input to its forecast."""
    return features.latest_features(Run(spark, data_dir, workspace).stored())


def serving_frame(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute features for each station's recent rows and flag the forecast origin."""
    return features.serving_frame(Run(spark, data_dir, workspace).stored())


def chronological_split(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a chronological train/test split per station and return each row's assignment."""
    run = Run(spark, data_dir, workspace)
    split_df = features.split_frame(run.stored())
    output_df = split_df.select(*KEY, "row_no", *FEATURES, *TARGETS, "split_name")
    return run.save(output_df, "training_sets", "split_name").select(
        *KEY, "row_no", "split_name"
    )


def seeded_sample(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return a reproducible sample of 1,000 training rows for model explanations."""
    return features.seeded_sample(training_frame(spark, data_dir, workspace))


def training_frame_refresh(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally update the persisted training frame from the logs and return the changes.

    Only stations present in the logs are recomputed and compared. A frame just built from the
    stored rows can differ only from the point where its targets overlap the logs, so its earlier
    rows are skipped too. A frame from a previous run may differ at any timestamp.
    """
    run = Run(spark, data_dir, workspace)
    stored_df, logs_df = run.stored(), run.logs()
    table = KeyedTable(
        run.workspace / "training_frame", TRAINING_FRAME_DDL, KEY, is_series=True
    )
    period = run.period_for("stored_features")
    is_new_table = not table.exists()

    def open_table() -> None:
        # Window tasks can each write a file per year or month, but one per day is too many files.
        apply_layout = clustered if period == "day" else lambda df: df
        table.open(
            period_partition_expr("ts", period),
            lambda: features.training_frame(stored_df),
            apply_layout,
        )

    def recompute_affected_rows() -> tuple[DataFrame, DataFrame]:
        log_spans_df = materialize(time_spans(logs_df))
        diff_starts_df = lookback_starts_df = log_spans_df.selectExpr(
            "station_id", "cast(null as timestamp_ntz) as since"
        )
        if is_new_table:
            clean_df = features.clean_observations(stored_df)
            log_starts_df = log_spans_df.selectExpr("station_id", "first_ts as since")
            diff_starts_df = materialize(
                extend_lookback(clean_df, log_starts_df, features.MAX_TARGET_LEAD)
            )
            lookback_starts_df = materialize(
                extend_lookback(clean_df, diff_starts_df, features.HISTORY_NEEDED - 1)
            )
        overlapping_df, non_overlapping_df = split_by_spans(
            rows_since(stored_df, lookback_starts_df), log_spans_df
        )
        observations_df = merge.stack(
            [
                non_overlapping_df,
                materialize(merge.preview_upsert(overlapping_df, logs_df)),
            ]
        )
        return (
            rows_since(features.training_frame(observations_df), diff_starts_df),
            diff_starts_df,
        )

    (new_df, starts_df), _ = run_concurrently(
        spark, recompute_affected_rows, open_table
    )
    old_df = rows_since(table.read(), starts_df)
    changes_df = run.save(
        features.diff_frames(old_df, new_df), "training_frame_changes"
    )
    is_removed = changes_df["change_kind"] == "removed"
    table.upsert(changes_df.where(~is_removed), delete=changes_df.where(is_removed))
    return changes_df
