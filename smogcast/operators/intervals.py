"""Prediction intervals and alert probabilities from the exact distribution of test residuals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, when

from smogcast.functions.aqi import ALERT_ABOVE, health_category
from smogcast.functions.numbers import round_to_tenth
from smogcast.sources.storage import materialize

# Tolerance so that floating-point error alone cannot push an outcome over the alert threshold.
_MARGIN = 1e-9
_POOL_KEY = ["horizon", "category"]


def _with_pool_ranks(df: DataFrame) -> DataFrame:
    """Add each pool's `n_residuals` and each row's `rank`, the running count of residuals by value.

    There are only a few pools, so each is range-partitioned and its ranges are counted in parallel.
    """
    sort_cols = ["value", "is_forecast"]
    partitioned = df.repartitionByRange(*_POOL_KEY, *sort_cols)
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    n_residuals = count_if(~col("is_forecast"))
    pool_window = Window.partitionBy(_POOL_KEY)
    offsets = (
        partitioned.groupBy(*_POOL_KEY, "range")
        .agg(n_residuals.alias("n"))
        .select(
            *_POOL_KEY,
            "range",
            (F.sum("n").over(pool_window.orderBy("range")) - col("n")).alias(
                "n_earlier"
            ),
            F.sum("n").over(pool_window).alias("n_residuals"),
        )
    )
    range_window = Window.partitionBy(*_POOL_KEY, "range").orderBy(sort_cols)
    rank = col("n_earlier") + n_residuals.over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*_POOL_KEY, "range"]).withColumn("rank", rank)


def with_intervals(
    forecasts: DataFrame, scored: DataFrame, tail_percent: int = 10
) -> DataFrame:
    """Add `low_aqi`, `high_aqi` and `alert_probability` to forecasts with a `prediction` column.

    A forecast's empirical distribution is its prediction plus each residual of the `scored` rows
    with the same horizon and category. The interval excludes `tail_percent` from each tail. All
    three columns are null when `n_residuals` is 0.
    """
    residuals = scored.select(
        "horizon",
        health_category(round_to_tenth(col("prediction"))).alias("category"),
        (col("actual") - col("prediction")).alias("value"),
    )
    # Rank each forecast among the residuals by the largest residual that would not raise an alert.
    thresholds = forecasts.select(
        *_POOL_KEY,
        (ALERT_ABOVE + _MARGIN - col("prediction")).alias("value"),
        *("station_id", "prediction", "predicted_aqi"),
    )
    combined = thresholds.unionByName(residuals, allowMissingColumns=True)
    ranked = _with_pool_ranks(
        combined.withColumn("is_forecast", col("station_id").isNotNull())
    )

    def quantile(percent: int) -> Column:
        is_quantile = expr(
            f"not is_forecast and rank = (n_residuals * {percent} + 99) div 100"
        )
        return when(is_quantile, col("value"))

    marked = ranked.withColumns(
        {"low": quantile(tail_percent), "high": quantile(100 - tail_percent)}
    )
    marked = materialize(
        marked.where("is_forecast or low is not null or high is not null")
    )
    bounds = marked.groupBy(_POOL_KEY).agg(
        F.max("low").alias("lowest"), F.max("high").alias("highest")
    )
    return (
        marked.where("is_forecast")
        .join(bounds, _POOL_KEY)
        .selectExpr(
            *("station_id", "horizon", "predicted_aqi", "category", "n_residuals"),
            "prediction + lowest as low_aqi",
            "prediction + highest as high_aqi",
            "try_divide(n_residuals - rank, n_residuals) as alert_probability",
        )
    )
