"""Forecast verification against observed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    make_dt_interval,
    struct,
    when,
)

from smogcast.functions.aqi import health_category, raises_alert
from smogcast.functions.numbers import round_to_tenth
from smogcast.models.scoring import prediction_error, root_mean_square
from smogcast.operators.skew import join_stations
from smogcast.schema import KEY

MATCH_TOLERANCE_MINUTES = 60


def backtest(scored: DataFrame) -> DataFrame:
    """Compute model error metrics and the persistence baseline's RMSE per station and horizon."""
    return scored.groupBy("station_id", "horizon").agg(
        count("*").alias("n_test"),
        root_mean_square(prediction_error()).alias("rmse"),
        avg(F.abs(prediction_error())).alias("mae"),
        avg(prediction_error()).alias("bias"),
        root_mean_square(col("aqi") - col("actual")).alias("persistence_rmse"),
    )


def category_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count scored rows by horizon, predicted category, actual category and alert outcome."""
    predicted = col("predicted_aqi")
    actual = col("actual")
    outcome = (
        when(raises_alert(predicted) & raises_alert(actual), "hit")
        .when(raises_alert(predicted), "false_alarm")
        .when(raises_alert(actual), "miss")
        .otherwise("quiet")
    )
    return (
        scored.withColumn("predicted_aqi", round_to_tenth(col("prediction")))
        .groupBy(
            "horizon",
            health_category(predicted).alias("predicted_category"),
            health_category(actual).alias("actual_category"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("n_rows"))
    )


def match_observations(
    forecasts: DataFrame,
    observations: DataFrame,
    tolerance_minutes: int = MATCH_TOLERANCE_MINUTES,
) -> DataFrame:
    """Match each forecast to the AQI reading nearest its due time, breaking ties by earliest timestamp.

    `forecasts` is read more than once, so it should be materialized.
    """
    with_due_ts = forecasts.withColumn(
        "due_ts", expr("based_on_timestamp + make_dt_interval(horizon)")
    )
    due_times = with_due_ts.groupBy("station_id").agg(
        collect_set("due_ts").alias("due_times")
    )
    readings = observations.select(*KEY, "aqi").dropna()
    time_diff = F.abs(col("ts") - col("due_ts"))
    nearest = F.min(struct(time_diff, "ts", "aqi"))
    observed = (
        join_stations(readings, due_times, "ts", "inner")
        .withColumn("due_ts", explode("due_times"))
        .where(time_diff <= make_dt_interval(mins=lit(tolerance_minutes)))
        .groupBy("station_id", "due_ts")
        .agg(nearest["ts"].alias("observed_ts"), nearest["aqi"].alias("observed_aqi"))
    )
    return with_due_ts.join(observed, ["station_id", "due_ts"], "left").select(
        "station_id",
        "horizon",
        "due_ts",
        "predicted_aqi",
        "observed_ts",
        "observed_aqi",
        (col("predicted_aqi") - col("observed_aqi")).alias("forecast_error"),
    )
