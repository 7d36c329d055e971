"""Point-in-time forecasts as of a past date.

A row's features are the same in any part of its series that includes the 71 preceding rows. Features
are therefore computed once, aggregated to one row per station and day, and joined to requests by
date. The feature computation doesn't grow with the number of requests for a station.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, struct, when

from smogcast.functions.numbers import round_to_tenth
from smogcast.models.model import Model
from smogcast.models.scoring import predict
from smogcast.operators.features import HISTORY_NEEDED, BUFFER_ROWS, featurize
from smogcast.operators.merge import stack
from smogcast.operators.series import number_sliced_rows
from smogcast.schema import FEATURES, HORIZONS
from smogcast.sources.storage import materialize

_DAY = ["station_id", "as_of"]


def _daily_data_availability(
    request_days: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return `has_data`, `n_clean` and the latest complete feature row as of each requested day's end."""
    as_of = col("ts").cast("date").alias("as_of")
    has_all_features = F.expr(" and ".join(f"{name} is not null" for name in FEATURES))
    series = number_sliced_rows(featurize(observations, horizons=()))
    daily = series.groupBy("station_id", as_of).agg(
        (F.max("row_no") + 1).alias("n_clean"),
        F.max(when(has_all_features, struct("row_no", "ts", *FEATURES))).alias(
            "latest"
        ),
    )
    first_days = observations.groupBy("station_id").agg(F.min(as_of).alias("as_of"))
    markers = [
        first_days.withColumn("has_data", lit(True)),
        request_days.withColumn("is_asked", lit(True)),
    ]
    cumulative_window = Window.partitionBy("station_id").orderBy("as_of")
    forward_fills = {
        name: F.max(name).over(cumulative_window)
        for name in ("has_data", "n_clean", "latest")
    }
    requested = stack([daily, *markers]).withColumns(forward_fills).where("is_asked")
    return requested.select(*_DAY, "has_data", "n_clean", "latest.*").fillna(
        {"n_clean": 0}
    )


def answer_requests(
    requests: DataFrame,
    observations: DataFrame,
    models: Sequence[Model],
    lookbacks: Sequence[int],
) -> DataFrame:
    """Return a `status` and a forecast for each request and each `hours_needed` value in `lookbacks`.

    A request has a `request_id`, a `station_id` and an `end_date`, which may be null for "now". It
    uses the last `hours_needed` clean rows up to that date, plus a ten-row buffer.
    """
    dated_requests = requests.withColumn("as_of", coalesce("end_date", lit(date.max)))
    availability = materialize(
        _daily_data_availability(dated_requests.select(_DAY).distinct(), observations)
    )
    scored = predict(availability.where("ts is not null"), models, _DAY)
    rounded = round_to_tenth(col("prediction"))
    horizon_cols = {
        f"day{h}_aqi": F.max(when(col("horizon") == h, rounded)) for h in HORIZONS
    }
    predictions = scored.groupBy(_DAY).agg(
        *[expr.alias(name) for name, expr in horizon_cols.items()]
    )

    n_recent = least("n_clean", col("hours_needed") + BUFFER_ROWS)
    rows_up_to_latest = col("row_no") + 1 - (col("n_clean") - n_recent)
    status = (
        when(col("has_data").isNull(), "no_data")
        .when(n_recent < HISTORY_NEEDED, "short_history")
        .when(rows_up_to_latest >= HISTORY_NEEDED, "ok")
        .otherwise("missing_values")
    )
    source_cols = {"based_on_timestamp": "ts", "current_aqi": "aqi"} | {
        x: x for x in horizon_cols
    }
    joined = dated_requests.join(availability.join(predictions, _DAY, "left"), _DAY)
    return joined.withColumn("hours_needed", explode(lit(list(lookbacks)))).select(
        *("request_id", "hours_needed", "station_id", "end_date"),
        status.alias("status"),
        n_recent.cast("int").alias("n_recent"),
        *[
            when(status == "ok", col(source)).alias(name)
            for name, source in source_cols.items()
        ],
    )
