"""Reconstruct each station's alert history by replaying its live rows in arrival order.

A station's arrivals are split into partitions (`chapter`) that are replayed in separate tasks. Each
partition has a watermark (`floor`): a timestamp with at least 82 clean, never-overwritten rows at or
after it. Older rows can no longer affect a forecast, so they are left out of its initial state.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    lag,
    lit,
    spark_partition_id,
    when,
)

from smogcast.functions.aqi import raises_alert
from smogcast.functions.numbers import round_to_tenth
from smogcast.models.model import Model, to_matrix
from smogcast.models.scoring import predict
from smogcast.operators.features import (
    AQI_LAGS,
    HISTORY_NEEDED,
    MEAN_WINDOWS,
    PRESSURE_LAG,
    RECENT_ROWS,
    clean_observations,
    is_clean,
)
from smogcast.operators.merge import stack
from smogcast.schema import FEATURES, KEY, VALUE_COLUMNS
from smogcast.session import SLICE_ROWS
from smogcast.sources.storage import materialize

_PARTITION_KEY = ["station_id", "chapter"]
_AQI = VALUE_COLUMNS.index("aqi")
_PRESSURE = VALUE_COLUMNS.index("pressure")


def _partition_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add a partition ID (`chapter`) that increases with `seq` and covers about `SLICE_ROWS` rows."""
    num_partitions = arrivals.count() // SLICE_ROWS.get(arrivals.sparkSession) + 1
    partitioned = arrivals.select(*KEY, *VALUE_COLUMNS, "seq").repartitionByRange(
        num_partitions, "station_id", "seq"
    )
    return materialize(partitioned.withColumn("chapter", spark_partition_id()))


def _partition_dependencies(versions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Map each partition to the later ones (`heir`) that may need its rows, with their watermarks (`floor`)."""
    latest_seqs = arrivals.groupBy(KEY).agg(F.max("seq").alias("last_seq"))
    final_versions = (
        versions.where(is_clean())
        .join(latest_seqs, KEY, "left")
        .where("seq <=> last_seq")
    )
    recency_rank = dense_rank().over(
        Window.partitionBy(_PARTITION_KEY).orderBy(desc("ts"))
    )
    cutoffs = final_versions.select(
        *_PARTITION_KEY, "ts", recency_rank.alias("age")
    ).where(f"age = {RECENT_ROWS}")
    max_timestamps = versions.groupBy(_PARTITION_KEY).agg(F.max("ts").alias("newest"))
    station_window = Window.partitionBy("station_id").orderBy("chapter")
    watermark = F.max("ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = max_timestamps.join(
        cutoffs.distinct(), _PARTITION_KEY, "left"
    ).withColumn("floor", watermark)
    watermarks = materialize(watermarks.select(*_PARTITION_KEY, "newest", "floor"))

    # Watermarks never decrease, so a partition has no more dependents once they exceed its max timestamp.
    dependents = watermarks.selectExpr("station_id", "chapter as heir", "floor")
    boundaries = stack(
        [dependents, watermarks.selectExpr(*_PARTITION_KEY, "newest as floor")]
    )
    last_dependent = F.max("heir").over(
        Window.partitionBy("station_id").orderBy("floor")
    )
    dependent_ranges = boundaries.select(
        *_PARTITION_KEY, last_dependent.alias("last")
    ).where("last > chapter")
    dependencies = dependent_ranges.selectExpr(
        *_PARTITION_KEY, "explode(sequence(chapter + 1, last)) as heir"
    )
    return dependencies.join(dependents, ["station_id", "heir"])


def _latest_features(recent: np.ndarray) -> tuple[int, list[float]] | None:
    """Given consecutive rows, return the index and features of the latest with no missing features, or None."""
    for end in range(len(recent), HISTORY_NEEDED - 1, -1):
        aqi, pressure = recent[end - 1 :: -1, _AQI], recent[end - 1 :: -1, _PRESSURE]
        lags = [aqi[n] for n in AQI_LAGS]
        means = [aqi[:n].sum() / n for n in MEAN_WINDOWS]
        trends = (
            aqi[0] - aqi[1],
            pressure[PRESSURE_LAG],
            pressure[0] - pressure[PRESSURE_LAG],
        )
        features = [*recent[end - 1], *lags, *means, *trends]
        if not np.isnan(features).any():
            return end - 1, features
    return None


def _replay_partition(rows: pa.Table) -> pa.Table:
    """Return the forecast input for a partition's initial state (null `seq`) and after each arrival."""
    rows = rows.sort_by("seq", null_placement="at_start")
    timestamps = rows["ts"].cast(pa.int64()).to_pylist()
    values = to_matrix(rows, VALUE_COLUMNS)
    num_inherited = np.count_nonzero(rows["is_inherited"])
    sorted_indices = []
    base_indices = []
    features = []

    def record_snapshot() -> None:
        recent_indices = sorted_indices[-RECENT_ROWS:]
        latest = _latest_features(values[recent_indices])
        base_indices.append(recent_indices[latest[0]] if latest else None)
        features.append(latest[1] if latest else [0.0] * len(FEATURES))

    for row_index, row_is_clean in enumerate(rows["is_clean"].to_pylist()):
        if row_index >= num_inherited:
            record_snapshot()
        position = bisect_left(
            sorted_indices, timestamps[row_index], key=timestamps.__getitem__
        )
        key_exists = (
            position < len(sorted_indices)
            and timestamps[sorted_indices[position]] == timestamps[row_index]
        )
        sorted_indices[position : position + key_exists] = (
            [row_index] if row_is_clean else []
        )
    record_snapshot()
    snapshots = {
        name: rows[name].take([0] * len(base_indices)) for name in _PARTITION_KEY
    }
    snapshots["seq"] = rows["seq"].take([None, *range(num_inherited, len(rows))])
    snapshots["ts"] = rows["ts"].take(pa.array(base_indices, pa.int64()))
    return pa.table(snapshots | dict(zip(FEATURES, np.array(features).T)))


def find_state_changes(
    stored: DataFrame, arrivals: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Return the `arrivals` that change their station's state between `unavailable`, `quiet` and `alert`.

    Arrivals are applied as full-row upserts in ascending `seq` order.
    """
    arrivals = _partition_arrivals(arrivals)
    initial_partitions = arrivals.groupBy("station_id").agg(
        (F.min("chapter") - 1).alias("chapter")
    )
    versions = stack(
        [arrivals, clean_observations(stored).join(initial_partitions, "station_id")]
    )
    inherited = versions.join(
        _partition_dependencies(versions, arrivals), _PARTITION_KEY
    )
    inherited = inherited.where("floor is null or ts >= floor").withColumn(
        "chapter", col("heir")
    )
    inputs = [(inherited.select(arrivals.columns).distinct(), True), (arrivals, False)]
    rows = stack(
        [
            df.withColumn("is_inherited", lit(is_inherited))
            for df, is_inherited in inputs
        ]
    )
    ddl = "station_id string, chapter int, seq bigint, ts timestamp_ntz"
    ddl = ", ".join([ddl, *(f"{name} double" for name in FEATURES)])
    snapshots = (
        rows.withColumn("is_clean", is_clean())
        .groupBy(_PARTITION_KEY)
        .applyInArrow(_replay_partition, ddl)
    )

    snapshot_key = [*_PARTITION_KEY, "seq", "ts"]
    peak = when(col("ts").isNotNull(), round_to_tenth(F.max("prediction")))
    peaks = (
        predict(snapshots, models, snapshot_key)
        .groupBy(snapshot_key)
        .agg(peak.alias("peak_aqi"))
    )
    state = when(col("ts").isNull(), "unavailable").when(
        raises_alert(col("peak_aqi")), "alert"
    )
    states = peaks.withColumn("new_state", state.otherwise("quiet"))
    old_state = lag("new_state").over(Window.partitionBy(_PARTITION_KEY).orderBy("seq"))
    return (
        states.withColumn("old_state", old_state)
        .where("old_state != new_state")
        .selectExpr(
            "seq",
            "station_id",
            "old_state",
            "new_state",
            "ts as based_on_timestamp",
            "peak_aqi",
        )
    )
