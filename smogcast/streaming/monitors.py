"""Streaming data quality monitors for the live log.

A *reading* is the row with the highest `seq` for a station and timestamp, so a correction
supersedes the original row regardless of arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    row_number,
    size,
    struct,
)

from smogcast.operators.features import is_clean
from smogcast.operators.merge import keep_last, filter_valid_timestamps, with_timestamp
from smogcast.schema import KEY, KEY_DDL, READINGS_PER_DAY
from smogcast.sources.keyed_table import period_partition_expr, station_partition_expr
from smogcast.sources.storage import Location
from smogcast.streaming.batches import Batch, state_table


class FrozenFeedMonitor:
    """Flags stations whose latest `length` AQI readings are all identical.

    Only those readings are kept as state, since one that leaves the window can never re-enter it.
    """

    _DDL = (
        "station_id string, last_ts timestamp_ntz, n_readings int, distinct_aqi int, "
        "is_frozen boolean, newest array<struct<ts: timestamp_ntz, seq: bigint, aqi: double>>"
    )

    def __init__(self, state_dir: Location, length: int = READINGS_PER_DAY):
        self.length = length
        self.table = state_table(state_dir, self._DDL, ["station_id"]).open(
            station_partition_expr(state_dir.spark)
        )

    def __call__(self, batch: Batch) -> None:
        incoming_df = filter_valid_timestamps(with_timestamp(batch.rows)).select(
            *KEY, "seq", (col("aqi") + 0.0).alias("aqi")
        )
        affected_df = self.table.read().join(
            incoming_df.select("station_id").distinct(), "station_id"
        )
        existing_df = affected_df.select("station_id", inline("newest"))
        # Spark applies this rank limit within each task before shuffling by station.
        recency_rank = row_number().over(
            Window.partitionBy("station_id").orderBy(desc("ts"))
        )
        status_df = (
            keep_last(existing_df.unionByName(incoming_df), "seq", ["seq", "aqi"])
            .withColumn("age", recency_rank)
            .where(col("age") <= self.length)
            .groupBy("station_id")
            .agg(
                F.max("ts").alias("last_ts"),
                collect_list(struct("ts", "seq", "aqi")).alias("newest"),
            )
            .withColumn("n_readings", size("newest"))
            .withColumn("distinct_aqi", size(array_distinct("newest.aqi")))
            .withColumn(
                "is_frozen", expr(f"n_readings = {self.length} and distinct_aqi = 1")
            )
        )
        self.table.upsert(status_df)

    def report(self) -> DataFrame:
        return self.table.read().drop("newest")


class QualityMonitor:
    """Counts received, distinct and incomplete live rows per station and day.

    Each reading stores the ID of the last batch that updated its received count, so a replayed
    batch isn't double-counted. Daily totals are then recomputed for the days the batch affects.
    """

    _READINGS_DDL = (
        f"{KEY_DDL}, seq bigint, is_incomplete boolean, lacks_aqi boolean, n_received bigint, "
        "batch bigint"
    )
    _REPORT_DDL = (
        "station_id string, obs_date date, n_received bigint, n_readings bigint, "
        "n_incomplete bigint, n_missing_aqi bigint, last_ts timestamp_ntz"
    )
    _DAY = ["station_id", "obs_date"]

    def __init__(self, state_dir: Location, period: str = "month"):
        ts_partition = period_partition_expr("ts", period)
        date_partition = period_partition_expr("obs_date", period)
        self.readings = state_table(
            state_dir / "readings", self._READINGS_DDL, KEY
        ).open(ts_partition)
        self.days = state_table(state_dir / "days", self._REPORT_DDL, self._DAY).open(
            date_partition
        )

    def __call__(self, batch: Batch) -> None:
        received_df = filter_valid_timestamps(with_timestamp(batch.rows)).select(
            *KEY,
            "seq",
            (~is_clean()).alias("is_incomplete"),
            isnull("aqi").alias("lacks_aqi"),
            lit(1).alias("n_received"),
        )
        incoming_df = (batch.scratch / "arrived").save(
            _aggregate_by_key(received_df, batch.number)
        )
        partitions = self.readings.partitions_of(incoming_df)
        existing_df = self.readings.read(partitions).join(incoming_df, KEY, "left_semi")
        unprocessed_df = incoming_df.join(
            existing_df.where(col("batch") == batch.number), KEY, "left_anti"
        )
        self.readings.upsert(
            _aggregate_by_key(existing_df.unionByName(unprocessed_df), batch.number)
        )

        obs_date = col("ts").cast("date").alias("obs_date")
        readings_df = self.readings.read(partitions).select("*", obs_date)
        affected_df = readings_df.join(
            incoming_df.select("station_id", obs_date), self._DAY, "left_semi"
        )
        daily_stats_df = affected_df.groupBy(self._DAY).agg(
            F.sum("n_received").alias("n_received"),
            count("*").alias("n_readings"),
            count_if("is_incomplete").alias("n_incomplete"),
            count_if("lacks_aqi").alias("n_missing_aqi"),
            F.max("ts").alias("last_ts"),
        )
        self.days.upsert(daily_stats_df)

    def report(self) -> DataFrame:
        return self.days.read()


def _aggregate_by_key(df: DataFrame, batch_id: int) -> DataFrame:
    return df.groupBy(KEY).agg(
        F.max("seq").alias("seq"),
        max_by("is_incomplete", "seq").alias("is_incomplete"),
        max_by("lacks_aqi", "seq").alias("lacks_aqi"),
        F.sum("n_received").alias("n_received"),
        lit(batch_id).cast("bigint").alias("batch"),
    )
