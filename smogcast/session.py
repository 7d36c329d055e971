"""SparkSession defaults, tuning settings and helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Setting(NamedTuple):
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Stations with more rows than this are split into time slices that run in separate tasks.
SLICE_ROWS = Setting("spark.smogcast.sliceRows", 50_000)
# Per-task memory for split statistics in MLlib tree training. Higher values mean fewer passes.
TREE_MEMORY_MB = Setting("spark.smogcast.treeMemoryMB", 128)
# Row count threshold for broadcasting station and key tables. Larger tables are shuffled.
BROADCAST_ROWS = Setting("spark.smogcast.broadcastRows", 1_000_000)
# New tables are partitioned by day above this row count, by month above 1/30 of it, else by year.
DAILY_PARTITIONS_ABOVE = Setting("spark.smogcast.dailyPartitionsAbove", 500_000_000)
# Input size limit per streaming micro-batch, in bytes.
BATCH_BYTES = Setting("spark.smogcast.batchBytes", 64 * 2**30)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. They also run in any other session, in any time zone."""
    builder = SparkSession.builder.appName("smogcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_partition_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = 10_000
) -> int:
    """Return a partition count for compute-heavy work, where sizing by bytes would give too few."""
    cores = spark.sparkContext.defaultParallelism
    max_partitions = 16 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), cores
    )
    return min(max(n_rows // rows_per_task, cores), max_partitions)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions, all or `max_workers` at a time, and return results in order."""
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
