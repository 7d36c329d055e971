"""Readers for the input tables, each a Parquet file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from smogcast.schema import INPUT_TABLES
from smogcast.session import BATCH_BYTES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of an input table."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default, Spark skips new files whose modification time is over a week old.
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob can also match a single file.
    path_glob = table_path(data_dir, "{" + name + "}")
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.get(spark)).parquet(
        path_glob
    )
