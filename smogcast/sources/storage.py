"""File system helpers for the storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from smogcast.session import create_small_df

# Input size is estimated from a sample of files, since each size lookup costs a storage request.
_MAX_SAMPLED_FILES = 256


@dataclass(frozen=True)
class Location:
    """A path on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        file_system, path = self._hadoop()
        return file_system.getFileStatus(path).getLen()

    def names(self) -> Iterator[str]:
        """List the entry names in this directory; empty if it doesn't exist."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return (entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        file_system, path = self._hadoop()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str = "") -> None:
        file_system, path = self._hadoop()
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite this path with `df` as Parquet and return a DataFrame that reads it back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read(
        self, ddl: str, partition_column: str = "", values: Iterable | None = None
    ) -> DataFrame:
        """Read the Parquet data, if any. If `values` is given, only those partitions are listed."""
        folders = (
            [self]
            if values is None
            else [self / f"{partition_column}={value}" for value in values]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_small_df(self.spark, [], ddl)
        options = {} if values is None else {"basePath": self.path}
        return self.spark.read.schema(ddl).options(**options).parquet(*paths)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique child path that is deleted only if the block exits without an error."""
        temp_location = self / f"{prefix}-{uuid.uuid4().hex}"
        yield temp_location
        file_system, path = temp_location._hadoop()
        file_system.delete(path, True)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of `df` without running a Spark job."""
    files = sorted(df.inputFiles())
    sample = [
        Location(df.sparkSession, unquote(uri))
        for uri in files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    return sum(file.size() for file in sample) * len(files) // max(len(sample), 1)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smogcast-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable RDD checkpointing in the shared directory, even if it was configured after startup."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark).path)


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared directory."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage for the lifetime of the application.

    Unlike a cache, the table survives executor loss and supports column pruning.
    """
    scratch_dir = new_folder(df.sparkSession, "smogcast-scratch")
    materialized_df = scratch_dir.save(df)
    file_system, path = scratch_dir._hadoop()
    file_system.deleteOnExit(path)
    return materialized_df
