"""A partitioned, merge-on-read Parquet table with one row per key and deferred compaction."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from smogcast.operators.skew import split_by_spans, time_spans
from smogcast.sources.storage import Location

_CREATED = "_created"
_PARTITIONING = "_partitioning"
_READY = "_ready"
_PUBLISHED = "_published"
# Minimum number of station hash buckets used when writing a partition.
_FILE_GROUPS = 8
# An upload to at most this many partitions writes few files per task, so it can skip clustering.
_FEW_PARTITIONS = 12


def clustered(rows: DataFrame) -> DataFrame:
    """Cluster rows by `part` to avoid small files; the rebalance hint splits large partitions."""
    bucketed_df = rows.withColumn(
        "file_group", pmod(xxhash64("station_id"), lit(_FILE_GROUPS))
    )
    return bucketed_df.hint("rebalance", "part", "file_group").drop("file_group")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with compacted base data in `rows` and numbered uploads in `appended`.

    Upserts are append-only, so their cost is proportional to their input. Readers see the latest
    upload of each key. If its `sequence` column is non-null, they instead see the key's row with the
    highest sequence value, so a log can be uploaded out of order or replayed.

    Compaction runs on `compact` or after every `compact_every` uploads. It stages the merged data of
    the changed partitions and publishes it by dynamic partition overwrite. Publishing is not atomic,
    but the next writer retries it after an interruption, so no rows are lost or duplicated.

    With `is_series`, the table is keyed by station and time, and its uploads should be cheap to scan.
    Readers then shuffle only the base rows within the time range of each station's uploaded rows.
    """

    location: Location
    ddl: str
    key: list[str]
    sequence: str | None = None
    compact_every: int | None = None
    is_series: bool = False

    def exists(self) -> bool:
        return (self.location / _CREATED).exists()

    def open(
        self,
        partition_expr: str,
        load_initial: Callable[[], DataFrame] | None = None,
        repartition: Callable[[DataFrame], DataFrame] = clustered,
    ) -> "KeyedTable":
        """Open the table for writing: create it from `load_initial` if missing, or else recover it.

        `partition_expr` is a SQL expression that maps a key to its partition. An existing table keeps
        its original expression. `repartition` receives the initial rows, with the partition value in
        `part`, and distributes them across the write tasks.
        """
        if self.exists():
            self._finish_interrupted_compaction()
            return self
        (self.location / _PARTITIONING).write_text(partition_expr)
        if load_initial:
            initial_df = _mark_not_deleted(load_initial()).withColumn(
                "part", self._partition()
            )
            self._write(repartition(initial_df), "rows", "static")
        (self.location / _CREATED).write_text()
        return self

    def last_upload(self) -> int:
        """Return the ID of the most recently started upload, or 0 if there is none."""
        return max(map(int, (self.location / "_uploads").names()), default=0)

    def partitions_of(self, keys_df: DataFrame) -> list[str]:
        """Return the distinct partition values for the keys in `keys_df`."""
        return [
            name for (name,) in keys_df.select(self._partition()).distinct().collect()
        ]

    def compacted(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the table's rows as of the last compaction."""
        return (
            self._files("rows", partitions).where("not deleted").select(self._columns)
        )

    def appended(self) -> DataFrame:
        """Return all rows uploaded since the last compaction, including superseded ones."""
        return self._files("appended").where("not deleted").select(self._columns)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Only partitions with uploads are merged."""
        unchanged_df, latest_df = self.read_in_parts(partitions)
        return unchanged_df.union(latest_df)

    def read_in_parts(
        self, partitions: Iterable[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read as (unchanged, merged) rows. Unchanged keys have no upload since the last compaction."""
        changed = self._partitions("appended")
        requested = (
            self._partitions("rows") | changed
            if partitions is None
            else set(partitions)
        )
        if not changed & requested:
            unchanged_df = self.compacted(partitions)
            return unchanged_df, unchanged_df.limit(0)
        merged_dfs = self._merged(changed & requested)
        unchanged_df, latest_df = (
            df.where("not deleted").select(self._columns) for df in merged_dfs
        )
        return self.compacted(requested - changed).union(unchanged_df), latest_df

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, order: str | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `delete`.

        Keys must be unique, unless `order` names an integer column whose highest value wins.
        """
        self._finish_interrupted_compaction()
        order_col = (col(order) if order else lit(0)).cast("bigint").alias("place")
        changes_df = _mark_not_deleted(rows.select(*self._columns, order_col))
        if delete is not None:
            tombstones_df = delete.select(self.key).withColumn("deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("part", self._partition())
        if not self.is_series or len(self.partitions_of(changes_df)) > _FEW_PARTITIONS:
            changes_df = clustered(changes_df)
        upload_id = self.last_upload() + 1
        (self.location / "_uploads" / str(upload_id)).write_text()
        self._write(changes_df.withColumn("upload", lit(upload_id)), "appended")
        if self.compact_every and upload_id % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Merge uploads into the base data. Partitions without uploads are not rewritten."""
        self._finish_interrupted_compaction()
        if changed := self._partitions("appended"):
            with (self.location / "staged").temporary("compaction") as staging_dir:
                unchanged_df, latest_df = self._merged(changed)
                unchanged_df.union(latest_df).withColumn(
                    "part", self._partition()
                ).write.parquet(staging_dir.path)
                with staging_dir.temporary(_READY) as ready_marker:
                    ready_marker.write_text()
                    self._publish(staging_dir)

    def _merged(self, partitions: set[str]) -> tuple[DataFrame, DataFrame]:
        """Return the base rows that need no merge, and the latest row for every other key.

        Deletes are retained as tombstones because a dynamic overwrite skips empty partitions.
        """
        base_df = self._files("rows", partitions)
        appended_df = self._files("appended", partitions)
        out_of_range_df = base_df.limit(0)
        if self.is_series:
            base_df, out_of_range_df = split_by_spans(base_df, time_spans(appended_df))
        value_columns = [name for name in self._columns if name not in self.key]
        row = struct(*value_columns, "deleted")
        candidates_df = appended_df
        latest = max_by(row, struct("upload", "place"))
        if self.sequence:
            has_sequence = col(self.sequence).isNotNull()
            candidates_df = appended_df.unionByName(base_df.where(has_sequence))
            base_df = base_df.where(~has_sequence)
            latest_by_sequence = max_by(row, struct(self.sequence, "upload"))
            latest = when(latest[self.sequence].isNull(), latest).otherwise(
                latest_by_sequence
            )
        latest_df = (
            candidates_df.groupBy(self.key)
            .agg(latest.alias("winner"))
            .select(*self.key, "winner.*")
        )
        unchanged_df = out_of_range_df.unionByName(
            base_df.join(appended_df, self.key, "left_anti")
        )
        return unchanged_df.select(latest_df.columns), latest_df

    def _finish_interrupted_compaction(self) -> None:
        for name in (self.location / "staged").names():
            staging_dir = self.location / "staged" / name
            markers = [file for file in staging_dir.names() if file.startswith("_")]
            if _PUBLISHED not in markers and any(
                marker.startswith(_READY) for marker in markers
            ):
                self._publish(staging_dir)
                (staging_dir / _PUBLISHED).write_text()

    def _publish(self, staging_dir: Location) -> None:
        staged_df = staging_dir.read(f"{self.ddl}, deleted boolean, part string")
        self._write(clustered(staged_df), "rows", "dynamic")
        self._write(staged_df.limit(0), "appended", "static")

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names

    def _partition(self) -> Column:
        return expr((self.location / _PARTITIONING).read_text())

    def _partitions(self, folder: str) -> set[str]:
        names = (self.location / folder).names()
        return {
            name.removeprefix("part=") for name in names if name.startswith("part=")
        }

    def _files(self, folder: str, partitions: Iterable[str] | None = None) -> DataFrame:
        ddl = f"{self.ddl}, deleted boolean, upload int, place bigint, part string"
        return (self.location / folder).read(ddl, "part", partitions)

    def _write(
        self, rows: DataFrame, folder: str, overwrite_mode: str | None = None
    ) -> None:
        writer = rows.sortWithinPartitions("part", *self.key).write.partitionBy("part")
        writer = writer.option("partitionOverwriteMode", overwrite_mode or "static")
        writer.parquet(
            (self.location / folder).path, "overwrite" if overwrite_mode else "append"
        )


def _mark_not_deleted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("deleted", lit(False))


def period_partition_expr(time_column: str, period: str = "month") -> str:
    """Return SQL that partitions by the `year`, `month` or `day` of a date or wall-clock time."""
    prefix_length = {
        "year": len("YYYY"),
        "month": len("YYYY-MM"),
        "day": len("YYYY-MM-DD"),
    }[period]
    return f"left(string(date({time_column})), {prefix_length})"


def station_partition_expr(spark: SparkSession) -> str:
    """Return SQL that hash-partitions stations into `spark.sql.shuffle.partitions` buckets."""
    return f"string(pmod(xxhash64(station_id), {spark.conf.get('spark.sql.shuffle.partitions')}))"
