"""Helpers for processing micro-batches with `foreachBatch`."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smogcast.sources.keyed_table import KeyedTable
from smogcast.sources.storage import Location, shared_folder

# Number of micro-batches between compactions of a stream's state tables.
BATCHES_PER_COMPACTION = 24


class Batch(NamedTuple):
    """A micro-batch, with a scratch directory that is deleted when the batch completes."""

    rows: DataFrame
    number: int
    scratch: Location


def state_table(folder: Location, ddl: str, key: list[str]) -> KeyedTable:
    """Return an auto-compacting table. Its stream is the sole writer, so no other job can compact it."""
    return KeyedTable(folder, ddl, key, compact_every=BATCHES_PER_COMPACTION)


def start(
    stream: DataFrame,
    handle: Callable[[Batch], object],
    checkpoint: Location,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handle`, resuming from `checkpoint`.

    The query stops once it has caught up, unless `every` sets a trigger interval such as `1 hour`.
    """
    shared_dir = shared_folder(stream.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with shared_dir.temporary("smogcast-batch") as scratch_dir:
            handle(Batch(batch_df, batch_id, scratch_dir))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint.path).start()
