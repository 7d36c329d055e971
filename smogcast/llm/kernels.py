"""Run NumPy kernels over Arrow batches, in chunks small enough to fit in the CPU cache.

Rows are never split across chunks, so task memory scales with the largest row, not the table size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**18

# Takes a chunk of rows and returns the output columns by name.
Kernel = Callable[[pa.RecordBatch], dict]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last item, is below `limit`."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _reuse_freed_memory() -> None:
    """Prevent the allocator from releasing each chunk's temporary arrays to the OS.

    glibc retains freed memory up to twice the largest block freed so far, capped at 64 MiB.
    Without this, page faults cost several times as much as the computation.
    """
    np.empty(31 * 2**20, np.uint8)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    _reuse_freed_memory()
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in split_by_weight(_row_bytes(batch), chunk_bytes)
        )


def _iter_group_chunks(
    batches: Iterable[pa.RecordBatch], group_key: str
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of complete groups. The input must be sorted by `group_key`."""
    _reuse_freed_memory()
    pending = []
    for incoming in filter(len, batches):
        batch = pa.concat_batches([*pending, incoming])
        keys = batch[group_key].to_numpy()
        offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.add.reduceat(_row_bytes(batch), offsets[:-1])
        chunks = [
            batch[offsets[start] : offsets[end]]
            for start, end in split_by_weight(sizes, CHUNK_BYTES)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _apply_kernel(
    df: DataFrame, split_batches: Callable, kernel: Kernel, ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_batches(batches):
        return (
            pa.RecordBatch.from_pydict(kernel(chunk), schema)
            for chunk in split_batches(batches)
        )

    return df.mapInArrow(process_batches, ddl)


def map_chunks(
    df: DataFrame, kernel: Kernel, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `kernel` to each chunk of `df`. The kernel may return any number of rows."""
    return _apply_kernel(
        df, lambda batches: _iter_chunks(batches, chunk_bytes), kernel, ddl
    )


def map_groups(
    df: DataFrame, group_key: str, order_by: Sequence[str], kernel: Kernel, ddl: str
) -> DataFrame:
    """Like `map_chunks`, but rows sharing an integer `group_key` stay in one chunk, sorted by `order_by`.

    The caller must limit group sizes. Unlike `applyInArrow`, this batches small groups into one call.
    """
    sorted_df = df.repartition(group_key).sortWithinPartitions(group_key, *order_by)
    return _apply_kernel(
        sorted_df, lambda batches: _iter_group_chunks(batches, group_key), kernel, ddl
    )


def map_rows(kernel: Kernel, ddl: str, **inputs: Column) -> Column:
    """Build a struct column by applying `kernel`, which must return one row per row of `inputs`."""
    return_type = StructType.fromDDL(ddl)
    input_names = list(inputs)
    schema = to_arrow_schema(return_type)

    def process_columns(*columns: pa.Array) -> pa.Array:
        chunks = _iter_chunks(
            [pa.record_batch(list(columns), names=input_names)], CHUNK_BYTES
        )
        results = [
            pa.RecordBatch.from_pydict(kernel(chunk), schema) for chunk in chunks
        ]
        empty_batch = pa.RecordBatch.from_pylist([], schema)
        return pa.concat_batches([empty_batch, *results]).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return arrow_udf(process_columns, return_type).asNondeterministic()(
        *inputs.values()
    )


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
