"""Window operations on station time series that stay parallel under data skew.

A window partitioned by `station_id` would put a whole station in one task. Instead, `slice_series`
splits each long series into time slices of similar size, with enough overlapping rows for their lags
and leads. All windows then share one shuffle and one sort, and the results are identical to those
of the unsplit series. Cumulative operations (`number_sliced_rows`, `with_last_match_time`) combine
results across slices using one summary row per slice.
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from smogcast.operators.skew import join_stations, find_skewed_stations
from smogcast.schema import KEY
from smogcast.session import create_small_df
from smogcast.sources.storage import estimate_input_bytes

# Number of timestamps randomly sampled per slice as candidate split points.
SAMPLES_PER_SLICE = 1_024
# A timestamp sampled more often than this indicates that duplicates make up much of its slice.
MAX_DRAWS_PER_SAMPLE = 4
# Approximate number of sampled timestamps per range partition, each sorted by one task.
MARKS_PER_RANGE = 2**17
# Approximate number of rows a task buffers while pruning rows that are too old for `tail`.
PRUNE_BUFFER_ROWS = 200_000
# Approximate input file bytes per sort task, before pruning. Decoded rows are ten times larger.
TAIL_TASK_BYTES = 8 * 2**20

# Window spec for lags, leads and row frames over the result of `slice_series`.
SLICE_WINDOW = "partition by station_id, slice_no order by ts"
_PRECEDING_FRAME = "rows between unbounded preceding and 1 preceding"
_PRECEDING_SLICES_WINDOW = (
    f"partition by station_id order by slice_no {_PRECEDING_FRAME}"
)


class _SliceBoundaries(NamedTuple):
    """The slice boundaries of one series, in time order.

    At each boundary, the later slice owns the rows starting at `own_from` and its overlap starts at
    `lent_from`. The earlier slice's overlap ends at `lent_until` (exclusive).
    """

    station_id: str
    own_from: list[datetime]
    lent_from: list[datetime]
    lent_until: list[datetime]


_BOUNDARY_TIME_FIELDS = _SliceBoundaries._fields[1:]
_BOUNDARIES_SCHEMA = ", ".join(
    ["station_id string", *(f"{x} array<timestamp_ntz>" for x in _BOUNDARY_TIME_FIELDS)]
)


def slice_series(rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Deduplicate each series and split it into slices for windows over `SLICE_WINDOW`.

    Adds `is_own` and `slice_no`, which is null for an unsplit series and otherwise increases with
    time to 0 in the latest slice. A slice overlaps its neighbours by at least `before` preceding and
    `after` following rows, so filter on `is_own` once the windows are computed. Rows with the same
    key are assumed to be exact duplicates.

    Finding the split points runs one job over the key columns, and a second if any station is skewed.
    """
    return _drop_duplicates(_with_slices(rows, before, after))


def _drop_duplicates(rows: DataFrame) -> DataFrame:
    flagged = rows.selectExpr("*", f"ts <=> lag(ts) over ({SLICE_WINDOW}) as is_copy")
    return flagged.where("not is_copy").drop("is_copy")


def _with_slices(rows: DataFrame, before: int, after: int) -> DataFrame:
    samples = _sample_split_points(rows, before, after)
    if any(sample.is_crowded for sample in samples):
        # Duplicates of one key can't be split across slices, so deduplicate before the window shuffle.
        rows = rows.dropDuplicates(KEY)
    boundaries = _build_boundaries([sample for sample in samples if sample.is_cut])
    if not boundaries:
        return rows.selectExpr("*", "bigint(null) as slice_no", "true as is_own")
    return _assign_slices(rows, boundaries)


def _sample_split_points(rows: DataFrame, before: int, after: int) -> list[Row]:
    """Collect split points for skewed stations, plus each station's first sample per range partition.

    Every sample is a row of its series, so a lag of `before` samples covers at least that many rows.
    Sampling therefore affects only how balanced the slices are, never the results.
    """
    row_counts, slice_rows = find_skewed_stations(rows)
    if not row_counts:
        return []

    stride = min(SAMPLES_PER_SLICE, slice_rows)
    station_ids = create_small_df(
        rows.sparkSession, zip(row_counts), "station_id string"
    )
    sampled_keys = rows.select(KEY).sample(stride / slice_rows, seed=0)
    samples = (
        sampled_keys.join(broadcast(station_ids), "station_id").groupBy(KEY).count()
    )
    n_ranges = sum(row_counts.values()) * stride // slice_rows // MARKS_PER_RANGE + 1
    partitioned = samples.repartitionByRange(n_ranges, *KEY).withColumn(
        "range", spark_partition_id()
    )
    partition_window = Window.partitionBy("range", "station_id")
    ordered_window = partition_window.orderBy("ts")
    candidates = partitioned.select(
        *KEY,
        lag("ts", before).over(ordered_window).alias("lent_from"),
        lead("ts", after).over(ordered_window).alias("lent_until"),
        row_number().over(ordered_window).alias("mark_no"),
        (F.max("count").over(partition_window) > MAX_DRAWS_PER_SAMPLE).alias(
            "is_crowded"
        ),
    )
    is_split_point = expr(
        f"mark_no % {stride} = 0 and lent_from is not null and lent_until is not null"
    )
    return (
        candidates.withColumn("is_cut", is_split_point)
        .where("is_cut or mark_no = 1")
        .collect()
    )


def _build_boundaries(split_points: list[Row]) -> list[_SliceBoundaries]:
    return [
        _SliceBoundaries(
            station_id,
            *zip(*[(point.ts, point.lent_from, point.lent_until) for point in points]),
        )
        for station_id, points in groupby(
            sorted(split_points), key=lambda point: point.station_id
        )
    ]


def _assign_slices(rows: DataFrame, boundaries: list[_SliceBoundaries]) -> DataFrame:
    """Replicate each row to the slices that need it, using binary search on its station's boundaries."""
    lookup = broadcast(
        create_small_df(rows.sparkSession, boundaries, _BOUNDARIES_SCHEMA)
    )
    joined = rows.join(lookup, "station_id", "left")
    joined = joined.withColumns(
        {f"past_{field}": lit(0) for field in _BOUNDARY_TIME_FIELDS}
    )
    for bit in reversed(
        range(max(len(bounds.own_from) for bounds in boundaries).bit_length())
    ):
        steps = {
            x: f"if(get({x}, past_{x} + {2**bit - 1}) <= ts, {2**bit}, 0)"
            for x in _BOUNDARY_TIME_FIELDS
        }
        joined = joined.withColumns(
            {f"past_{x}": expr(f"past_{x} + {steps[x]}") for x in steps}
        )
    index_cols = [f"past_{field}" for field in _BOUNDARY_TIME_FIELDS]
    indexed = joined.select(
        *rows.columns, *index_cols, array_size("own_from").alias("n_cuts")
    )
    slice_indices = explode(sequence("past_lent_until", "past_lent_from"))
    return indexed.withColumn("reader", slice_indices).selectExpr(
        *rows.columns,
        "bigint(reader - n_cuts) as slice_no",
        "reader = past_own_from as is_own",
    )


def _summarize_slices(rows: DataFrame, aggregate: str) -> DataFrame:
    """Aggregate split series to one row per slice, giving at most two rows per split point."""
    slices = rows.where("slice_no is not null").groupBy("station_id", "slice_no")
    return slices.agg(expr(f"{aggregate} as summary"))


def number_sliced_rows(rows: DataFrame) -> DataFrame:
    """Add a zero-based, time-ordered `row_no` and the station's `n_rows`. Expects only `is_own` rows."""
    offsets = _summarize_slices(rows, "count(*)").selectExpr(
        "station_id",
        "slice_no",
        f"sum(summary) over ({_PRECEDING_SLICES_WINDOW}) as n_earlier",
        "sum(summary) over (partition by station_id) as n_in_series",
    )
    full_slice_window = (
        f"{SLICE_WINDOW} rows between unbounded preceding and unbounded following"
    )
    numbered = rows.selectExpr(
        "*",
        f"row_number() over ({SLICE_WINDOW}) as place",
        f"count(*) over ({full_slice_window}) as n_in_slice",
    )
    return numbered.join(
        broadcast(offsets), ["station_id", "slice_no"], "left"
    ).selectExpr(
        "* except (place, n_in_slice, n_earlier, n_in_series)",
        "coalesce(n_earlier, 0) + place - 1 as row_no",
        "coalesce(n_in_series, n_in_slice) as n_rows",
    )


def with_last_match_time(rows: DataFrame, output_col: str, condition: str) -> DataFrame:
    """Add the timestamp of the latest preceding row matching `condition`. Expects only `is_own` rows."""
    last_match_sql = f"max(if({condition}, ts, null))"
    prior_slice_matches = _summarize_slices(rows, last_match_sql).selectExpr(
        "station_id",
        "slice_no",
        f"max(summary) over ({_PRECEDING_SLICES_WINDOW}) as inherited",
    )
    return (
        rows.selectExpr(
            "*",
            f"{last_match_sql} over ({SLICE_WINDOW} {_PRECEDING_FRAME}) as in_slice",
        )
        .join(broadcast(prior_slice_matches), ["station_id", "slice_no"], "left")
        .selectExpr(
            "* except (in_slice, inherited)",
            f"coalesce(in_slice, inherited) as {output_col}",
        )
    )


def distinct_rows(rows: DataFrame, gather_by: str | None = None) -> DataFrame:
    """Deduplicate by key. Sorting is cheaper than hashing wide rows that are mostly distinct.

    Given a `gather_by` column derived from the key, the same shuffle range-partitions the rows
    evenly by that column and the key, ready for a partitioned write.
    """
    if gather_by is None:
        return slice_series(rows).drop("slice_no", "is_own")
    if any(sample.is_crowded for sample in _sample_split_points(rows, 0, 0)):
        rows = rows.dropDuplicates(KEY)
    duplicate_rank = row_number().over(
        Window.partitionBy(gather_by, *KEY).orderBy(lit(0))
    )
    partitioned = rows.repartitionByRange(gather_by, *KEY)
    return (
        partitioned.withColumn("copy_no", duplicate_rank)
        .where("copy_no = 1")
        .drop("copy_no")
    )


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Deduplicate the rows and add a zero-based, time-ordered `row_no` per station."""
    return number_sliced_rows(slice_series(rows)).drop("slice_no", "is_own", "n_rows")


def find_tail_starts(rows: DataFrame, length: int) -> DataFrame:
    """Find each station's latest midnight (`since`) followed by at least `length` hours with data, if any.

    Counts hours rather than rows because duplicates can't inflate them and a day fits in one bitmask.
    """
    hour_count = expr("bit_count(bit_or(shiftleft(1, hour(ts)))) as n_hours")
    daily = rows.groupBy("station_id", col("ts").cast("date").alias("obs_date")).agg(
        hour_count
    )
    cumulative_hours = F.sum("n_hours").over(
        Window.partitionBy("station_id").orderBy(desc("obs_date"))
    )
    eligible_days = daily.withColumn("n_since", cumulative_hours).where(
        col("n_since") >= length
    )
    return eligible_days.groupBy("station_id").agg(
        F.max("obs_date").cast("timestamp_ntz").alias("since")
    )


def extend_lookback(rows: DataFrame, start_times: DataFrame, length: int) -> DataFrame:
    """Move each station's `since` back by at least `length` distinct rows, or to null (full history)."""
    earlier = join_stations(rows.select(KEY), start_times, "ts", "inner").where(
        "ts < since"
    )
    return start_times.select("station_id").join(
        find_tail_starts(earlier, length), "station_id", "left"
    )


def rows_since(rows: DataFrame, start_times: DataFrame) -> DataFrame:
    """Return each station's rows at or after its `since`, or all its rows if `since` is null."""
    joined = join_stations(rows, start_times, "ts", "inner")
    return joined.where("since is null or ts >= since").select(rows.columns)


def _prune_tail_candidates(rows: DataFrame, length: int) -> DataFrame:
    """Within each task's buffer, deduplicate and keep the latest `length` timestamps per station."""

    def keep_latest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = table.select(KEY).to_pandas(categories=["station_id"])
        ts_by_station = keys.ts.groupby(keys.station_id.cat.codes, sort=False)
        is_old = ts_by_station.rank(method="dense", ascending=False).to_numpy() > length
        return table.filter(~is_old & ~keys.duplicated().to_numpy()).to_batches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > PRUNE_BUFFER_ROWS:
                buffer = keep_latest(buffer)
                if sum(map(len, buffer)) > PRUNE_BUFFER_ROWS // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from keep_latest(buffer)

    return rows.mapInArrow(prune_partition, rows.schema)


def _repartition_by_station(rows: DataFrame) -> DataFrame:
    """Repartition by station, scaling with input size regardless of the session's shuffle partitions."""
    n_partitions = -(-estimate_input_bytes(rows) // TAIL_TASK_BYTES)
    if n_partitions <= 1:
        return rows.repartition("station_id")
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        "station_id",
    )


def tail(rows: DataFrame, length: int) -> DataFrame:
    """Return the latest `length` distinct rows of each series, partitioned for `SLICE_WINDOW`.

    Old rows and duplicates are pruned map-side, so a full buffer emits at most `length` rows per
    station and no slicing is needed. Nothing is sorted before the shuffle: when files interleave many
    stations, that would sort nearly all the history a task reads. After the shuffle, the amount each
    task sorts doesn't grow with the table.
    """
    pruned = _repartition_by_station(_prune_tail_candidates(rows, length)).selectExpr(
        "*", "bigint(null) as slice_no"
    )
    deduped = _drop_duplicates(pruned).selectExpr(
        "*", f"lead(ts, {length}) over ({SLICE_WINDOW}) as displaced_at"
    )
    return deduped.where("displaced_at is null").drop("displaced_at")
