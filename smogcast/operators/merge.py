"""Merge the backfill and live logs into one row per station and timestamp.

Rows that share a key are deduplicated by `precedence`. The selected row is kept as is: its nulls
are not filled from the other rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from smogcast.functions.numbers import normalize_nans
from smogcast.functions.times import parse_wall_time
from smogcast.operators.skew import split_by_spans, time_spans
from smogcast.schema import KEY, VALUE_COLUMNS


def with_timestamp(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `ts_text` into `ts`. Invalid timestamps become null unless `strict` is set."""
    return normalize_nans(log).withColumn("ts", parse_wall_time(col("ts_text"), strict))


def combine_logs(
    history: DataFrame,
    live: DataFrame,
    fetched: DataFrame | None = None,
    polled: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Union both logs, adding `source`, `ts` and `precedence` columns.

    Live rows take precedence over history rows. Within a log, rows are ordered by `seq`, followed
    by any newly `fetched` or `polled` observations, whose `seq` is the fetch time in microseconds.
    """

    def with_precedence(
        df: DataFrame, source: str, is_new: bool, position: str = "0"
    ) -> DataFrame:
        fields = f"{source == 'live'} as is_live, {is_new} as is_new, seq, bigint({position}) as place"
        return df.selectExpr(
            f"'{source}' as source", "*", f"struct({fields}) as precedence"
        )

    def with_seq(df: DataFrame) -> DataFrame:
        return df.withColumn("seq", unix_micros("fetched_at"))

    dfs = [
        with_precedence(with_timestamp(history, strict), "history", is_new=False),
        with_precedence(with_timestamp(live, strict), "live", is_new=False),
    ]
    if fetched is not None:
        fetch_pos = "shiftleft(bigint(unix_date(chunk_start)), 32) + pos"
        dfs.append(
            with_precedence(
                with_seq(fetched), "history", is_new=True, position=fetch_pos
            )
        )
    if polled is not None:
        dfs.append(with_precedence(with_seq(polled), "live", is_new=True))
    return stack(dfs).select(dfs[0].columns)


def stack(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Return the log rows whose timestamp was parsed successfully."""
    return df.where(col("ts").isNotNull())


def filter_invalid_timestamps(df: DataFrame) -> DataFrame:
    """Return the log rows whose timestamp failed to parse, without `ts` and `precedence`."""
    return df.where(col("ts").isNull()).drop("ts", "precedence")


def _deduplicate_by_key(
    df: DataFrame, row_selector: Column, *aggregates: Column
) -> DataFrame:
    deduplicated = df.groupBy(KEY).agg(row_selector.alias("kept"), *aggregates)
    return deduplicated.select("*", "kept.*").drop("kept")


def keep_last(
    df: DataFrame, order_by: str, columns: list[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate by key, keeping `columns` from the row with the highest `order_by` value."""
    return _deduplicate_by_key(df, max_by(struct(columns), order_by))


def keep_first(
    df: DataFrame, order_by: str, columns: list[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate by key, keeping `columns` from the row with the lowest `order_by` value."""
    return _deduplicate_by_key(df, min_by(struct(columns), order_by))


def merge_logs(logs: DataFrame) -> DataFrame:
    """Return the highest-precedence row for each key, with the key's row count in each log."""
    return _deduplicate_by_key(
        filter_valid_timestamps(logs),
        max_by(struct("source", *VALUE_COLUMNS), "precedence"),
        count_if(col("source") == "history").alias("n_history"),
        count_if(col("source") == "live").alias("n_live"),
    )


def preview_upsert(stored: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the result of upserting the combined logs into `stored`, without writing anything."""
    # Stored rows have a null precedence, which sorts before every other value inside a struct.
    candidates = stack([stored, filter_valid_timestamps(logs)]).withColumn(
        "rank", struct("precedence")
    )
    return keep_last(candidates, "rank")


def classify_upserts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each row of `updates` as `inserted`, `updated` or `unchanged` against `stored`.

    Only rows where a station's time ranges overlap in both inputs are shuffled for the comparison.
    """
    overlapping_stored, _ = split_by_spans(stored, time_spans(updates))
    overlapping_updates, inserts = split_by_spans(updates, time_spans(stored))
    existing = overlapping_stored.select(*KEY, struct(VALUE_COLUMNS).alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == struct(VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    classified = overlapping_updates.join(existing, KEY, "left").select(
        *KEY, outcome.alias("outcome")
    )
    return classified.union(inserts.select(*KEY, lit("inserted")))
