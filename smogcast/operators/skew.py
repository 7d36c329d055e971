"""Detection of skewed stations (too many rows for one task) and skew-aware joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from smogcast.session import BROADCAST_ROWS, SLICE_ROWS, create_small_df

# Maximum number of split points; beyond it, the slice size increases instead. This bounds the
# metadata collected or broadcast for skewed stations, regardless of data volume.
MAX_CUTS = 32_768
# Maximum number of stations to filter with an IN list. Larger sets use a semi join.
MAX_LISTED_STATIONS = 100


def find_skewed_stations(rows: DataFrame) -> tuple[dict[str, int], int]:
    """Return the row counts of stations that exceed one slice, and the slice size in rows."""
    slice_rows = SLICE_ROWS.get(rows.sparkSession)
    row_counts = (
        rows.groupBy("station_id").agg(expr("count(*) as n")).where(f"n > {slice_rows}")
    )
    largest = row_counts.orderBy(desc("n")).limit(MAX_CUTS).collect()
    slice_rows = max(slice_rows, sum(n for _, n in largest) // MAX_CUTS)
    return {station_id: n for station_id, n in largest if n > slice_rows}, slice_rows


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROWS.get(df.sparkSession)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table that is unique on the join key `on`, which includes the station.

    Rows of skewed stations are salted by hashing their `spread_by` column, and only those stations'
    lookup rows are replicated.
    """
    row_counts, slice_rows = find_skewed_stations(rows)
    salt_counts = [
        (station_id, n // slice_rows + 1) for station_id, n in row_counts.items()
    ]
    salts = broadcast(
        create_small_df(
            rows.sparkSession, salt_counts, "station_id string, n_salts bigint"
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(salts, "station_id", "left").fillna({"n_salts": 1})
        return with_salt_counts.selectExpr("* except (n_salts)", f"{salt_sql} as salt")

    left = add_salt(rows, f"pmod(xxhash64({spread_by}), n_salts)")
    right = add_salt(lookup, "explode(sequence(0, n_salts - 1))")
    return left.join(right, [*on, "salt"], how).drop("salt")


def join_stations(
    rows: DataFrame, stations: DataFrame, spread_by: str, how: str
) -> DataFrame:
    """Join `rows` to a table with one row per station, which should be cheap to count.

    Uses a broadcast join if `stations` is small enough, and a salted join otherwise.
    """
    if _is_broadcastable(stations):
        return rows.join(broadcast(stations), "station_id", how)
    return salted_join(rows, stations, ["station_id"], spread_by, how)


def filter_by_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter observations to the given distinct stations, using predicate pushdown for small sets."""
    ids = stations.select("station_id")
    if len(id_rows := ids.take(MAX_LISTED_STATIONS + 1)) <= MAX_LISTED_STATIONS:
        return observations.where(
            col("station_id").isin([station_id for (station_id,) in id_rows])
        )
    return join_stations(observations, ids, "ts", "left_semi")


def time_spans(rows: DataFrame) -> DataFrame:
    """Return each station's `first_ts` and `last_ts`."""
    return rows.groupBy("station_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def split_by_spans(rows: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may fall within another table's `time_spans` and those outside them.

    The latter share no key with that table, so they can skip the join shuffle. If `spans` is too
    large to broadcast, all rows are returned in the first DataFrame.
    """
    if not _is_broadcastable(spans):
        return rows, rows.limit(0)
    joined = rows.join(broadcast(spans), "station_id", "left")
    is_within = col("ts").between(col("first_ts"), col("last_ts")).eqNullSafe(True)
    return joined.where(is_within).select(rows.columns), joined.where(
        ~is_within
    ).select(rows.columns)


def join_payloads(
    payloads: DataFrame, selected: DataFrame, key: list[str]
) -> DataFrame:
    """Join deduplicated payloads to `selected`, which should be cheap to count.

    Duplicate payloads are combined map-side before any shuffle, however many there are.
    """
    if _is_broadcastable(selected):
        return payloads.join(broadcast(selected), key).dropDuplicates([*key, "feed"])
    return payloads.dropDuplicates([*key, "feed"]).join(selected, key)
