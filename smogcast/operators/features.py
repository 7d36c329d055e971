"""Feature and target engineering for the training and serving DataFrames.

Offsets count the rows of a station's clean series, not hours: after a gap, `aqi_lag_24h` is more
than a day old.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from smogcast.functions.numbers import normalize_nans
from smogcast.functions.times import iso_text
from smogcast.operators.series import (
    SLICE_WINDOW,
    number_sliced_rows,
    slice_series,
    tail,
)
from smogcast.operators.skew import split_by_spans, time_spans
from smogcast.schema import (
    FEATURES,
    HORIZONS,
    KEY,
    READINGS_PER_DAY,
    REQUIRED_POLLUTANTS,
    TARGETS,
    VALUE_COLUMNS,
    target_name,
)

# Default lag offsets and rolling window sizes, in rows.
AQI_LAGS = (1, 3, 24)
MEAN_WINDOWS = (6, 24, 48, 72)
PRESSURE_LAG = 24

# A forecast needs enough rows for the longest rolling mean, and can fall back by up to ten rows
# when the latest rows have missing values.
HISTORY_NEEDED = max(MEAN_WINDOWS)
BUFFER_ROWS = 10
RECENT_ROWS = HISTORY_NEEDED + BUFFER_ROWS
# Lead offset, in rows, of the longest horizon's target.
MAX_TARGET_LEAD = max(HORIZONS) * READINGS_PER_DAY

# Percentage of each series used for training, and sampling settings for model explanations.
TRAIN_PERCENT = 80
SAMPLE_ROWS = 1_000
SAMPLE_SEED = 42


def is_clean() -> Column:
    """Return a predicate that checks an observation has all the required pollutants."""
    return expr(
        " and ".join(f"{p} is not null and not isnan({p})" for p in REQUIRED_POLLUTANTS)
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """Filter to observations with all the required pollutants. Other values may still be null."""
    return normalize_nans(observations.select(*KEY, *VALUE_COLUMNS).where(is_clean()))


def _with_window_features(
    series: DataFrame,
    lags: Sequence[int] = AQI_LAGS,
    windows: Sequence[int] = MEAN_WINDOWS,
    pressure_lag: int = PRESSURE_LAG,
    horizons: Sequence[int] = (),
) -> DataFrame:
    """Add lag, rolling mean and trend features to a sliced series, plus targets for `horizons`.

    Spark recomputes a sliding frame for every row, so multi-day windows are built from lagged
    one-day sums. A missing AQI propagates as NaN, making any sum that includes it null.
    """

    def lag_sql(column: str, offset: int) -> str:
        return f"lag({column}, {offset}) over ({SLICE_WINDOW})" if offset else column

    def rolling_sum_sql(size: int) -> str:
        total = f"sum(coalesce(aqi, double('nan'))) over ({SLICE_WINDOW} rows {size - 1} preceding)"
        return f"if(row_number() over ({SLICE_WINDOW}) >= {size}, nanvl({total}, null), null)"

    def rolling_mean_sql(size: int, span: int) -> str:
        terms = [lag_sql(f"sum_{span}", offset) for offset in range(0, size, span)]
        return f"({' + '.join(terms)}) / {size}"

    spans = {
        size: size if size % READINGS_PER_DAY else READINGS_PER_DAY for size in windows
    }
    sums = {f"sum_{span}": expr(rolling_sum_sql(span)) for span in spans.values()}
    features_df = series.withColumns(sums).selectExpr(
        "*",
        *[f"{lag_sql('aqi', lag)} as aqi_lag_{lag}h" for lag in lags],
        *[
            f"{rolling_mean_sql(size, span)} as aqi_roll_mean_{size}h"
            for size, span in spans.items()
        ],
        f"aqi - {lag_sql('aqi', 1)} as aqi_change_rate_1h",
        f"{lag_sql('pressure', pressure_lag)} as pressure_lag_{pressure_lag}h",
        f"pressure - {lag_sql('pressure', pressure_lag)} as pressure_change_{pressure_lag}h",
        *[
            f"{lag_sql('aqi', -h * READINGS_PER_DAY)} as {target_name(h)}"
            for h in horizons
        ],
    )
    return features_df.drop(*sums)


def featurize(
    observations: DataFrame,
    lags: Sequence[int] = AQI_LAGS,
    windows: Sequence[int] = MEAN_WINDOWS,
    pressure_lag: int = PRESSURE_LAG,
    horizons: Sequence[int] = tuple(HORIZONS),
) -> DataFrame:
    """Add lags, means, trends and targets to each distinct clean observation, null if unknown.

    Spark prunes any of these columns that the caller does not select.
    """
    lookback = max(1, *lags, pressure_lag, max(windows) - 1)
    series = slice_series(
        clean_observations(observations),
        lookback,
        after=max(horizons, default=0) * READINGS_PER_DAY,
    )
    features_df = _with_window_features(series, lags, windows, pressure_lag, horizons)
    return features_df.where("is_own").drop("is_own")


def scoring_frame(observations: DataFrame) -> DataFrame:
    """Return the rows with complete features, whether or not their targets are known yet."""
    return featurize(observations, horizons=()).select(*KEY, *FEATURES).dropna()


def training_frame(observations: DataFrame) -> DataFrame:
    """Return the rows with complete features and targets."""
    return featurize(observations).select(*KEY, *FEATURES, *TARGETS).dropna()


def train_count(n_rows: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Return the train split size for a station with `n_rows` rows in the training frame."""
    return floor(n_rows * train_percent / 100)


def split_frame(
    observations: DataFrame, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Return the training frame with `row_no`, the station's `n_rows` and a `split_name`.

    Each station is split chronologically into `train` and `test`. There is no gap between them, so
    the last train targets fall in the test period and test errors are somewhat optimistic.
    """
    features_df = featurize(observations).select(*KEY, *FEATURES, *TARGETS, "slice_no")
    complete = features_df.dropna(subset=FEATURES + TARGETS)
    is_train = col("row_no") < train_count(col("n_rows"), train_percent)
    split_name = when(is_train, "train").otherwise("test")
    return (
        number_sliced_rows(complete)
        .drop("slice_no")
        .withColumn("split_name", split_name)
    )


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return split_df.where(col("split_name") == "train")


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return split_df.where(col("split_name") == "test")


def recent_rows(observations: DataFrame, length: int = RECENT_ROWS) -> DataFrame:
    """Return each station's latest `length` clean observations, regardless of age."""
    return tail(clean_observations(observations), length)


def serving_frame(observations: DataFrame, length: int = RECENT_ROWS) -> DataFrame:
    """Return the recent rows with complete features; `is_latest` flags each station's latest."""
    complete = _with_window_features(recent_rows(observations, length)).dropna(
        subset=FEATURES
    )
    return complete.selectExpr(
        *KEY, *FEATURES, f"lead(ts) over ({SLICE_WINDOW}) is null as is_latest"
    )


def latest_features(
    observations: DataFrame, lookback_rows: int = HISTORY_NEEDED
) -> DataFrame:
    """Return the latest complete feature row for each station that has one.

    A larger `lookback_rows` lets a forecast fall back further when recent rows have missing values.
    """
    recent = serving_frame(observations, lookback_rows + BUFFER_ROWS)
    return recent.where("is_latest").drop("is_latest")


def seeded_sample(
    df: DataFrame, size: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample `size` rows by key hash, so the result is independent of row order and cluster size."""
    key_hash = md5(concat_ws(":", lit(str(seed)), "station_id", iso_text(col("ts"))))
    sort_cols = ["ticket", *KEY]
    sampled = (
        df.select(*KEY, *FEATURES, key_hash.alias("ticket"))
        .orderBy(sort_cols)
        .limit(size)
    )
    sample_no = row_number().over(Window.orderBy(sort_cols))
    return sampled.select(*KEY, sample_no.alias("sample_no"), *FEATURES)


def diff_frames(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return rows `added`, `removed` or `changed` between training frames, with the new values."""
    columns = FEATURES + TARGETS
    old_values = old.select(*KEY, struct(columns).alias("old"))
    in_range, out_of_range = split_by_spans(new, time_spans(old))
    joined = in_range.withColumn("is_in_new", lit(True)).join(old_values, KEY, "full")
    max_abs_diff = greatest(*[expr(f"abs({name} - old.{name})") for name in columns])
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("is_in_new").isNull(), "removed")
        .when(max_abs_diff > tolerance, "changed")
    )
    changes = joined.select(*KEY, change_kind.alias("change_kind"), *columns)
    added = out_of_range.select(*KEY, lit("added"), *columns)
    return changes.where(col("change_kind").isNotNull()).union(added)
