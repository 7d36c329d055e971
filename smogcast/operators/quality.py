"""Data quality reports for logged and stored observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    when,
)

from smogcast.functions.aqi import health_category
from smogcast.functions.numbers import normalize_nans
from smogcast.functions.times import epoch_hour, hour_start
from smogcast.operators.features import is_clean, train_count, training_frame
from smogcast.operators.merge import keep_last, filter_valid_timestamps, stack
from smogcast.operators.series import SLICE_WINDOW, with_last_match_time, slice_series
from smogcast.operators.skew import salted_join
from smogcast.schema import (
    FEATURES,
    KEY,
    MEASURE_COLUMNS,
    READINGS_PER_DAY,
    VALUE_COLUMNS,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _aggregate_by_station_and_column(
    rows: DataFrame, label_col: str, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute SQL `aggregates` per station and column, with `{0}` as the column placeholder.

    All columns are aggregated in one pass, so only the per-station results are unpivoted.
    """
    template = ", ".join(f"{sql} as {name}" for name, sql in aggregates.items())
    agg_structs = [
        expr(f"struct('{c}' as {label_col}, {template.format(c)})") for c in columns
    ]
    wide = rows.groupBy("station_id").agg(array(agg_structs).alias("results"))
    return wide.select("station_id", inline_outer("results"))


def count_missing(observations: DataFrame) -> DataFrame:
    """Count total rows and missing (null or NaN) values per station and value column."""
    return _aggregate_by_station_and_column(
        normalize_nans(observations),
        "column_name",
        VALUE_COLUMNS,
        n_rows="count(*)",
        n_missing="count(*) - count({0})",
    )


def coverage(observations: DataFrame) -> DataFrame:
    """Return each station's time range, row count, and counts of covered and missing hours."""
    hourly = observations.groupBy(
        "station_id", epoch_hour(col("ts")).alias("clock_hour")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n_rows"),
    )
    return hourly.groupBy("station_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_hours"),
        (F.max("clock_hour") - F.min("clock_hour") + 1 - count("*")).alias(
            "missing_hours"
        ),
    )


def audit_duplicates(logs: DataFrame) -> DataFrame:
    """Report duplicate keys in the combined logs, and whether keeping the last row loses a measure."""
    versions = (
        filter_valid_timestamps(logs)
        .groupBy(*KEY, *VALUE_COLUMNS)
        .agg(
            count_if(col("source") == "history").alias("n_history"),
            count_if(col("source") == "live").alias("n_live"),
            F.min("precedence").alias("first"),
            F.max("precedence").alias("last"),
        )
    )
    measure_bits = [
        f"if({measure} is null, 0, {1 << bit})"
        for bit, measure in enumerate(MEASURE_COLUMNS)
    ]
    non_null_mask = expr(" + ".join(measure_bits))
    key_stats = versions.groupBy(KEY).agg(
        F.sum("n_history").alias("n_history"),
        F.sum("n_live").alias("n_live"),
        count("*").alias("n_versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (bit_or(non_null_mask) != max_by(non_null_mask, "last")).alias("loses_values"),
    )
    return key_stats.where("n_history + n_live > 1").selectExpr(
        *KEY,
        "n_history",
        "n_live",
        "n_versions",
        "if(first.is_live, 'live', 'history') as first_source",
        "first.seq as first_seq",
        "if(last.is_live, 'live', 'history') as last_source",
        "last.seq as last_seq",
        "loses_values",
    )


def compare_sources(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the bias and MAE of live readings against the hourly backfill, per station and measure."""
    hour = hour_start(col("ts")).alias("hour_start")
    backfilled = keep_last(history.where(col("ts") == hour), "seq", MEASURE_COLUMNS)
    hourly_history = backfilled.select(
        "station_id", hour, struct(MEASURE_COLUMNS).alias("history")
    )
    live_readings = keep_last(
        filter_valid_timestamps(live), "seq", MEASURE_COLUMNS
    ).select("*", hour)
    pairs = salted_join(
        live_readings, hourly_history, ["station_id", "hour_start"], spread_by="ts"
    )
    differences = pairs.selectExpr(
        "station_id", *[f"{m} - history.{m} as {m}" for m in MEASURE_COLUMNS]
    )
    return _aggregate_by_station_and_column(
        differences,
        "measure",
        MEASURE_COLUMNS,
        n_pairs="count({0})",
        bias="avg({0})",
        mae="avg(abs({0}))",
    ).where("n_pairs > 0")


def reconcile_row_counts(logs: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Count each station's rows at every stage from the combined logs to the train and test sets.

    The merged logs must already have been upserted into `feature_table`.
    """
    key_counts = logs.groupBy(KEY).agg(
        count("*").alias("n"), count_if(col("source") == "live").alias("n_live")
    )
    log_counts = key_counts.selectExpr(
        "station_id",
        "n - n_live as n_history",
        "n_live",
        "if(ts is null, n, 0) as n_unreadable",
        "if(ts is null, 0, n - 1) as n_duplicates",
        "if(ts is null, 0, 1) as n_merged",
    )
    table_counts = feature_table.withColumn("is_clean", is_clean()).selectExpr(
        "station_id", "1 as n_table", "int(not is_clean) as n_incomplete"
    )
    frame_counts = training_frame(feature_table).selectExpr(
        "station_id", "1 as n_frame"
    )
    stage_counts = stack([log_counts, table_counts, frame_counts])
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in stage_counts.columns[1:]
    ]
    return (
        stage_counts.groupBy("station_id")
        .agg(*totals)
        .withColumn("n_train", train_count(col("n_frame")))
        .withColumn("n_test", col("n_frame") - col("n_train"))
    )


def find_constant_runs(
    observations: DataFrame, min_rows: int = READINGS_PER_DAY
) -> DataFrame:
    """Find runs of at least `min_rows` consecutive readings with the same AQI."""
    series = slice_series(normalize_nans(observations).select(*KEY, "aqi"), before=1)
    aqi_changed = expr(f"aqi is distinct from lag(aqi) over ({SLICE_WINDOW})")
    readings = series.withColumn("starts_run", aqi_changed).where(
        "is_own and aqi is not null"
    )
    with_run_start = with_last_match_time(
        readings, "last_start", condition="starts_run"
    )
    if min_rows > 1:
        # Most runs are a single reading and too short to qualify, so drop them before the shuffle.
        with_run_start = with_run_start.where(~col("starts_run"))
    first_ts = when(col("starts_run"), col("ts")).otherwise(col("last_start"))
    runs = with_run_start.groupBy("station_id", first_ts.alias("first_ts")).agg(
        F.max("ts").alias("last_ts"),
        F.max("aqi").alias("aqi"),
        (count_if(~col("starts_run")) + 1).alias("n_rows"),
    )
    return runs.where(col("n_rows") >= min_rows)


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps of an hour or more in each clean series, and count the rows cleaning dropped in each."""
    series = slice_series(observations.select(*KEY, is_clean().alias("is_clean")))
    with_prev_clean = with_last_match_time(
        series, "before_ts", condition="is_clean"
    ).withColumn(
        "hours_between", epoch_hour(col("ts")) - epoch_hour(col("before_ts")) - 1
    )
    return (
        with_prev_clean.where(
            "before_ts is not null and (not is_clean or hours_between > 0)"
        )
        .groupBy("station_id", "before_ts")
        .agg(
            F.max(when(col("is_clean"), col("ts"))).alias("after_ts"),
            F.max("hours_between").alias("missing_hours"),
            count_if(~col("is_clean")).alias("n_dropped"),
        )
        .where(col("after_ts").isNotNull())
    )


def count_categories(observations: DataFrame) -> DataFrame:
    """Compute the count and share of readings in each health category, per station and month."""
    readings = observations.select(*KEY, "aqi").dropDuplicates(KEY)
    counts = readings.groupBy(
        "station_id",
        trunc(col("ts").cast("date"), "month").alias("month_start"),
        health_category(col("aqi")).alias("category"),
    ).agg(count("*").alias("n_rows"))
    monthly_total = F.sum("n_rows").over(
        Window.partitionBy("station_id", "month_start")
    )
    return counts.withColumn("share", col("n_rows") / monthly_total)


def estimate_cardinality(
    observations: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate the distinct count per station and measure, and flag constant measures.

    The HyperLogLog sketches stay small for short series; their standard error is about 1%.
    """
    sketch = f"hll_sketch_agg(if({{0}} is null, null, xxhash64({{0}} + 0d)), {precision_bits})"
    return _aggregate_by_station_and_column(
        normalize_nans(observations),
        "measure",
        MEASURE_COLUMNS,
        is_constant="coalesce(min({0}) = max({0}), false)",
        approx_distinct=f"hll_sketch_estimate({sketch})",
    )


def estimate_quantiles(
    split: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1_000
) -> DataFrame:
    """Estimate feature quantiles in the train and test sets, with relative rank error `1 / accuracy`."""
    values = split.select(
        "split_name", posexplode(array(FEATURES)).alias("index", "value")
    )
    quantiles = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    profiles = values.groupBy("split_name", "index").agg(
        count("*").alias("n_rows"), quantiles.alias("quantile_value")
    )
    return profiles.select(
        "split_name",
        get(lit(FEATURES), "index").alias("feature"),
        "n_rows",
        inline(arrays_zip(lit(list(percentiles)).alias("pct"), "quantile_value")),
    ).select("split_name", "feature", "pct", "n_rows", "quantile_value")
