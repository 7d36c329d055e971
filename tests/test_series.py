"""Slicing a time series changes how work is partitioned, never the result."""

import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smogcast.operators import series, skew
from smogcast.operators.features import featurize, latest_features, training_frame
from smogcast.operators.quality import find_constant_runs, find_gaps
from smogcast.plans.run import Run
from smogcast.schema import KEY
from smogcast.session import BROADCAST_ROWS, SLICE_ROWS, create_small_df
from smogcast.sources.inputs import read_table
from tests.support import (
    NAN,
    assert_df_equal,
    at,
    make_input_df,
    make_observation,
    make_linear_series,
    collect_sorted_tuples,
)


def make_dirty_series(rng, station_id, length):
    """Generate a series with irregular timestamps, nulls, NaNs and duplicate rows."""
    rows, hours = [], 0
    for _ in range(length):
        hours += rng.choice([1, 1, 1, 30, 1e-9])
        aqi = rng.choices([rng.uniform(0, 400), None, NAN], [200, 1, 1])[0]
        o3 = rng.choices([1.0, None, NAN], [20, 1, 1])[0]
        row = make_observation(
            station_id, hours, aqi=aqi, o3=o3, pressure=rng.uniform(990, 1020)
        )
        rows += [row] * rng.choices([1, 3], [20, 1])[0]
    return rows


def compute_features_with_pandas(rows):
    pdf = pd.DataFrame(rows).astype({"aqi": float, "ts": "datetime64[us]"})
    pdf = pdf.dropna(subset="o3").drop_duplicates(KEY).sort_values(KEY)
    aqi, pressure = (pdf.groupby("station_id")[name] for name in ("aqi", "pressure"))
    expected = pdf[KEY].assign(
        **{f"aqi_lag_{n}h": aqi.shift(n) for n in (1, 3, 24)},
        **{
            f"aqi_roll_mean_{n}h": aqi.rolling(n).mean().to_numpy()
            for n in (6, 24, 48, 72)
        },
        **{f"target_day{n}": aqi.shift(-24 * n) for n in (1, 2, 3)},
        aqi_change_rate_1h=aqi.diff(),
        pressure_change_24h=pressure.diff(24),
    )
    return pa.Table.from_pandas(expected, preserve_index=False)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(seed=st.integers(0, 1_000), slice_rows=st.sampled_from([7, 90, 250, 50_000]))
def test_features_match_unsliced_pandas_reference(spark, configure, seed, slice_rows):
    rng = random.Random(seed)
    rows = make_dirty_series(rng, "long", 600) + make_dirty_series(rng, "short", 80)
    rows += make_dirty_series(rng, "", 1)
    rng.shuffle(rows)
    configure(SLICE_ROWS, slice_rows)
    expected = compute_features_with_pandas(rows)
    features_df = featurize(make_input_df(spark, "stored_features", rows))
    assert_df_equal(features_df.select(expected.column_names), expected)


def make_skewed_observations(spark):
    """Generate skewed data: one station has half the rows, 90% of them within one second."""
    offset_micros = "if(id % 20 < 2, id * 3600000000, id)"
    return spark.range(120_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 101)) as station_id",
        f"timestampadd(microsecond, {offset_micros}, timestamp_ntz '2010-01-01 00:00:00') as ts",
    )


def test_slicing_balances_skewed_station_and_preserves_window_results(spark, configure):
    configure(SLICE_ROWS, 5_000)
    sliced_df = series.slice_series(
        make_skewed_observations(spark), before=71, after=72
    )
    slice_sizes = [
        row["count"]
        for row in sliced_df.groupBy("station_id", "slice_no").count().collect()
    ]
    assert max(slice_sizes) < 1.3 * 5_000

    def build_lag_lead_expr(window):
        return f"struct(lag(ts, 71) over ({window}), lead(ts, 72) over ({window}))"

    owned_df = sliced_df.selectExpr(
        "*", f"{build_lag_lead_expr(series.SLICE_WINDOW)} as found"
    ).where("is_own")
    station_window = "partition by station_id order by ts"
    match_expr = f"found = {build_lag_lead_expr(station_window)} and row_no + 1 = row_number() over ({station_window})"
    comparison_df = series.number_sliced_rows(owned_df).selectExpr(
        f"{match_expr} as is_right"
    )
    assert dict(comparison_df.groupBy("is_right").count().collect()) == {True: 120_000}


def test_sorting_marks_by_range_bounds_slice_size_and_row_replication(
    spark, configure, monkeypatch
):
    configure(SLICE_ROWS, 2_000)
    monkeypatch.setattr(series, "MARKS_PER_RANGE", 8_000)
    sliced_pdf = (
        series.slice_series(make_skewed_observations(spark), before=71, after=72)
        .toArrow()
        .to_pandas()
    )
    assert sliced_pdf.groupby(["station_id", "slice_no"]).size().max() < 2.5 * 2_000
    assert sliced_pdf.groupby(KEY).size().max() == 2
    assert sliced_pdf.groupby(KEY).is_own.sum().tolist() == [1] * 120_000


def test_latest_features_uses_one_filtered_scan_and_no_planning_jobs(spark, small_data):
    stored_df = Run(spark, small_data).stored()
    spark.sparkContext.setJobGroup("planning", "builds a plan")
    plan = latest_features(stored_df)._jdf.queryExecution().executedPlan().toString()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "PushedFilters: [IsNotNull(" in plan
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "MapInArrow thin" in before_shuffle and "Sort" not in before_shuffle


def test_slice_count_is_capped_by_increasing_slice_size(spark, configure, monkeypatch):
    configure(SLICE_ROWS, 10)
    monkeypatch.setattr(skew, "MAX_CUTS", 12)
    sliced_df = series.slice_series(make_skewed_observations(spark))
    slice_sizes = dict(sliced_df.groupBy("slice_no").count().collect())
    assert 6 < len(slice_sizes) <= 14
    assert sum(slice_sizes.values()) == 120_000


@pytest.mark.parametrize(("limit", "is_salted"), [(2, True), (3, False)])
def test_station_join_is_salted_only_above_broadcast_limit(
    spark, configure, limit, is_salted
):
    configure(SLICE_ROWS, 5_000)
    configure(BROADCAST_ROWS, limit)
    stations_df = create_small_df(
        spark, [("hot", 1), ("7", 2), ("absent", 3)], "station_id string, n int"
    )
    joined_df = skew.join_stations(
        make_skewed_observations(spark), stations_df, "ts", "left"
    )
    assert_df_equal(
        joined_df,
        make_skewed_observations(spark)
        .join(stations_df, "station_id", "left")
        .toArrow(),
    )
    assert (
        "salt" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_salted


def test_heavily_duplicated_rows_are_partially_aggregated_before_shuffle(
    spark, configure
):
    configure(SLICE_ROWS, 100)
    rows = make_linear_series("a", 50) + make_linear_series("a", 1) * 2_000
    numbered_df = series.with_row_numbers(
        make_input_df(spark, "stored_features", rows).select(*KEY, "aqi")
    )
    assert collect_sorted_tuples(numbered_df, "row_no", "aqi") == [
        (i, float(i)) for i in range(50)
    ]
    assert (
        "partial_first" in numbered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_training_frame_uses_one_shuffle_and_one_sort(spark, small_data):
    training_df = training_frame(read_table(spark, small_data, "stored_features"))
    plan = training_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "IsNotNull(pm10)" in plan


@pytest.mark.parametrize("slice_rows", [3, 50_000])
def test_tail_returns_latest_distinct_rows(spark, configure, slice_rows):
    configure(SLICE_ROWS, slice_rows)
    input_df = make_input_df(
        spark,
        "stored_features",
        make_linear_series("a", 30) * 2 + make_linear_series("b", 2),
    )
    expected = [("a", float(i)) for i in range(25, 30)] + [("b", 0.0), ("b", 1.0)]
    assert (
        collect_sorted_tuples(series.tail(input_df, 5), "station_id", "aqi") == expected
    )


@pytest.mark.parametrize("slice_rows", [5, 50_000])
def test_detects_constant_runs_and_gaps_across_slices(spark, configure, slice_rows):
    configure(SLICE_ROWS, slice_rows)
    readings = [7.0] * 60 + [NAN] * 30 + [7.0] * 23 + [8.0] * 24
    frozen_rows = [
        make_observation("frozen", i, aqi=aqi) for i, aqi in enumerate(readings)
    ]
    clean_hours = {2, 2.5, 3, 40}
    rows_with_gaps = [
        make_observation(
            "holey", hours, aqi=hours * 1.0, co=1.0 if hours in clean_hours else None
        )
        for hours in [*range(45), 2.5, 2.7]
    ]
    input_df = make_input_df(
        spark, "stored_features", frozen_rows + rows_with_gaps + frozen_rows[:9]
    )
    assert collect_sorted_tuples(
        find_constant_runs(input_df), "first_ts", "last_ts", "aqi", "n_rows"
    ) == [
        (at(0), at(59), 7.0, 60),
        (at(113), at(136), 8.0, 24),
    ]
    assert find_gaps(input_df).collect() == [("holey", at(3), at(40), 36, 36)]
