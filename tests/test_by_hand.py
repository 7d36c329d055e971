"""Test jobs on small inputs against hand-calculated results."""

from datetime import UTC, date, datetime
from hashlib import md5

import pytest

from smogcast.__main__ import main
from smogcast.plans import forecasting, frames, ingest, quality, training
from smogcast.schema import FEATURES
from smogcast.session import SLICE_ROWS
from tests.support import (
    NAN,
    at,
    append_input_tables,
    make_log_row,
    make_observation,
    make_linear_series,
    collect_sorted_tuples,
)

SENSITIVE = "Unhealthy for Sensitive Groups"


def write_saved_models(data_dir):
    """Write models that predict AQI + 20 (day 1), AQI + 70 (day 2) and 100 + 30 + 10 (day 3)."""
    model_specs = [("ridge", 20.0), ("ridge", 70.0), ("boosting", 100.0)]
    leaf = {"model_id": 3, "node_no": 0, "threshold": 0.0, "cover": 1.0}
    leaf |= dict.fromkeys(["feature_index", "left_no", "right_no"], -1)
    append_input_tables(
        data_dir,
        saved_models=[
            {
                "model_id": n,
                "horizon": n,
                "model_version": 1,
                "kind": kind,
                "intercept": intercept,
            }
            for n, (kind, intercept) in enumerate(model_specs, 1)
        ],
        model_weights=[
            {"model_id": n, "feature_index": index, "weight": float(name == "aqi")}
            for n in (1, 2)
            for index, name in enumerate(FEATURES)
        ],
        tree_nodes=[
            leaf | {"tree_no": n, "leaf_value": x} for n, x in enumerate([30.0, 10.0])
        ],
    )


@pytest.fixture(scope="module")
def rising(spark, tmp_path_factory):
    """Return a data directory in which AQI equals the hour offset.

    For station "a", hours 71 to 78 are training rows and hours 79 and 80 are test rows.
    Station "b" ends at hour 75, too early to produce either.
    """
    data_dir = str(tmp_path_factory.mktemp("rising"))
    append_input_tables(
        data_dir,
        stored_features=make_linear_series("a", 153) + make_linear_series("b", 76),
        history_rows=[],
        live_rows=[],
    )
    write_saved_models(data_dir)
    return data_dir


def test_quality_profiles_of_merged_logs(spark, data):
    history = [
        make_observation("a", 0, aqi=NAN),
        make_observation("a", 1),
        make_observation("a", 4),
    ]
    live = [make_observation("a", 1, aqi=None, co=None), make_observation("a", 4.5)]
    live = [make_log_row(n, row) for n, row in enumerate(live)] + [
        make_log_row(9, live[0], ts_text="soon")
    ]
    history = [make_log_row(n, row) for n, row in enumerate(history)]
    append_input_tables(
        data,
        history_rows=history,
        live_rows=live,
        stored_features=make_linear_series("a", 150),
    )

    null_counts = collect_sorted_tuples(
        quality.null_profile(spark, data), "column_name", "n_rows", "n_missing"
    )
    assert [row for row in null_counts if row[2]] == [("aqi", 4, 2), ("co", 4, 1)]
    assert len(null_counts) == 15
    assert quality.coverage_summary(spark, data).collect() == [
        ("a", at(0), at(4.5), 4, 3, 2)
    ]
    # Of 150 clean rows, 7 have all lags and leads; the first still has hour 0 in its rolling window.
    assert quality.row_attrition(spark, data).collect() == [
        ("a", 3, 3, 1, 1, 4, 151, 1, 6, 4, 2)
    ]


def test_category_counts(spark, data):
    march_rows = [
        make_observation("a", n, aqi=aqi)
        for n, aqi in enumerate([50.0, -1.0, 50.1, NAN])
    ]
    append_input_tables(
        data,
        stored_features=march_rows * 2 + [make_observation("a", 24 * 31, aqi=301.0)],
    )
    counts_df = quality.aqi_category_counts(spark, data)
    assert collect_sorted_tuples(
        counts_df, "month_start", "category", "n_rows", "share"
    ) == [
        (date(2025, 3, 1), "Good", 2, 0.5),
        (date(2025, 3, 1), "Moderate", 1, 0.25),
        (date(2025, 3, 1), "Unknown", 1, 0.25),
        (date(2025, 4, 1), "Hazardous", 1, 1),
    ]


def test_snapshot_feeds_are_scanned_independently(spark, data):
    # Synthetic API responses.
    responses = [
        (
            "a",
            "weather_current",
            '{"current": {"temperature_2m": -3.5, "wind_speed_10m": 7}}',
        ),
        (
            "b",
            "air_current",
            '{"current": {"us_aqi": 88, "ozone": null, "carbon_monoxide": 0.5}}',
        ),
        ("c", "air_current", '{"error": true}'),
        ("d", "air_current", "<html>"),
    ]
    poll_metadata = {"fetched_at": datetime(2025, 3, 1, tzinfo=UTC)}
    rows = [
        poll_metadata | dict(zip(["station_id", "feed", "body"], response))
        for response in responses
    ]
    append_input_tables(data, snapshot_payloads=rows * 2)
    weather_df = ingest.weather_current_scan(spark, data).drop("fetched_at")
    assert weather_df.collect() == [("a", -3.5, None, None, 7)]
    air_df = ingest.air_current_scan(spark, data).drop("fetched_at")
    assert sorted(air_df.collect()) == [("b", 88, *[None] * 5, 0.5), ("c", *[None] * 7)]


def test_feature_matrix_and_seeded_sample(spark, rising):
    first_row = frames.feature_matrix(spark, rising).orderBy("ts").first()
    base_features = [23, 3, 3, 0, 1, 1, 1017.75, 1, 71, 1, 1, 1, 1, 1, 1]
    derived_features = [70, 68, 47, 68.5, 59.5, 47.5, 35.5, 1, 1011.75, 6]
    assert first_row == ("a", at(71), base_features + derived_features, 95, 119, 143)

    def compute_sample_hash(hours):
        return md5(f"42:a:{at(hours).isoformat()}.000000".encode()).hexdigest()

    expected_order = sorted(range(71, 81), key=compute_sample_hash)
    assert collect_sorted_tuples(
        frames.seeded_sample(spark, rising), "sample_no", "aqi"
    ) == [*enumerate(expected_order, 1)]


def test_holdout_error_metrics(spark, rising):
    backtest_df = forecasting.forecast_backtest(spark, rising)
    assert collect_sorted_tuples(
        backtest_df, "horizon", "n_test", "rmse", "mae", "bias", "persistence_rmse"
    ) == [
        (1, 2, 4, 4, -4, 24),
        (2, 2, 22, 22, 22, 48),
        (3, 2, pytest.approx(132.5**0.5), 11.5, -11.5, 72),
    ]
    assert sorted(forecasting.alert_verification(spark, rising).collect()) == [
        (1, "Moderate", SENSITIVE, "quiet", 2),
        (2, SENSITIVE, SENSITIVE, "quiet", 2),
        (3, SENSITIVE, "Unhealthy", "miss", 2),
    ]
    curve = training.boosting_round_curve(spark, rising).orderBy("n_trees").collect()
    mse_values = [rmse**2 for row in curve for rmse in (row.train_rmse, row.test_rmse)]
    assert mse_values == pytest.approx([277.5, 462.5, 47.5, 132.5])


def test_intervals_use_residuals_from_same_category(spark, rising):
    intervals = {
        row[:2]: row[4:]
        for row in forecasting.forecast_intervals(spark, rising).collect()
    }
    assert intervals == {
        ("a", 1): (0, None, None, None),
        ("a", 2): (0, None, None, None),
        ("a", 3): (2, 151, 152, 1),
        ("b", 1): (2, 99, 99, 0),
        ("b", 2): (2, 123, 123, 0),
        ("b", 3): (2, 151, 152, 1),
    }


def test_forecast_requests_respect_end_date_and_lookback(spark, data, tmp_path):
    series = make_linear_series("a", 200)
    series[100]["aqi"] = None
    request_specs = [
        ("a", 2, 28),
        ("a", 3, 2),
        ("a", 3, 3),
        ("a", 3, 5),
        ("nobody", 3, 9),
    ]
    requests = [
        {"request_id": n, "station_id": station_id, "end_date": date(2025, *month_day)}
        for n, (station_id, *month_day) in enumerate(request_specs)
    ]
    live = [make_log_row(0, make_observation("a", 71, aqi=5.0))]
    append_input_tables(
        data,
        stored_features=series + make_linear_series("b", 80),
        live_rows=live,
        history_rows=[],
    )
    append_input_tables(data, backfill_requests=requests)
    write_saved_models(data)

    columns = "request_id", "hours_needed", "status", "n_recent", "day1_aqi"
    assert collect_sorted_tuples(
        forecasting.forecast_on_request(spark, data), *columns
    ) == [
        *[(0, hours, "no_data", 0, None) for hours in (72, 168)],
        *[(1, hours, "short_history", 48, None) for hours in (72, 168)],
        *[(2, hours, "ok", 72, 25) for hours in (72, 168)],
        (3, 72, "missing_values", 82, None),
        (3, 168, "ok", 120, 119),
        *[(4, hours, "no_data", 0, None) for hours in (72, 168)],
    ]
    output_path = str(tmp_path / "output")
    main(
        [
            "forecast_on_request",
            data,
            "--stations",
            "b",
            "--hours-needed=168",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path), *columns) == [
        (0, 168, "ok", 80, 99)
    ]


def test_forecast_respects_station_filter_and_lookback(spark, data):
    series = make_linear_series("a", 100) + [
        make_observation("a", hours, aqi=None) for hours in range(100, 120)
    ]
    append_input_tables(data, stored_features=series + make_linear_series("b", 80))
    write_saved_models(data)
    assert forecasting.forecast_3day(spark, data, stations=["a"]).isEmpty()
    long_lookback_df = forecasting.forecast_3day(
        spark, data, stations=["a"], hours_needed=82
    )
    assert collect_sorted_tuples(long_lookback_df, "station_id", "predicted_aqi") == [
        ("a", 119),
        ("a", 140),
        ("a", 169),
    ]


@pytest.mark.parametrize("slice_rows", [40, 130, 50_000])
def test_alerts_follow_arrival_order_for_any_slice_size(
    spark, data, configure, slice_rows
):
    configure(SLICE_ROWS, slice_rows)
    # Day 2 raises an alert when AQI exceeds 80. Rows are invalidated newest first, back to hour 299.
    valid_rows = [
        make_observation("a", hours, aqi=90.0 if hours > 298 else 10.0)
        for hours in range(80, 400)
    ]
    invalid_rows = [
        make_observation("a", hours, co=None) for hours in range(399, 298, -1)
    ]
    corrections = [
        make_observation("a", 280, aqi=NAN),
        make_observation("a", 280, aqi=3.0),
    ]
    log = [
        *valid_rows,
        *invalid_rows,
        *corrections,
        make_observation("a", -5),
        *make_linear_series("new", 73),
    ]
    append_input_tables(
        data,
        stored_features=make_linear_series("a", 80) * 2,
        live_rows=[make_log_row(*x) for x in enumerate(log)],
    )
    write_saved_models(data)
    assert sorted(forecasting.alert_history(spark, data).collect()) == [
        (219, "a", "quiet", "alert", at(299), 160),
        (420, "a", "alert", "quiet", at(298), 140),
        (421, "a", "quiet", "unavailable", None, None),
        (422, "a", "unavailable", "quiet", at(298), 140),
        (495, "new", "unavailable", "quiet", at(71), 141),
    ]
