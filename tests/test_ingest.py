"""Test the ingestion jobs. All API responses here, valid or malformed, are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from smogcast.plans import ingest
from smogcast.plans.run import Run
from smogcast.schema import AIR_FIELDS, WEATHER_FIELDS
from smogcast.session import BROADCAST_ROWS
from tests.support import append_input_tables, report, collect_sorted_tuples

DAY = date(2024, 8, 2)
NOON = datetime(2024, 8, 6, 12, tzinfo=UTC)
HOURS = [f"2024-08-02T0{hour}:00" for hour in range(4)]

WEATHER = {
    "time": HOURS[:3],
    "temperature_2m": [29.5, 29],
    "surface_pressure": [1, 2, 3, 4],
}
AIR = {
    "time": [HOURS[i] for i in (0, 2, 2, 3)],
    "us_aqi": [70, 80, 85, 90],
    "pm2_5": [20.5, 21.5],
}
ERROR = '{"error": true}'


def make_payloads(station_id, section, bodies, **overrides):
    """Build payload rows for one fetch or poll, serializing dict bodies as JSON under `section`."""
    return [
        {
            "station_id": station_id,
            "fetched_at": NOON,
            "chunk_start": DAY,
            "chunk_end": DAY,
        }
        | {"feed": f"{feed}_{section}"}
        | {"body": json.dumps({section: body}) if isinstance(body, dict) else body}
        | overrides
        for feed, body in zip(["weather", "air"], bodies)
    ]


def make_fetch_payloads(station_id, *bodies, **overrides):
    return make_payloads(station_id, "hourly", bodies, **overrides)


def make_poll_payloads(station_id, *bodies, **overrides):
    return make_payloads(station_id, "current", bodies, **overrides)


def test_ragged_arrays_produce_one_row_per_weather_timestamp(spark, data):
    append_input_tables(
        data, hourly_payloads=make_fetch_payloads("a", WEATHER, AIR) * 2
    )
    history_df = ingest.backfill_history(spark, data)
    assert collect_sorted_tuples(
        history_df, "hour", "day_of_week", "temperature", "pressure", "aqi", "pm25"
    ) == [
        (0, 4, 29.5, 1, 70, 20.5),
        (1, 4, 29.0, 2, None, None),
        (2, 4, None, 3, 85, None),
    ]


def test_failed_fetches_are_recorded_and_quarantined(spark, data, workspace):
    fetches = {
        "missing_payload": ["<html>"],
        "bad_json": [WEATHER, None],
        "bad_time": [{"time": [HOURS[0], None]}, AIR],
        "empty": [ERROR, AIR],
        "no_air": [WEATHER, {"time": ["2024-08-02 00:00", "junk"], "us_aqi": [1, 2]}],
        "ok": [WEATHER, AIR],
    }
    payloads = [
        payload
        for name, bodies in fetches.items()
        for payload in make_fetch_payloads(name, *bodies)
    ]
    append_input_tables(data, hourly_payloads=payloads)
    statuses = ingest.chunk_quarantine(spark, data, workspace).collect()
    assert {row.station_id: row.status for row in statuses} == {
        name: name for name in fetches
    }
    assert {r.status: r[-2:] for r in statuses if r.n_rows} == {
        "no_air": (3, 0),
        "ok": (3, 2),
    }
    assert report(workspace, "backfill") == {
        "fetches": dict.fromkeys(fetches, 1),
        "rows": 6,
    }
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{workspace}/quarantine/fetches"), "status", "body"
    )
    assert len(quarantined) == 5 and quarantined[-1] == ("missing_payload", "<html>")


def test_empty_backfill_does_not_overwrite_history(spark, tmp_path, workspace):
    runs = [
        ("old", WEATHER, "old"),
        ("new", WEATHER, "new"),
        ("failed", "<html>", "new"),
    ]
    for station_id, weather, expected in runs:
        append_input_tables(
            tmp_path / station_id,
            hourly_payloads=make_fetch_payloads(station_id, weather, AIR),
        )
        ingest.backfill_history(spark, str(tmp_path / station_id), workspace)
        history_df = Run(spark, str(tmp_path), workspace).history_csv.read()
        assert collect_sorted_tuples(history_df, "station_id") == [(expected,)] * 3


def test_chunk_completes_only_after_successful_fetch_of_same_range(spark, data):
    retry_time = NOON + timedelta(hours=1)
    payloads = make_fetch_payloads("done", WEATHER, AIR) + make_fetch_payloads(
        "done", ERROR, AIR, fetched_at=retry_time
    )
    payloads += make_fetch_payloads("tried", WEATHER) + make_fetch_payloads(
        "tried", WEATHER, ERROR, fetched_at=retry_time
    )
    payloads += make_fetch_payloads("wider", WEATHER, AIR, chunk_end=DAY + timedelta(1))
    requests = [
        {
            "request_id": request_id,
            "station_id": station_id,
            "start_date": DAY,
            "end_date": DAY,
        }
        for request_id, station_id in enumerate(["done", "tried", "tried", "wider"])
    ]
    append_input_tables(data, hourly_payloads=payloads, backfill_requests=requests)
    pending_df = ingest.backfill_resume(spark, data)
    assert collect_sorted_tuples(
        pending_df, "station_id", "n_attempts", "last_status"
    ) == [
        ("tried", 2, "no_air"),
        ("wider", 0, None),
    ]


def test_scan_pushes_down_station_and_date_filters(spark, data):
    july_chunk = {"chunk_start": date(2024, 7, 1), "chunk_end": date(2024, 7, 31)}
    payloads = (
        make_fetch_payloads("a", WEATHER)
        + make_fetch_payloads("b", WEATHER)
        + make_fetch_payloads("a", WEATHER, **july_chunk)
    )
    append_input_tables(data, hourly_payloads=payloads)
    weather_df = ingest.weather_hourly_scan(
        spark, data, stations=["a"], start_date=DAY, end_date=DAY
    )
    assert (
        collect_sorted_tuples(weather_df, "station_id", "chunk_start")
        == [("a", DAY)] * 3
    )
    file_scan = weather_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    pushed_filters = file_scan.metadata().apply("PushedFilters")
    assert (
        "EqualTo(station_id,a)" in pushed_filters
        and "GreaterThanOrEqual(chunk_end" in pushed_filters
    )


def test_feed_check_flags_constant_aqi_in_first_day(spark, data, workspace):
    bodies = {
        "frozen": {"time": HOURS, "us_aqi": [161, 161.0] * 12 + [90]},
        "with null": {"us_aqi": [161] * 22 + [None, None]},
        "error": ERROR,
        "list": "[]",
    }
    append_input_tables(
        data,
        hourly_payloads=[
            make_fetch_payloads(name, None, body)[1] for name, body in bodies.items()
        ],
    )
    feed_check_df = ingest.air_feed_check(spark, data, workspace)
    assert collect_sorted_tuples(
        feed_check_df, "station_id", *feed_check_df.columns[3:]
    ) == [
        ("error", True, "error", 0, 0, False),
        ("frozen", True, "hourly", 4, 1, False),
        ("list", False, None, None, None, None),
        ("with null", True, "hourly", 0, 2, True),
    ]
    assert spark.read.parquet(f"{workspace}/feed_preview").count() == 4


def test_fields_are_counted_by_unescaped_name(spark, data):
    bodies = [
        '{"hourly": {"t\\u0069me": null}, "current": 5, "x": {"y": 1}}',
        "{}",
        '{"x": 1',
    ]
    payloads = [make_fetch_payloads(str(i), body)[0] for i, body in enumerate(bodies)]
    append_input_tables(data, hourly_payloads=payloads * 2, snapshot_payloads=[])
    field_counts = collect_sorted_tuples(
        ingest.payload_fields(spark, data), "field", "n_having", "n_lacking"
    )
    assert field_counts == [
        (field, 1, 1) for field in ("current", "hourly", "hourly.time", "x")
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_poll_status_uses_first_matching_rule(
    spark, data, workspace, configure, broadcast_rows
):
    configure(BROADCAST_ROWS, broadcast_rows)
    weather, air = (
        dict.fromkeys(fields.values(), 1) for fields in (WEATHER_FIELDS, AIR_FIELDS)
    )
    polls = {
        "unknown_station": [weather],
        "missing_payload": ["<html>"],
        "bad_json": [weather, ""],
        "incomplete": [weather | air, ERROR],
        "ok": [weather, air],
    }
    stations = [{"station_id": name, "timezone": "UTC"} for name in list(polls)[1:]]
    payloads = [
        payload
        for name, bodies in polls.items()
        for payload in make_poll_payloads(name, *bodies)
    ]
    append_input_tables(data, snapshot_payloads=payloads * 2, stations=stations)
    status_df = ingest.poll_quarantine(spark, data, workspace)
    assert collect_sorted_tuples(status_df, "station_id", "status", "n_missing") == [
        (name, name, {"incomplete": 7, "ok": 0}.get(name)) for name in sorted(polls)
    ]
    assert spark.read.parquet(f"{workspace}/quarantine/polls").count() == 4


def test_appended_polls_preserve_microseconds_when_dst_ends(spark, tmp_path, workspace):
    stations = [{"station_id": "a", "timezone": "Europe/Berlin"}]
    for hour in (0, 1):
        utc_time = datetime(2025, 10, 26, hour, 30, 0, 123, UTC)
        payloads = make_poll_payloads("a", {}, {"us_aqi": hour}, fetched_at=utc_time)
        append_input_tables(
            tmp_path / str(hour), snapshot_payloads=payloads, stations=stations
        )
        ingest.live_poll_append(spark, str(tmp_path / str(hour)), workspace)
    log_df = Run(spark, str(tmp_path), workspace).live_csv.read()
    local_time = datetime(2025, 10, 26, 2, 30, 0, 123)
    assert collect_sorted_tuples(log_df, "ts", "aqi") == [
        (local_time, 0),
        (local_time, 1),
    ]
