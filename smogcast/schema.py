"""Column names and the declared schemas of the input tables."""

KEY = ["station_id", "ts"]
FETCH_KEY = ["station_id", "fetched_at", "chunk_start"]
POLL_KEY = ["station_id", "fetched_at"]

# Maps each measure column to its field name in the feed responses.
WEATHER_FIELDS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure": "surface_pressure",
    "wind_speed": "wind_speed_10m",
}
AIR_FIELDS = {
    "aqi": "us_aqi",
    "pm25": "pm2_5",
    "pm10": "pm10",
    "o3": "ozone",
    "no2": "nitrogen_dioxide",
    "so2": "sulphur_dioxide",
    "co": "carbon_monoxide",
}

CALENDAR_COLUMNS = ["hour", "day", "month", "day_of_week"]
MEASURE_COLUMNS = [*WEATHER_FIELDS, *AIR_FIELDS]
VALUE_COLUMNS = [*CALENDAR_COLUMNS, *MEASURE_COLUMNS]

# Observations missing any of these are excluded from training and forecasting.
REQUIRED_POLLUTANTS = ["pm10", "o3", "no2", "so2", "co"]

# The model inputs. Saved models refer to them by position in this list.
FEATURES = [
    *VALUE_COLUMNS,
    "aqi_lag_1h",
    "aqi_lag_3h",
    "aqi_lag_24h",
    "aqi_roll_mean_6h",
    "aqi_roll_mean_24h",
    "aqi_roll_mean_48h",
    "aqi_roll_mean_72h",
    "aqi_change_rate_1h",
    "pressure_lag_24h",
    "pressure_change_24h",
]

READINGS_PER_DAY = 24
HORIZONS = [1, 2, 3]


def target_name(horizon: int) -> str:
    """Return the name of the target column for the AQI `horizon` days ahead."""
    return f"target_day{horizon}"


TARGETS = [target_name(horizon) for horizon in HORIZONS]


def numeric_ddl(columns: list[str]) -> str:
    """Build the DDL for numeric columns: int for calendar columns and double for all others."""
    return ", ".join(
        f"{name} {'int' if name in CALENDAR_COLUMNS else 'double'}" for name in columns
    )


KEY_DDL = "station_id string, ts timestamp_ntz"
VALUES_DDL = numeric_ddl(VALUE_COLUMNS)
OBSERVATION_DDL = f"{KEY_DDL}, {VALUES_DDL}"
TRAINING_FRAME_DDL = f"{KEY_DDL}, {numeric_ddl(FEATURES + TARGETS)}"
LOG_DDL = f"seq bigint, station_id string, ts_text string, {VALUES_DDL}"

INPUT_TABLES = {
    "stations": "station_id string, latitude double, longitude double, timezone string",
    "backfill_requests": "request_id bigint, station_id string, start_date date, end_date date",
    "hourly_payloads": (
        "station_id string, feed string, fetched_at timestamp, chunk_start date, chunk_end date, "
        "body string"
    ),
    "snapshot_payloads": "station_id string, feed string, fetched_at timestamp, body string",
    "history_rows": LOG_DDL,
    "live_rows": LOG_DDL,
    "training_csv_lines": "seq bigint, station_id string, line_text string",
    "stored_features": OBSERVATION_DDL,
    "saved_models": (
        "model_id bigint, horizon int, model_version int, kind string, intercept double"
    ),
    "model_weights": "model_id bigint, feature_index int, weight double",
    "tree_nodes": (
        "model_id bigint, tree_no int, node_no int, feature_index int, threshold double, "
        "left_no int, right_no int, leaf_value double, cover double"
    ),
}
