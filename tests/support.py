"""Helpers for building small input tables and comparing results."""

import json
import math
import os
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smogcast.plans.sql import get_statement
from smogcast.schema import INPUT_TABLES, MEASURE_COLUMNS

START = datetime(2025, 3, 1)
NAN = float("nan")


def at(hours):
    return START + timedelta(hours=hours)


def make_observation(station_id, hours, **values):
    """Build a complete observation `hours` after `START`, with `values` overriding the defaults."""
    ts = at(hours)
    calendar_fields = {
        "hour": ts.hour,
        "day": ts.day,
        "month": ts.month,
        "day_of_week": ts.weekday(),
    }
    return (
        {"station_id": station_id, "ts": ts}
        | calendar_fields
        | dict.fromkeys(MEASURE_COLUMNS, 1.0)
        | values
    )


def make_linear_series(station_id, length):
    """Build hourly observations whose AQI equals their row index."""
    return [
        make_observation(station_id, i, aqi=float(i), pressure=1000 + i / 4)
        for i in range(length)
    ]


def make_edge_case_stations():
    """Build shuffled observations for stations with learnable, short and constant AQI series.

    The data includes nulls, NaNs, an outlier and duplicate rows.
    """
    rng, rows = random.Random(0), []
    for station_id, length, base_aqi in [
        ("a", 1_100, 60),
        ("b ", 520, 180),
        ("ü", 170, 110),
    ]:
        for hours in range(length):
            values = {name: rng.uniform(0, 100) for name in MEASURE_COLUMNS}
            aqi = base_aqi + 30 * math.sin(hours * math.tau / 24) + rng.gauss(0, 4)
            rows.append(
                make_observation(station_id, hours, **values | {"aqi": aqi, "so2": 0.1})
            )
    bad_values = [
        {"aqi": NAN},
        {"aqi": 999.0},
        {"pm10": None},
        {"co": NAN},
        {"hour": None},
    ]
    for index, values in zip(range(200, 1_000, 120), bad_values):
        rows[index] |= values
    rows += [make_observation("constant", hours, so2=0.1) for hours in range(160)]
    rows += [
        row | {"so2": 0.1}
        for n in (20, 144, 145)
        for row in make_linear_series(f"{n} rows", n)
    ]
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return rows


def make_log_row(seq, row, **values):
    """Convert an observation to a backfill or live log row."""
    return row | {"seq": seq, "ts_text": row["ts"].isoformat()} | values


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dicts using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def append_input_tables(data_dir, **tables):
    """Append one Parquet file to each named input table."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores underscore-prefixed files, so a stream never reads a partial write.
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def copy_tables(source_dir, target_dir, *table_names):
    append_input_tables(
        target_dir, **{name: read_table_rows(source_dir, name) for name in table_names}
    )


def report(workspace, name):
    return json.loads(Path(workspace, "reports", f"{name}.json").read_text())


def collect_sorted_tuples(df, *columns):
    """Collect the selected columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_sql(name, data_dir):
    """Run the library's named SQL statement in DuckDB against the tables in `data_dir`."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = f"{data_dir}/{table_name}.parquet"
        if os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.sql(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
    return conn.sql(get_statement(name)).to_arrow_table()


def _sort_table(table):
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_df_equal(result, expected, tolerance=1e-9):
    """Assert that `result` matches an Arrow table's columns, types and rows, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    actual, expected = actual.to_pandas(), expected.to_pandas()
    pd.testing.assert_frame_equal(actual, expected, rtol=tolerance, atol=tolerance)
    timestamp_columns = actual.select_dtypes(["datetime", "datetimetz"]).columns
    assert actual[timestamp_columns].equals(expected[timestamp_columns])
