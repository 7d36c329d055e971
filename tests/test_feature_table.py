import shutil
from pathlib import Path

import pytest
from smogcast.plans.run import Run
from smogcast.schema import KEY, OBSERVATION_DDL
from smogcast.session import DAILY_PARTITIONS_ABOVE
from smogcast.sources.feature_store import TABLE, VIEW, FeatureStore, FeatureTable
from smogcast.sources.keyed_table import KeyedTable, period_partition_expr
from smogcast.sources.storage import Location
from tests.support import (
    at,
    make_input_df,
    append_input_tables,
    make_observation,
    collect_sorted_tuples,
)

APRIL_OFFSET_HOURS = 24 * 31


def rows(spark, aqi_by_hour):
    observations = [
        make_observation("a", hours, aqi=aqi) for hours, aqi in aqi_by_hour.items()
    ]
    return make_input_df(spark, "stored_features", observations)


def content(table):
    return [aqi for _, aqi in collect_sorted_tuples(table.read(), "ts", "aqi")]


@pytest.fixture
def table(spark, workspace):
    keyed_table = KeyedTable(Location(spark, workspace), OBSERVATION_DDL, KEY)
    return keyed_table.open(
        period_partition_expr("ts"),
        lambda: rows(spark, {0: 1.0, 1: 2.0, APRIL_OFFSET_HOURS: 3.0}),
    )


def list_parquet_files(workspace, subdir):
    return set(Path(workspace, subdir).rglob("*.parquet"))


def test_upsert_appends_without_rewriting_base_files(spark, table, workspace):
    base_files = list_parquet_files(workspace, "rows")
    for _ in range(2):
        table.upsert(rows(spark, {1: None, 2: 9.0}))
        assert content(table) == [1, None, 9, 3]
    assert list_parquet_files(workspace, "rows") == base_files
    assert table.appended().count() == 4


def test_compaction_rewrites_only_upserted_partitions(spark, table, workspace):
    april_files = list_parquet_files(workspace, "rows/part=2025-04")
    table.upsert(rows(spark, {1: 5.0, 2: 9.0}))
    table.upsert(rows(spark, {1: None}))
    table.compact()
    assert content(table) == [1, None, 9, 3]
    assert spark.read.parquet(f"{workspace}/rows").count() == 4
    assert list_parquet_files(workspace, "rows/part=2025-04") == april_files
    assert not list_parquet_files(workspace, "appended") | list_parquet_files(
        workspace, "staged"
    )


def test_live_upsert_keeps_highest_seq_across_compactions(spark, workspace):
    feature_table = FeatureTable(Location(spark, workspace)).open(
        lambda: rows(spark, {0: 1.0})
    )
    feature_table.upsert_live(rows(spark, {0: 9.0}).selectExpr("*", "9L as seq"))
    feature_table.table.compact()
    feature_table.upsert_live(rows(spark, {0: 3.0}).selectExpr("*", "3L as seq"))
    assert content(feature_table) == [9]
    feature_table.upsert(rows(spark, {0: 7.0}))
    assert content(feature_table) == [7]


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = table.open(
        period_partition_expr("ts", "day"), lambda: pytest.fail("The table exists")
    )
    reopened.upsert(rows(spark, {1: 5.0}))
    assert content(reopened) == [1, 5, 3]


def test_large_feature_table_is_partitioned_by_day(spark, data, workspace, configure):
    configure(DAILY_PARTITIONS_ABOVE, 1)
    append_input_tables(
        data, stored_features=[make_observation("a", 0), make_observation("a", 24)]
    )
    Run(spark, data, workspace).feature_table()
    partition_dirs = Path(workspace, "store/aqi_features_v1/rows").glob("part=*")
    assert sorted(path.name for path in partition_dirs) == [
        "part=2025-03-01",
        "part=2025-03-02",
    ]


def test_deleting_last_key_empties_partition(spark, table):
    table.upsert(rows(spark, {}), delete=rows(spark, {APRIL_OFFSET_HOURS: None}))
    assert content(table) == [1, 2]
    table.compact()
    assert content(table) == [1, 2]
    table.upsert(rows(spark, {APRIL_OFFSET_HOURS: 4.0}))
    assert content(table) == [1, 2, 4]


def test_interrupted_partition_overwrite_loses_no_data(
    spark, table, workspace, monkeypatch
):
    def fail_during_publish(self, stage):
        shutil.rmtree(Path(workspace, "rows/part=2025-03"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_publish", fail_during_publish)
        table.upsert(rows(spark, {1: 7.0}))
        table.compact()

    assert content(table.open(period_partition_expr("ts"))) == [1, 7, 3]
    table.upsert(rows(spark, {1: 8.0}))
    assert content(table.open(period_partition_expr("ts"))) == [1, 8, 3]


def test_view_is_defined_once_and_reflects_upserts_across_sessions(spark, workspace):
    store = FeatureStore(Location(spark, workspace))
    feature_table = store.open_table(TABLE, lambda: rows(spark, {}))
    store.define(VIEW)
    store.define(VIEW._replace(description="Another", columns=("ts",)))
    assert content(store) == []
    feature_table.upsert(rows(spark, {0: 4.0}))
    feature_table.upsert(rows(spark, {0: 5.0}))

    new_session_store = FeatureStore(Location(spark.newSession(), workspace))
    assert collect_sorted_tuples(
        new_session_store.read("aqi_feature_view", 1), "ts", "aqi"
    ) == [(at(0), 5)]
    assert {x.description for x in new_session_store.definitions()} == {
        TABLE.description,
        VIEW.description,
    }
    with pytest.raises(LookupError):
        new_session_store.read("aqi_features", 2)


def test_falls_back_to_csv_only_when_store_is_unreadable(spark, data):
    csv_line = {
        "seq": 0,
        "station_id": "csv",
        "line_text": "2025-03-01 00:00" + ",1" * 15,
    }
    append_input_tables(data, training_csv_lines=[csv_line])
    fallback_result = Run(spark, data).load()
    assert (
        fallback_result.source,
        collect_sorted_tuples(fallback_result.rows, *KEY),
    ) == ("csv", [("csv", at(0))])
    assert "PATH_NOT_FOUND" in fallback_result.failure

    append_input_tables(data, stored_features=[])
    empty_result = Run(spark, data).load()
    assert (empty_result.source, empty_result.failure, empty_result.rows.dtypes) == (
        "store",
        None,
        fallback_result.rows.dtypes,
    )

    # Simulate a corrupt table with an invalid Parquet file.
    Path(data, "stored_features.parquet/damaged.parquet").write_text(
        "this is not Parquet"
    )
    assert Run(spark, data).load().source == "csv"
