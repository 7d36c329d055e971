"""Streams end where the batch jobs do, however rows are batched, ordered, stopped or replayed."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from smogcast.plans import streams
from smogcast.session import BATCH_BYTES
from smogcast.sources.inputs import stream_table
from smogcast.sources.storage import Location
from smogcast.streaming import batches, pairing
from smogcast.streaming.monitors import FrozenFeedMonitor
from tests.support import (
    NAN,
    assert_df_equal,
    at,
    copy_tables,
    append_input_tables,
    make_log_row,
    make_observation,
    read_table_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def run_unevenly(spark, small_data, data, workspace, configure, monkeypatch):
    """Land a table in shuffled parts, and stop the stream between a batch and its commit."""

    def run(job, table, repeat=False):
        rows = read_table_rows(small_data, table) * (2 if repeat else 1)
        random.Random(0).shuffle(rows)
        configure(BATCH_BYTES, 1)
        start = batches.start

        def start_and_stop(stream, handle, *arguments):
            def handle_and_stop(batch):
                handle(batch)
                if batch.number == 1:
                    raise InterruptedError

            return start(stream, handle_and_stop, *arguments)

        append_input_tables(data, **{table: rows[0::3]})
        append_input_tables(data, **{table: rows[1::3]})
        with monkeypatch.context() as patch:
            patch.setattr(batches, "start", start_and_stop)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, data, workspace)
        append_input_tables(data, **{table: rows[2::3]})
        assert_df_equal(job(spark, data, workspace), run_sql(job.__name__, small_data))

    return run


def test_live_ingest(run_unevenly, small_data, data):
    copy_tables(small_data, data, "stations")
    run_unevenly(streams.stream_live_ingest, "snapshot_payloads", repeat=True)


def test_backfill_ingest(run_unevenly, spark, small_data, workspace):
    run_unevenly(streams.stream_backfill_ingest, "hourly_payloads", repeat=True)
    ingest = pairing.backfill_ingest(Location(spark, workspace) / "backfill_ingest")
    assert_df_equal(ingest.statuses(), run_sql("chunk_quarantine", small_data))


def test_a_stream_with_an_interval_keeps_taking_new_files(spark, data, workspace):
    folder = Location(spark, workspace)
    monitor = FrozenFeedMonitor(folder / "statuses", length=2)
    append_input_tables(data, live_rows=[])
    stream = stream_table(spark, data, "live_rows")
    query = batches.start(
        stream, monitor, folder / "checkpoint", every="200 milliseconds"
    )
    try:
        for hours, is_frozen in enumerate([False, True]):
            append_input_tables(
                data, live_rows=[make_log_row(hours, make_observation("a", hours))]
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(monitor.report(), "is_frozen") == [
                (is_frozen,)
            ]
    finally:
        query.stop()


def test_a_correction_outranks_an_old_file_that_lands_after_it(spark, data, workspace):
    originals = [
        make_log_row(i, make_observation("a", i, aqi=NAN if i % 2 else None))
        for i in range(24)
    ]
    originals[5] |= {"aqi": 50.0, "co": None}
    for rows in [make_log_row(99, make_observation("a", 5, aqi=None))], originals:
        append_input_tables(data, live_rows=rows)
        if rows is originals:
            for file in Path(data).rglob("*.parquet"):
                os.utime(file, (1, 1))
        statuses = streams.stream_frozen_feed(spark, data, workspace)
        days = streams.stream_quality_monitor(spark, data, workspace)
    assert statuses.collect() == [("a", at(23), 24, 1, True)]
    assert days.collect() == [("a", at(0).date(), 25, 24, 0, 24, at(23))]
