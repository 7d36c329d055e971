"""Jobs that parse raw feed responses into observations and validate those responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smogcast.operators import backfill, feed_checks, polls
from smogcast.plans.run import Run
from smogcast.session import run_concurrently
from smogcast.sources import payloads
from smogcast.sources.storage import materialize


def ingest_fetches(run: Run) -> DataFrame:
    """Parse all fetches once, record their statuses and failures, and return their observations."""
    fetches = materialize(backfill.pair_fetches(run.table("hourly_payloads")))
    _record_fetches(run, fetches)
    return backfill.fetched_observations(fetches)


def _record_fetches(run: Run, fetches: DataFrame) -> DataFrame:
    statuses_df = run.save(backfill.fetch_statuses(fetches), "fetch_statuses")
    failed_df = backfill.failed_fetch_payloads(
        run.table("hourly_payloads"), statuses_df
    )
    counts_df = statuses_df.groupBy("status").agg(count("*"), F.sum("n_rows"))
    totals, _ = run_concurrently(
        run.spark, counts_df.collect, lambda: run.save(failed_df, "quarantine/fetches")
    )
    run.report(
        "backfill",
        fetches={status: n_fetches for status, n_fetches, _ in totals},
        rows=sum(n_rows for _, _, n_rows in totals),
    )
    return statuses_df


def ingest_polls(run: Run) -> DataFrame:
    """Parse all polls once, quarantine those with no observation, and return all polls."""
    raw_df = run.table("snapshot_payloads")
    paired_df = materialize(polls.pair_polls(raw_df, run.table("stations")))
    run.save(polls.failed_poll_payloads(raw_df, paired_df), "quarantine/polls")
    return paired_df


def backfill_chunks(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Split each requested date range into the 31-day chunks that the feeds accept."""
    return backfill.plan_chunks(
        Run(spark, data_dir, workspace).table("backfill_requests")
    )


def backfill_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build history from hourly responses, skipping failed fetches, and overwrite `history_csv`."""
    run = Run(spark, data_dir, workspace)
    history_df = ingest_fetches(run)
    run.history_csv.replace(history_df)
    return history_df


def csv_overwrite(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Overwrite `history_csv` without writing reports, and return the rows read back from it."""
    run = Run(spark, data_dir, workspace)
    fetches = materialize(backfill.pair_fetches(run.table("hourly_payloads")))
    run.history_csv.replace(backfill.fetched_observations(fetches))
    return run.history_csv.read()


def backfill_resume(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Save and return the requested chunks that are still pending, for the next run to fetch."""
    run = Run(spark, data_dir, workspace)
    requested_df = backfill.plan_chunks(run.table("backfill_requests"))
    statuses_df = backfill.fetch_statuses(
        backfill.pair_fetches(run.table("hourly_payloads"))
    )
    return run.save(
        backfill.outstanding_chunks(requested_df, statuses_df), "backfill_work_list"
    )


def chunk_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Record each fetch's status and row count, and quarantine the payloads of failed fetches."""
    run = Run(spark, data_dir, workspace)
    return _record_fetches(run, backfill.pair_fetches(run.table("hourly_payloads")))


def live_poll_append(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Convert polls to observations in station local time and append them to `live_csv`."""
    run = Run(spark, data_dir, workspace)
    observations_df = polls.polled_observations(ingest_polls(run))
    run.live_csv.append(observations_df)
    return observations_df


def csv_append(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append the polls to `live_csv` and return the full log, including rows from earlier runs."""
    run = Run(spark, data_dir, workspace)
    paired_df = polls.pair_polls(run.table("snapshot_payloads"), run.table("stations"))
    run.live_csv.append(polls.polled_observations(paired_df))
    return run.live_csv.read()


def poll_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return each poll's status and quarantine the payloads of polls with no observation."""
    return polls.poll_statuses(ingest_polls(Run(spark, data_dir, workspace)))


def weather_hourly_scan(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    stations: Sequence[str] | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read hourly weather responses as typed rows, optionally filtered by station and date."""
    raw_df = Run(spark, data_dir, workspace).table("hourly_payloads")
    return payloads.scan_hourly(
        raw_df, payloads.WEATHER_HOURLY, stations, start_date, end_date
    )


def air_hourly_scan(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    stations: Sequence[str] | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read hourly air quality responses as typed rows, optionally filtered by station and date."""
    raw_df = Run(spark, data_dir, workspace).table("hourly_payloads")
    return payloads.scan_hourly(
        raw_df, payloads.AIR_HOURLY, stations, start_date, end_date
    )


def weather_current_scan(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Read live weather snapshots as typed rows, including those with no air quality match."""
    raw_df = Run(spark, data_dir, workspace).table("snapshot_payloads")
    return payloads.scan_current(raw_df, payloads.WEATHER_CURRENT)


def air_current_scan(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Read live air quality snapshots as typed rows, including those with no weather match."""
    raw_df = Run(spark, data_dir, workspace).table("snapshot_payloads")
    return payloads.scan_current(raw_df, payloads.AIR_CURRENT)


def air_feed_check(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Check hourly air responses' keys, length and first-day cardinality, and write a preview."""
    run = Run(spark, data_dir, workspace)
    summaries_df = materialize(
        feed_checks.summarize_air_replies(run.table("hourly_payloads"))
    )
    run.save(feed_checks.preview_air_replies(summaries_df), "feed_preview")
    return feed_checks.check_air_replies(summaries_df)


def feed_preview(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the first ten readings of each hourly air quality response."""
    raw_df = Run(spark, data_dir, workspace).table("hourly_payloads")
    return feed_checks.preview_air_replies(feed_checks.summarize_air_replies(raw_df))


def payload_fields(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count the fields that each feed returns, to detect error responses and schema drift."""
    run = Run(spark, data_dir, workspace)
    return feed_checks.count_fields(
        run.table("hourly_payloads"), run.table("snapshot_payloads")
    )
