"""Incrementally pair weather and air quality responses, regardless of the delay between them."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit

from smogcast.operators import backfill, polls
from smogcast.schema import FETCH_KEY, INPUT_TABLES, POLL_KEY
from smogcast.session import create_small_df, run_concurrently
from smogcast.sources.storage import Location
from smogcast.streaming.batches import Batch


def _fetch_day() -> Column:
    return expr("int(floor(unix_seconds(fetched_at) / 86400))")


@dataclass(frozen=True)
class PairedIngest:
    """Converts each response pair to observations exactly once, in the batch that completes it.

    `folder` holds three logs: `observations`, `statuses` for complete pairs, and `unpaired` for
    responses that had no match on arrival. Each is partitioned by fetch day and batch number, so
    a batch reads only the days it contains, and a replayed batch overwrites its own output.
    """

    folder: Location
    payload_ddl: str
    key: list[str]
    pair: Callable[[DataFrame], DataFrame]
    to_statuses: Callable[[DataFrame], DataFrame]
    to_observations: Callable[[DataFrame], DataFrame]

    def __call__(self, batch: Batch) -> None:
        days = [row[0] for row in batch.rows.select(_fetch_day()).distinct().collect()]
        pending_df = self._read("unpaired", batch.rows, days, batch.number)
        completed_df = self._read(
            "statuses", batch.rows.select(self.key), days, batch.number
        )
        responses_df = (batch.scratch / "replies").save(
            pending_df.join(
                batch.rows.select(self.key).distinct(), self.key, "left_semi"
            )
            .unionByName(batch.rows)
            .dropDuplicates([*self.key, "feed"])
            .join(completed_df, self.key, "left_anti")
            .withColumn("is_paired", count("*").over(Window.partitionBy(self.key)) == 2)
        )
        pairs_df = (batch.scratch / "pairs").save(
            self.pair(responses_df.where("is_paired"))
        )
        run_concurrently(
            self.folder.spark,
            lambda: self._write("unpaired", responses_df.where("not is_paired"), batch),
            lambda: self._write("statuses", self.to_statuses(pairs_df), batch),
            lambda: self._write("observations", self.to_observations(pairs_df), batch),
        )

    def observations(self) -> DataFrame:
        """Return the observations from all batches processed so far."""
        return self._read(
            "observations", self.to_observations(self.pair(self._no_payloads()))
        )

    def statuses(self) -> DataFrame:
        """Return the status of every pair so far, including pairs still missing a response."""
        completed_df = self._read(
            "statuses", self.to_statuses(self.pair(self._no_payloads()))
        )
        pending_df = self._read("unpaired", self._no_payloads()).join(
            completed_df, self.key, "left_anti"
        )
        return completed_df.unionByName(self.to_statuses(self.pair(pending_df)))

    def _no_payloads(self) -> DataFrame:
        return create_small_df(self.folder.spark, [], self.payload_ddl)

    def _read(
        self,
        log_name: str,
        template_df: DataFrame,
        days: list[int] | None = None,
        before_batch: int = sys.maxsize,
    ) -> DataFrame:
        """Read a log using the schema of `template_df`.

        Only batches earlier than `before_batch` are returned, restricted to `days` if given.
        """
        ddl = f"{template_df.schema.toDDL()}, fetch_day int, batch bigint"
        log_df = (self.folder / log_name).read(ddl, "fetch_day", days)
        return log_df.where(col("batch") < before_batch).select(template_df.columns)

    def _write(self, log_name: str, df: DataFrame, batch: Batch) -> None:
        output_df = df.withColumns(
            {"fetch_day": _fetch_day(), "batch": lit(batch.number)}
        )
        writer = output_df.write.partitionBy("fetch_day", "batch").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            (self.folder / log_name).path
        )


def backfill_ingest(folder: Location) -> PairedIngest:
    """Create the ingest for hourly backfill responses."""
    return PairedIngest(
        folder,
        INPUT_TABLES["hourly_payloads"],
        FETCH_KEY,
        backfill.pair_fetches,
        backfill.fetch_statuses,
        backfill.fetched_observations,
    )


def live_ingest(folder: Location, stations_df: DataFrame) -> PairedIngest:
    """Create the ingest for live snapshots."""
    return PairedIngest(
        folder,
        INPUT_TABLES["snapshot_payloads"],
        POLL_KEY,
        lambda payloads_df: polls.pair_polls(payloads_df, stations_df),
        polls.poll_statuses,
        polls.polled_observations,
    )
