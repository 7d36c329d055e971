"""Incrementally update the feature table and forecasts as live rows arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline_outer, sort_array, struct

from smogcast.models.model import Model
from smogcast.operators.features import RECENT_ROWS, latest_features, recent_rows
from smogcast.operators.forecast import FORECAST_DDL, forecast
from smogcast.operators.merge import (
    keep_last,
    filter_valid_timestamps,
    stack,
    with_timestamp,
    filter_invalid_timestamps,
)
from smogcast.operators.skew import (
    join_stations,
    filter_by_stations,
    split_by_spans,
    time_spans,
)
from smogcast.schema import KEY, VALUE_COLUMNS, VALUES_DDL
from smogcast.session import run_concurrently
from smogcast.sources.feature_store import FeatureTable
from smogcast.sources.keyed_table import station_partition_expr
from smogcast.sources.storage import Location
from smogcast.streaming.batches import Batch, state_table


@dataclass(frozen=True)
class FeatureUpsert:
    """Upserts live log batches into the feature table, keeping the highest `seq` per key."""

    features: FeatureTable
    quarantine: Location

    def __call__(self, batch: Batch) -> DataFrame:
        """Upsert one batch and return its valid, deduplicated readings."""
        parsed_df = with_timestamp(batch.rows)
        latest_df = keep_last(
            filter_valid_timestamps(parsed_df), "seq", ["seq", *VALUE_COLUMNS]
        )
        readings_df, _ = run_concurrently(
            self.quarantine.spark,
            lambda: (batch.scratch / "readings").save(latest_df),
            lambda: (self.quarantine / f"batch={batch.number}").save(
                filter_invalid_timestamps(parsed_df)
            ),
        )
        self.features.upsert_live(readings_df)
        return readings_df


def _build_recent_history(df: DataFrame) -> DataFrame:
    """Collect each station's `recent` clean rows, oldest first, and its maximum `live_seq`."""
    recent_col = sort_array(collect_list(struct("ts", *VALUE_COLUMNS))).alias("recent")
    max_seq_df = df.groupBy("station_id").agg(F.max("live_seq").alias("live_seq"))
    return max_seq_df.join(
        recent_rows(df).groupBy("station_id").agg(recent_col), "station_id", "left"
    )


def _explode_recent_history(history_df: DataFrame) -> DataFrame:
    """Explode histories into rows. An empty history yields a null row to preserve its `live_seq`."""
    return history_df.select("station_id", "live_seq", inline_outer("recent"))


class ForecastRefresh:
    """Recomputes forecasts after each upsert for the stations in the batch.

    A forecast needs only a station's recent clean rows, so this history is stored in the `tails`
    state table and merged with each batch. The feature table is read only for stations that can't
    be updated incrementally, or once for all stations if another writer has modified it.
    """

    def __init__(
        self, upsert: FeatureUpsert, models: Sequence[Model], folder: Location
    ):
        self.upsert = upsert
        self.models = models
        self.source = upsert.features.table
        self._last_seen = folder / "_last_upload_seen"
        recent_type = f"array<struct<ts timestamp_ntz, {VALUES_DDL}>>"
        ddl = f"station_id string, live_seq bigint, recent {recent_type}"
        self.tails = state_table(folder / "tails", ddl, ["station_id"])
        self.forecasts = state_table(folder, FORECAST_DDL, ["station_id", "horizon"])
        if not self.tails.exists():
            self._last_seen.write_text(str(self.source.last_upload()))
        self.tails.open(
            station_partition_expr(folder.spark),
            lambda: _build_recent_history(self.source.read()),
        )
        self.forecasts.open(
            station_partition_expr(folder.spark),
            lambda: self._forecast(self.tails.read()),
        )

    def __call__(self, batch: Batch) -> None:
        is_in_sync = self._last_seen.read_text() == str(self.source.last_upload())
        readings_df = self.upsert(batch)
        history_df = (
            self._advance(readings_df, batch.scratch)
            if is_in_sync
            else _build_recent_history(self.source.read())
        )
        history_df = (batch.scratch / "tails").save(history_df)
        new_forecasts_df = (batch.scratch / "fresh").save(self._forecast(history_df))
        old_forecasts_df = self.forecasts.read().join(
            history_df, "station_id", "left_semi"
        )
        stale_forecasts_df = old_forecasts_df.join(
            new_forecasts_df, self.forecasts.key, "left_anti"
        )
        run_concurrently(
            batch.scratch.spark,
            lambda: self.tails.upsert(history_df),
            lambda: self.forecasts.upsert(new_forecasts_df, delete=stale_forecasts_df),
        )
        self._last_seen.write_text(str(self.source.last_upload()))

    def _forecast(self, history_df: DataFrame) -> DataFrame:
        return forecast(
            latest_features(_explode_recent_history(history_df)), self.models
        )

    def _advance(self, readings_df: DataFrame, scratch: Location) -> DataFrame:
        """Return the updated recent history of each station in `readings_df`.

        A history is rebuilt from the feature table in two cases: it was full and has shrunk, so
        older rows may be needed to refill it; or a reading arrived out of log order, so it may
        have been superseded by a row that isn't clean and is therefore missing from the history.
        """
        min_seq_df = readings_df.groupBy("station_id").agg(
            F.min("seq").alias("first_seq")
        )
        history_df = self.tails.read(self.tails.partitions_of(readings_df))
        history_df = (scratch / "known").save(
            join_stations(history_df, min_seq_df, "station_id", "left_semi")
        )
        incoming_df = readings_df.withColumnRenamed("seq", "live_seq")
        overlapping_df, non_overlapping_df = split_by_spans(
            _explode_recent_history(history_df), time_spans(incoming_df)
        )
        unmatched_df = (scratch / "kept").save(
            overlapping_df.join(incoming_df, KEY, "left_anti")
        )
        merged_df = _build_recent_history(
            stack([non_overlapping_df, unmatched_df, incoming_df])
        )
        previous_stats_df = history_df.selectExpr(
            "station_id", "live_seq as seen", "array_size(recent) as length"
        )
        has_shrunk = (
            f"length = {RECENT_ROWS} and coalesce(array_size(recent), 0) < length"
        )
        flagged_df = merged_df.join(min_seq_df, "station_id").join(
            previous_stats_df, "station_id", "left"
        )
        needs_rebuild = (
            f"coalesce(first_seq <= seen or {has_shrunk}, false) as is_unsure"
        )
        flagged_df = (scratch / "judged").save(
            flagged_df.selectExpr(*merged_df.columns, needs_rebuild)
        )
        valid_df = flagged_df.where("not is_unsure").drop("is_unsure")
        rebuild_df = flagged_df.where("is_unsure")
        if rebuild_df.isEmpty():
            return valid_df
        return valid_df.unionByName(
            _build_recent_history(filter_by_stations(self.source.read(), rebuild_df))
        )
