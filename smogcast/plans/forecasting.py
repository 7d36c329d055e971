"""Jobs that generate, publish and verify forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smogcast.models.ridge import fit_ridge
from smogcast.models.scoring import predict
from smogcast.operators import (
    alert_replay,
    features,
    forecast,
    intervals,
    requests,
    verification,
)
from smogcast.operators.features import HISTORY_NEEDED
from smogcast.operators.merge import (
    preview_upsert,
    filter_valid_timestamps,
    with_timestamp,
)
from smogcast.operators.skew import filter_by_stations
from smogcast.plans.run import Run
from smogcast.plans.training import register_best_saved
from smogcast.schema import KEY
from smogcast.session import create_small_df, run_concurrently
from smogcast.sources.documents import write_documents
from smogcast.sources.storage import materialize


def current_forecasts(
    run: Run, observations: DataFrame, hours_needed: int = HISTORY_NEEDED
) -> DataFrame:
    """Generate forecasts with the current models for every station that has sufficient data."""
    latest = features.latest_features(observations, hours_needed)
    return forecast.forecast(latest, run.current_models())


def publish_forecasts(
    run: Run, observations: DataFrame, hours_needed: int = HISTORY_NEEDED
) -> tuple[DataFrame, DataFrame]:
    """Write and return the forecasts, and the stations that have observations but no forecast."""
    forecasts = run.save(
        current_forecasts(run, observations, hours_needed), "forecasts"
    )
    return forecasts, run.save(
        forecast.error_entries(observations, forecasts), "unready_stations"
    )


def publish_documents(
    run: Run, forecasts: DataFrame, unready_stations: DataFrame
) -> DataFrame:
    """Write the stations' JSON documents and error entries, and return the documents."""
    documents = forecast.documents(forecasts)
    write_documents(documents, unready_stations, run.workspace / "documents")
    return documents


def _predict_holdout(run: Run, keep: list[str]) -> DataFrame:
    split, models = run_concurrently(
        run.spark, lambda: features.split_frame(run.stored()), run.current_models
    )
    return predict(features.held_out_rows(split), models, keep)


def forecast_3day(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    stations: Sequence[str] | None = None,
    hours_needed: int = HISTORY_NEEDED,
) -> DataFrame:
    """Forecast every station's AQI for the next three days, with health category and alert.

    Stations with insufficient history are written to `unready_stations` and don't fail the job.
    If `stations` is given, only their rows are read, and the saved forecasts are left unchanged.
    """
    run = Run(spark, data_dir, workspace)
    observations = run.load().rows
    if stations is None:
        return publish_forecasts(run, observations, hours_needed)[0]
    filtered = observations.where(col("station_id").isin(list(stations)))
    return current_forecasts(run, filtered, hours_needed)


def forecast_on_request(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    stations: Sequence[str] | None = None,
    end_date: date | None = None,
    hours_needed: int = HISTORY_NEEDED,
    extended_hours: int = 168,
) -> DataFrame:
    """Return a point-in-time forecast for each request, or a status explaining why there is none.

    Requests are read from `backfill_requests` or, if `stations` is given, created per station as of
    `end_date`; without a date, no cutoff applies. Each request is evaluated with a lookback of
    `hours_needed` rows, and again with `extended_hours` if the two differ.
    """
    run = Run(spark, data_dir, workspace)
    if stations is None:
        requests_df = run.table("backfill_requests").drop("start_date")
    else:
        rows = [
            (request_id, station_id, end_date)
            for request_id, station_id in enumerate(stations)
        ]
        requests_df = create_small_df(
            spark, rows, "request_id bigint, station_id string, end_date date"
        )
    station_ids = materialize(requests_df.select("station_id").distinct())
    observations = preview_upsert(
        filter_by_stations(run.stored(), station_ids),
        filter_by_stations(run.logs(), station_ids),
    )
    lookbacks = sorted({hours_needed, extended_hours})
    return requests.answer_requests(
        requests_df, materialize(observations), run.current_models(), lookbacks
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate each forecast's 80% prediction interval and alert probability from holdout errors."""
    run = Run(spark, data_dir, workspace)
    stored = run.stored()
    models = run.current_models()
    forecasts = forecast.forecast(
        features.latest_features(stored), models, unrounded=True
    )
    holdout = features.held_out_rows(features.split_frame(stored))
    return intervals.with_intervals(forecasts, predict(holdout, models, keep=[]))


def model_release(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Promote the best saved model for each horizon, and report how each forecast changes."""
    run = Run(spark, data_dir, workspace)
    latest, old_models = run_concurrently(
        spark,
        lambda: materialize(features.latest_features(run.stored())),
        run.current_models,
    )
    register_best_saved(run)
    new_models = run.current_models()
    new_forecasts = run.save(forecast.forecast(latest, new_models), "forecasts")
    return forecast.changes(
        forecast.forecast(latest, old_models), old_models, new_forecasts, new_models
    )


def alert_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Replay the live log, and list each row that changed alert state or forecast availability."""
    run = Run(spark, data_dir, workspace)
    live_rows = filter_valid_timestamps(with_timestamp(run.table("live_rows")))
    return alert_replay.find_state_changes(
        run.stored(), live_rows, run.current_models()
    )


def forecast_document(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish each station's forecast as JSON for dashboards, or an error entry if it has none."""
    run = Run(spark, data_dir, workspace)
    return publish_documents(run, *publish_forecasts(run, run.load().rows))


def forecast_bulletin(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Render each station's current AQI and forecast as lines of text."""
    run = Run(spark, data_dir, workspace)
    lines = forecast.bulletin(current_forecasts(run, run.load().rows))
    return lines.orderBy("station_id", "line_no")


def hazard_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Overwrite the table of stations that have an alert in the next three days."""
    run = Run(spark, data_dir, workspace)
    forecasts = current_forecasts(run, run.load().rows)
    return run.save(forecast.alerts(forecasts, run.table("stations")), "alerts")


def history_guard(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the stations that can't be forecast and why. With `strict`, fail if there are any."""
    run = Run(spark, data_dir, workspace)
    stored = run.stored()
    latest = features.latest_features(stored)
    return forecast.unready_stations(stored, latest, run.table("stations"), strict)


def ridge_forecast(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit ridge models and forecast with them, without using saved models."""
    observations = Run(spark, data_dir, workspace).load().rows
    latest, models = run_concurrently(
        spark,
        lambda: features.latest_features(observations),
        lambda: fit_ridge(features.train_rows(features.split_frame(observations))),
    )
    return forecast.forecast(latest, models, unrounded=True)


def batch_scoring(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score the full history with each horizon's current model."""
    run = Run(spark, data_dir, workspace)
    rows, models = run_concurrently(
        spark, lambda: features.scoring_frame(run.stored()), run.current_models
    )
    return predict(rows, models).select("horizon", *KEY, "model_id", "prediction")


def forecast_backtest(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare the current models with a persistence baseline (unchanged AQI) for each station."""
    scored = _predict_holdout(
        Run(spark, data_dir, workspace), keep=["station_id", "aqi"]
    )
    return verification.backtest(scored)


def alert_verification(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count the current models' alert hits, misses and false alarms on the holdout set, by category."""
    return verification.category_confusion_matrix(
        _predict_holdout(Run(spark, data_dir, workspace), keep=[])
    )


def forecast_verification(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Verify forecasts generated from the feature table against readings that were logged later."""
    run = Run(spark, data_dir, workspace)
    forecasts = materialize(current_forecasts(run, run.stored()))
    return verification.match_observations(forecasts, run.merged_logs())
