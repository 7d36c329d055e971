"""Jobs that fit, compare, save and register models."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from smogcast.models import per_station, scoring, selection, validation
from smogcast.models.mllib import fit_boosting, fit_forest
from smogcast.models.model import BOOSTING, Model, EvaluationResult
from smogcast.models.ridge import fit_ridge
from smogcast.models.settings import BoostingSettings, ForestSettings
from smogcast.operators.features import held_out_rows, is_clean, split_frame, train_rows
from smogcast.plans.run import Run
from smogcast.schema import FEATURES, KEY
from smogcast.session import create_small_df, run_concurrently
from smogcast.sources.feature_store import LoadResult
from smogcast.sources.model_store import (
    assign_next_versions,
    describe_saved,
    load_models,
    save_models,
)
from smogcast.sources.storage import materialize

log = logging.getLogger(__name__)

_METRICS_DDL = "n_test bigint, rmse double, mae double, r2 double"


def train(
    run: Run,
    loaded: LoadResult,
    split_df: DataFrame,
    candidates: Sequence[selection.Candidate],
) -> DataFrame:
    """Run model selection on a materialized split, save the best, and return the leaderboard."""
    results, n_train = run_concurrently(
        run.spark,
        lambda: selection.run_contest(split_df, candidates),
        lambda: _report_training_rows(run, loaded, split_df),
    )
    best_results = selection.winners(results)
    if best_results:
        versioned_results = assign_next_versions(best_results, run.versions())
        run_concurrently(
            run.spark,
            lambda: save_models(
                [result.model for result in versioned_results], run.workspace / "models"
            ),
            lambda: _register(run, versioned_results),
        )
    rows = [
        (r.model.horizon, r.model.kind, n_train, *r[1:], r in best_results)
        for r in results
    ]
    ddl = f"horizon int, kind string, n_train bigint, {_METRICS_DDL}, is_best boolean"
    return create_small_df(run.spark, rows, ddl)


def _report_training_rows(run: Run, loaded: LoadResult, split_df: DataFrame) -> int:
    """Report loaded, dropped and remaining row counts, and return the training set size."""
    readings_df = loaded.rows.select(*KEY, is_clean().alias("is_clean")).distinct()
    n_loaded, n_incomplete = readings_df.agg(
        count("*"), count_if(~col("is_clean"))
    ).first()
    split_counts = dict(split_df.groupBy("split_name").count().collect())
    run.report(
        "training",
        source=loaded.source,
        store_failure=loaded.failure,
        loaded=n_loaded,
        dropped_incomplete=n_incomplete,
        dropped_without_features_or_targets=n_loaded
        - n_incomplete
        - sum(split_counts.values()),
        left=split_counts,
    )
    return split_counts.get("train", 0)


def _register(run: Run, best_results: Sequence[EvaluationResult]) -> None:
    """Register the best models. Failure is non-fatal, as they are also served from `models`."""
    try:
        run.register(best_results)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("The winners could not be registered: %s", error)
        run.report("registration", registered=0, failure=str(error))
    else:
        run.report("registration", registered=len(best_results), failure=None)


def _materialize_split(run: Run) -> DataFrame:
    return materialize(split_frame(run.stored()))


def _get_holdout_predictions(split_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    predictions_df = scoring.predict(held_out_rows(split_df), models)
    return predictions_df.select(
        "horizon", *KEY, "actual", col("prediction").alias("predicted_aqi")
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    candidates: Sequence[selection.Candidate] = selection.CANDIDATES,
) -> DataFrame:
    """Fit ridge, forest and boosted models, then save and register the best per horizon."""
    run = Run(spark, data_dir, workspace)
    loaded = run.load()
    return train(run, loaded, materialize(split_frame(loaded.rows)), candidates)


def ridge_regression(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit each horizon's ridge model on all stations and return its intercept and weights."""
    models = fit_ridge(
        train_rows(split_frame(Run(spark, data_dir, workspace).stored()))
    )
    terms = [
        (model.horizon, term, weight)
        for model in models
        for term, weight in zip(
            ["intercept", *FEATURES], [model.intercept, *model.weights]
        )
    ]
    return create_small_df(spark, terms, "horizon int, term string, weight double")


def random_forest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest for each horizon and predict on the holdout set."""
    split_df = _materialize_split(Run(spark, data_dir, workspace))
    return _get_holdout_predictions(
        split_df, fit_forest(train_rows(split_df), settings)
    )


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit gradient-boosted trees for each horizon and predict on the holdout set."""
    split_df = _materialize_split(Run(spark, data_dir, workspace))
    return _get_holdout_predictions(
        split_df, fit_boosting(train_rows(split_df), settings)
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit and save ridge models, overwriting older ones, then reload them and predict."""
    run = Run(spark, data_dir, workspace)
    split_df = _materialize_split(run)
    model_dir = run.workspace / "ridge_models"
    models = fit_ridge(train_rows(split_df))
    if models:
        save_models(models, model_dir)
        models = load_models(model_dir)
    return scoring.predict(held_out_rows(split_df), models).select(
        "horizon", *KEY, "prediction"
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare all saved models by RMSE, MAE and R2 on the holdout set."""
    run = Run(spark, data_dir, workspace)
    split_df, models = run_concurrently(
        spark, lambda: split_frame(run.stored()), run.saved_models
    )
    predictions_df = scoring.predict(held_out_rows(split_df), models, keep=[])
    return scoring.compute_metrics(predictions_df, "model_id", "horizon", "kind")


def register_best_saved(run: Run) -> DataFrame:
    """Promote each horizon's best saved model to current and return the new registry entries."""
    split_df, models = run_concurrently(
        run.spark, lambda: split_frame(run.stored()), run.saved_models
    )
    best_results = selection.winners(
        selection.evaluate(held_out_rows(split_df), models)
    )
    return run.register(assign_next_versions(best_results, run.versions()))


def best_model_registry(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Register each horizon's best saved model on the holdout set as its next version."""
    entries_df = register_best_saved(Run(spark, data_dir, workspace))
    return entries_df.withColumnRenamed("model_version", "new_version").drop("location")


def model_metrics_log(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List every model version with its metrics. This job is read-only.

    Registered versions use the metrics recorded at registration. Saved models have no recorded
    metrics, so they are evaluated on the holdout set.
    """
    run = Run(spark, data_dir, workspace)
    metrics_df = holdout_metrics(spark, data_dir, workspace).select(
        "model_id", "rmse", "mae", "r2"
    )
    saved_df = describe_saved(run.saved_entries())
    columns = [
        *saved_df.columns,
        lit(None).cast("string").alias("description"),
        "rmse",
        "mae",
        "r2",
    ]
    versions_df = saved_df.join(metrics_df, "model_id", "left").select(columns)
    if not run.has("registry"):
        return versions_df
    return versions_df.unionByName(run.registry.registered().drop("location"))


def boosting_round_curve(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute each saved boosted model's train and test error by round, for early stopping."""
    run = Run(spark, data_dir, workspace)
    return scoring.error_by_round(
        split_frame(run.stored()), run.saved_models([BOOSTING])
    )


def station_ridge_models(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit per-station ridge models, write their weights and return their error metrics."""
    run = Run(spark, data_dir, workspace)
    split_df = _materialize_split(run)
    weights_df = run.save(
        per_station.fit_station_ridge(train_rows(split_df)), "station_ridge_weights"
    )
    return per_station.evaluate_station_ridge(held_out_rows(split_df), weights_df)


def station_model_selection(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    contest: per_station.StationContest = per_station.StationContest(),
) -> DataFrame:
    """Run model selection separately for each station and save its best models."""
    run = Run(spark, data_dir, workspace)
    return run.save(contest.run(_materialize_split(run)), "station_models").drop(
        "model"
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate ridge accuracy on four expanding-window folds, without target leakage."""
    return validation.validate_walk_forward(
        _materialize_split(Run(spark, data_dir, workspace))
    )


def ridge_penalty_search(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare ridge penalties by train and test error for each horizon."""
    return validation.search_penalties(
        split_frame(Run(spark, data_dir, workspace).stored())
    )
