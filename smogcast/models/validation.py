"""Penalty grid search and walk-forward validation for ridge models."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat_ws, expr, least, lit

from smogcast.models.ridge import PENALTY, Moments, collect_moments
from smogcast.models.scoring import compute_metrics, score_joined_weights
from smogcast.schema import HORIZONS, READINGS_PER_DAY
from smogcast.session import create_small_df

PENALTIES = (1, 100, 10_000, 1_000_000)
FOLDS = 4


def search_penalties(
    split_df: DataFrame, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Compute train and test RMSE for every horizon and penalty in a single pass over the data."""
    moments = collect_moments(split_df, "split_name")
    results = []
    if "train" in moments:
        for horizon in HORIZONS:
            for penalty in penalties:
                model = moments["train"].fit(horizon, penalty)
                errors = [moments[name].rmse(model) for name in ("train", "test")]
                results.append((horizon, penalty, *errors))
    ddl = "horizon int, penalty bigint, train_rmse double, test_rmse double"
    return create_small_df(split_df.sparkSession, results, ddl)


def validate_walk_forward(
    split_df: DataFrame, folds: int = FOLDS, penalty: float = PENALTY
) -> DataFrame:
    """Evaluate ridge models with expanding-window cross-validation. Scans `split_df` twice.

    Each station's rows are divided into `folds + 1` equal periods. Fold `f` tests on period `f`
    and trains on the rows whose target lies in an earlier period, which prevents target leakage.
    """

    def get_period(lead_rows: int) -> Column:
        return expr(f"int(((row_no + {lead_rows} + 1) * {folds + 1} - 1) div n_rows)")

    # Rows whose targets fall in the same periods are used by the same fits, so they share moments.
    target_periods = [
        least(get_period(h * READINGS_PER_DAY), lit(folds)) for h in HORIZONS
    ]
    cohort_df = split_df.withColumn("cohort", concat_ws(" ", *target_periods))
    moments = collect_moments(cohort_df, "cohort")
    model_rows = []
    for index, horizon in enumerate(HORIZONS):
        for fold in range(1, folds + 1):
            eligible = [
                m
                for name, m in sorted(moments.items())
                if int(name.split()[index]) < fold
            ]
            if eligible:
                train_moments = reduce(Moments.__add__, eligible)
                model = train_moments.fit(horizon, penalty)
                model_rows.append(
                    (horizon, fold, train_moments.n, model.intercept, model.weights)
                )

    ddl = (
        "horizon int, fold int, n_train bigint, intercept double, weights array<double>"
    )
    models_df = broadcast(create_small_df(split_df.sparkSession, model_rows, ddl))
    scored = score_joined_weights(
        split_df.withColumn("fold", get_period(0)).join(models_df, "fold")
    )
    return compute_metrics(scored, "horizon", "fold", "n_train")
