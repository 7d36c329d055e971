import numpy as np
import pyarrow as pa
import pytest
from smogcast.schema import FEATURES, HORIZONS, KEY, KEY_DDL, TARGETS, target_name
from tests.support import at, run_sql


def make_nonlinear_dataset(n_rows, seed=0):
    """Generate random features and three noisy targets (two nonlinear) based on a few of them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, len(FEATURES)))
    signals = [10 * (x[:, 4] > 0) + 3 * x[:, 8], 8 * np.abs(x[:, 20]), 5 * x[:, 1] - 40]
    return x, np.stack(signals) + rng.normal(size=(3, n_rows))


def make_training_df(spark, x, y):
    key_columns = {"station_id": ["a"] * len(x), "ts": [at(i) for i in range(len(x))]}
    value_columns = dict(zip(FEATURES + TARGETS, [*x.T, *y]))
    ddl = ", ".join([KEY_DDL, *[f"{name} double" for name in value_columns]])
    return spark.createDataFrame(pa.table(key_columns | value_columns), ddl)


def brute_force_min_split_error(x, y):
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    errors = [
        y[mask].var() * mask.sum() + y[~mask].var() * (~mask).sum()
        for mask in split_masks
    ]
    return min(errors, default=y.var() * len(y))


@pytest.fixture(scope="module")
def full_ensembles(start_jobs, data_root):
    return start_jobs(f"{data_root}/sf0.01", {})


@pytest.mark.parametrize("job", ["random_forest", "boosted_trees"])
def test_full_ensembles_outperform_mean_baseline_on_test_set(
    full_ensembles, data_root, job
):
    training_table, split = (
        run_sql(query_name, f"{data_root}/sf0.01")
        for query_name in ("training_frame", "chronological_split")
    )
    split = training_table.to_pandas().merge(split.to_pandas()).sort_values(KEY)
    predictions_pdf = full_ensembles[job].result().to_pandas().sort_values(KEY)
    for horizon in HORIZONS:
        horizon_pdf = predictions_pdf[predictions_pdf.horizon == horizon]
        target = split[target_name(horizon)]
        y_train = target[split.split_name == "train"]
        assert len(y_train) >= 10_000
        assert (
            horizon_pdf.actual.tolist() == target[split.split_name == "test"].tolist()
        )
        baseline_residuals = horizon_pdf.actual - y_train.mean()
        assert np.linalg.norm(
            horizon_pdf.actual - horizon_pdf.predicted_aqi
        ) < 0.8 * np.linalg.norm(baseline_residuals)
        assert (
            job != "random_forest"
            or horizon_pdf.predicted_aqi.between(y_train.min(), y_train.max()).all()
        )
