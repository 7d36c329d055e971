"""Test that ridge models fitted from aggregated moments match a direct least-squares solution."""

import numpy as np
import pytest
from smogcast.models.scoring import compute_metrics
from smogcast.plans import training
from smogcast.plans.forecasting import ridge_forecast
from smogcast.schema import FEATURES, HORIZONS, KEY, target_name
from smogcast.session import SLICE_ROWS, create_small_df
from tests.support import run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def split(odd_data):
    pdf = run_sql("training_frame", odd_data).to_pandas()
    return pdf.merge(run_sql("chronological_split", odd_data).to_pandas()).sort_values(
        KEY
    )


def split_train_test(pdf):
    return pdf[pdf.split_name == "train"], pdf[pdf.split_name == "test"]


def fit_reference_ridge(pdf, horizon, penalty=1.0):
    """Return `[intercept, *weights]`, applying the L2 penalty by augmenting the design matrix."""
    x = pdf[FEATURES].to_numpy(float)
    y = pdf[target_name(horizon)].to_numpy()
    design_matrix = np.vstack(
        [x - x.mean(axis=0), np.sqrt(penalty) * np.eye(len(FEATURES))]
    )
    weights = np.linalg.lstsq(design_matrix, np.pad(y - y.mean(), (0, len(FEATURES))))[
        0
    ]
    return np.array([y.mean() - x.mean(axis=0) @ weights, *weights])


def predict_reference(pdf, coefficients):
    return coefficients[0] + pdf[FEATURES].to_numpy(float) @ coefficients[1:]


def compute_error_metrics(pdf, horizon, coefficients):
    actual = pdf[target_name(horizon)].to_numpy()
    errors = predict_reference(pdf, coefficients) - actual
    rmse = np.sqrt(np.mean(errors**2))
    r2 = 1 - rmse**2 / actual.var() if np.ptp(actual) else float(rmse < 1e-9)
    return rmse, np.abs(errors).mean(), r2


def compute_expected_metrics(train_pdf, test_pdf, horizon):
    metrics = compute_error_metrics(
        test_pdf, horizon, fit_reference_ridge(train_pdf, horizon)
    )
    return pytest.approx((len(train_pdf), len(test_pdf), *metrics), rel=1e-6)


def test_pooled_weights(spark, odd_data, split):
    fitted_weights = {
        row[:2]: row.weight
        for row in training.ridge_regression(spark, odd_data).collect()
    }
    for horizon in HORIZONS:
        coefficients = [
            fitted_weights[horizon, term] for term in ["intercept", *FEATURES]
        ]
        assert coefficients == pytest.approx(
            fit_reference_ridge(split_train_test(split)[0], horizon), abs=1e-6
        )


def test_penalty_search(spark, odd_data, split):
    results = training.ridge_penalty_search(spark, odd_data).collect()
    assert len(results) == 12
    for horizon, penalty, *rmse_values in results:
        coefficients = fit_reference_ridge(split_train_test(split)[0], horizon, penalty)
        assert rmse_values == pytest.approx(
            [
                compute_error_metrics(pdf, horizon, coefficients)[0]
                for pdf in split_train_test(split)
            ]
        )


def test_station_models(spark, odd_data, split, configure, workspace):
    configure(SLICE_ROWS, 100)
    results = training.station_ridge_models(spark, odd_data, workspace).collect()
    assert {row[:2]: row[2:] for row in results} == {
        (station_id, horizon): compute_expected_metrics(
            *split_train_test(station_pdf), horizon
        )
        for station_id, station_pdf in split.groupby("station_id")
        for horizon in HORIZONS
        if len(station_pdf) > 1
    }
    assert spark.read.parquet(f"{workspace}/station_ridge_weights").count() == len(
        results
    )


def test_walk_forward_folds(spark, odd_data, split):
    def get_fold_start(fold):
        return fold * split.groupby("station_id").ts.transform("size") // 5

    results = training.walk_forward_validation(spark, odd_data).collect()
    assert {row[:2]: row[2:] for row in results} == {
        (horizon, fold): compute_expected_metrics(
            split[split.row_no < get_fold_start(fold) - 24 * horizon],
            split[
                (get_fold_start(fold) <= split.row_no)
                & (split.row_no < get_fold_start(fold + 1))
            ],
            horizon,
        )
        for horizon in HORIZONS
        for fold in range(1, 5)
        if (get_fold_start(fold) > 24 * horizon).any()
    }


def test_reloaded_models_match_reference_on_holdout(spark, odd_data, split):
    train_pdf, test_pdf = split_train_test(split)
    predictions = (
        training.model_roundtrip(spark, odd_data).orderBy("horizon", *KEY).collect()
    )
    expected = np.concatenate(
        [
            predict_reference(test_pdf, fit_reference_ridge(train_pdf, horizon))
            for horizon in HORIZONS
        ]
    )
    assert [row.prediction for row in predictions] == pytest.approx(expected, abs=1e-6)


def test_ridge_forecast_matches_reference(spark, odd_data, split):
    latest_pdf = run_sql("latest_complete_row", odd_data).to_pandas().sort_values(KEY)
    forecasts = (
        ridge_forecast(spark, odd_data).orderBy("horizon", "station_id").collect()
    )
    expected = np.concatenate(
        [
            predict_reference(
                latest_pdf, fit_reference_ridge(split_train_test(split)[0], h)
            )
            for h in HORIZONS
        ]
    )
    assert [row.prediction for row in forecasts] == pytest.approx(expected, abs=1e-6)
    assert all(row.predicted_aqi == round(row.prediction, 1) for row in forecasts)


def test_r2_is_not_a_squared_correlation(spark):
    rows = [("offset", y + 1.0, y * 1.0) for y in (1, 2, 3, 4)]
    rows += [("perfect", 0.1, 0.1)] * 3 + [("wrong", 2.1, 0.1)] * 3
    predictions_df = create_small_df(
        spark, rows, "case string, prediction double, actual double"
    )
    assert collect_sorted_tuples(
        compute_metrics(predictions_df, "case"), "case", "rmse", "mae", "r2"
    ) == [
        ("offset", 1, 1, pytest.approx(0.2)),
        ("perfect", 0, 0, 1),
        ("wrong", 2, 2, 0),
    ]
