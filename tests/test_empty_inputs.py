import pytest

from smogcast.plans.catalog import JOBS
from smogcast.plans.run import Run
from smogcast.schema import INPUT_TABLES
from tests.support import copy_tables, append_input_tables

# These jobs trigger actions (collect, fit or write), so they must handle empty input.
EAGER_JOBS = """
    backfill_history csv_overwrite merged_history chronological_split training_frame_refresh
    train_and_register ridge_regression random_forest model_roundtrip best_model_registry
    station_ridge_models station_model_selection walk_forward_validation ridge_penalty_search
    forecast_document ridge_forecast explain_horizons shap_summary approx_shap_importance
    raw_to_forecast retrain_forecast_explain stream_live_ingest stream_forecast_refresh
    stream_frozen_feed stream_quality_monitor full_cycle model_release forecast_on_request
    forecast_intervals alert_history feature_table_compaction
""".split()


@pytest.fixture(scope="module")
def no_rows(spark, small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    append_input_tables(data_dir, **{name: [] for name in INPUT_TABLES})
    copy_tables(small_data, data_dir, "saved_models", "model_weights", "tree_nodes")
    return data_dir


@pytest.fixture(scope="module")
def results(start_jobs, no_rows):
    return start_jobs(no_rows, {})


@pytest.mark.parametrize("job", EAGER_JOBS)
def test_empty_input_produces_empty_output(results, job):
    assert len(results[job].result()) == 0


def test_boosting_curve_includes_all_rounds_for_empty_input(spark, no_rows):
    curve = JOBS["boosting_round_curve"](spark, no_rows).collect()
    boosting_models = Run(spark, no_rows).saved_models(["boosting"])
    assert len(curve) == sum(len(model.trees) for model in boosting_models)
    assert {(row.train_rmse, row.test_rmse) for row in curve} == {(None, None)}
