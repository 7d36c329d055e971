import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from smogcast.models.model import MODEL_SCHEMA, Model, to_matrix
from smogcast.plans import forecasting, training
from smogcast.plans.run import Run
from smogcast.schema import FEATURES
from smogcast.sources import model_store
from smogcast.sources.storage import Location
from tests.support import append_input_tables, report, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def saved_models(spark, small_data):
    return Run(spark, small_data).saved_models()


def test_save_overwrites_model_per_horizon_and_preserves_predictions(
    spark, small_data, saved_models, workspace
):
    x = to_matrix(run_sql("serving_frame", small_data), FEATURES)
    model_dir = Location(spark, workspace)
    for version in (1, 2):
        models = [model for model in saved_models if model.version == version]
        model_store.save_models(models, model_dir)
        for model, loaded in zip(
            models, model_store.load_models(model_dir), strict=True
        ):
            assert (loaded.horizon, loaded.kind) == (model.horizon, model.kind)
            assert loaded.predict(x).tolist() == model.predict(x).tolist()


def test_forecast_requires_model_for_every_horizon(
    spark, data, saved_models, workspace
):
    append_input_tables(data, stored_features=[])
    model_store.save_models(saved_models[:1], Location(spark, workspace) / "models")
    with pytest.raises(ValueError, match=r"no model for horizons \[2, 3\]"):
        forecasting.forecast_3day(spark, data, workspace)


def test_rejects_model_with_mismatched_features(saved_models):
    record = saved_models[0].to_record() | {"features": FEATURES[::-1]}
    with pytest.raises(ValueError, match="other features"):
        Model.from_record(pa.scalar(record, pa.struct(MODEL_SCHEMA)))


def test_rejects_models_exceeding_node_limit(spark, small_data, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_LOADED_NODES", 100)
    with pytest.raises(ValueError, match="more than 100 nodes"):
        Run(spark, small_data).current_models()


def test_registry_retains_previous_versions(spark, small_data, workspace):
    for version in (4, 5):
        registered_df = training.best_model_registry(spark, small_data, workspace)
        assert collect_sorted_tuples(registered_df, "horizon", "new_version") == [
            (h, version) for h in (1, 2, 3)
        ]
    entries_df = (
        Run(spark, small_data, workspace).registry.entries().where("horizon = 2")
    )
    assert collect_sorted_tuples(entries_df, "model_version") == [
        (version,) for version in range(1, 6)
    ]
    latest_entry = entries_df.where("model_version = 5").first()
    (model,) = model_store.load_models(Location(spark, latest_entry.location))
    assert (model.model_id, model.version) == (latest_entry.model_id, 5)


def test_release_serves_best_registered_models(spark, small_data, workspace):
    release_pdf = forecasting.model_release(spark, small_data, workspace).toPandas()
    best_models_pdf = run_sql("best_model_registry", small_data).to_pandas()
    before_pdf = run_sql("forecast_3day", small_data).to_pandas()
    after_pdf = forecasting.forecast_3day(spark, small_data, workspace).toPandas()
    for forecast_pdf, prefix in [(before_pdf, "old"), (after_pdf, "new")]:
        joined_pdf = release_pdf.merge(forecast_pdf).merge(best_models_pdf)
        assert len(joined_pdf) == len(release_pdf) == len(forecast_pdf)
        assert joined_pdf[f"{prefix}_aqi"].equals(
            joined_pdf.predicted_aqi
        ) and joined_pdf.new_kind.equals(joined_pdf.kind)
    assert set(zip(release_pdf.old_version, release_pdf.new_version)) == {(3, 4)}
    assert (release_pdf.old_aqi != release_pdf.new_aqi).any()
    alert_changes = np.array(["none", "raised", "cleared", "kept"])
    assert (
        release_pdf.alert_change
        == alert_changes[2 * (release_pdf.old_aqi > 150) + (release_pdf.new_aqi > 150)]
    ).all()
