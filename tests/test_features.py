from smogcast.operators import features
from smogcast.plans.frames import chronological_split, training_frame_refresh
from smogcast.schema import FEATURES, TARGETS
from tests.support import (
    at,
    make_input_df,
    append_input_tables,
    make_linear_series,
    collect_sorted_tuples,
)


def test_training_frame_drops_warmup_and_unlabelled_rows(spark):
    df = make_input_df(
        spark,
        "stored_features",
        make_linear_series("a", 200) + make_linear_series("too short", 143),
    )
    training_rows = features.training_frame(df).orderBy("ts").collect()
    assert [row.aqi for row in training_rows] == list(range(71, 128))
    derived_values = [training_rows[0][name] for name in FEATURES[15:] + TARGETS]
    assert derived_values == [
        70,
        68,
        47,
        68.5,
        59.5,
        47.5,
        35.5,
        1,
        1011.75,
        6,
        95,
        119,
        143,
    ]


def test_lags_windows_and_horizons_are_configurable(spark):
    df = make_input_df(spark, "stored_features", make_linear_series("a", 130))
    features_df = features.featurize(
        df, lags=[2], windows=[3, 5], pressure_lag=4, horizons=[5]
    )
    columns = (
        "aqi_lag_2h aqi_roll_mean_3h aqi_roll_mean_5h pressure_change_4h target_day5"
    )
    assert collect_sorted_tuples(features_df.where("aqi = 4"), *columns.split()) == [
        (2, 3, 2, 1, 124)
    ]


def test_chronological_split_writes_train_and_test_sets(spark, data, workspace):
    append_input_tables(
        data,
        stored_features=make_linear_series("a", 200)
        + make_linear_series("one row", 144),
    )
    split_df = chronological_split(spark, data, workspace)
    assert collect_sorted_tuples(split_df, "station_id", "row_no", "split_name") == [
        *[("a", i, "train" if i < 45 else "test") for i in range(57)],
        ("one row", 0, "test"),
    ]
    train_df = spark.read.parquet(f"{workspace}/training_sets/split_name=train")
    assert (train_df.columns[3:], train_df.count()) == (FEATURES + TARGETS, 45)
