"""Applying models to feature rows and measuring their errors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from smogcast.models.model import RIDGE, Model, gather, to_matrix
from smogcast.schema import FEATURES, HORIZONS, KEY, TARGETS, target_name
from smogcast.session import create_small_df

PERFECT_RMSE = 1e-9


def linear_prediction(model: Model) -> Column:
    """A ridge model as a column expression."""
    terms = [
        f"{weight!r}d * {name}"
        for weight, name in zip(model.weights.tolist(), FEATURES)
    ]
    return expr(" + ".join([f"{float(model.intercept)!r}d", *terms]))


def _with_tree_predictions(
    rows: DataFrame, models: dict[str, Model], keep: list[str]
) -> DataFrame:
    """The `keep` columns and a column per tree model. Large ensembles are beyond generated code."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch, FEATURES)
            scores = [pa.array(model.predict(x)) for model in models.values()]
            yield pa.record_batch(
                [*batch.select(keep).columns, *scores], [*keep, *models]
            )

    scores = [StructField(name, DoubleType()) for name in models]
    schema = StructType([rows.schema[name] for name in keep] + scores)
    return rows.select(*dict.fromkeys(keep + FEATURES)).mapInArrow(score, schema)


def predict(
    rows: DataFrame, models: Sequence[Model], keep: Sequence[str] = KEY
) -> DataFrame:
    """Score all `models` in one pass over `rows`.

    Gives a row per input row and model: the `keep` columns, `model_id`, `horizon`, `kind`, the
    unrounded `prediction`, and as `actual` the horizon's target if `rows` has it.
    """
    targets = [name for name in TARGETS if name in rows.columns]
    named = {f"prediction_{number}": model for number, model in enumerate(models)}
    linear = {
        name: linear_prediction(m) for name, m in named.items() if m.kind == RIDGE
    }
    ensembles = {name: model for name, model in named.items() if name not in linear}
    scored = rows.withColumns(linear)
    if ensembles:
        scored = _with_tree_predictions(scored, ensembles, [*keep, *targets, *linear])

    def result(name: str, model: Model) -> Column:
        target = target_name(model.horizon)
        actual = col(target) if target in targets else lit(None).cast("double")
        model_id = lit(model.model_id).cast("bigint")
        values = [model_id, lit(model.horizon), lit(model.kind), col(name), actual]
        return struct(values).cast(layout)

    layout = "struct<model_id bigint, horizon int, kind string, prediction double, actual double>"
    results = array([result(name, model) for name, model in named.items()])
    return scored.select(*keep, inline(results.cast(f"array<{layout}>")))


def score_joined_weights(rows: DataFrame) -> DataFrame:
    """Add `prediction` and `actual` to rows that carry a `horizon`, `intercept` and `weights`."""
    terms = [f"weights[{index}] * {name}" for index, name in enumerate(FEATURES)]
    targets = [when(col("horizon") == h, col(target_name(h))) for h in HORIZONS]
    prediction = expr(" + ".join(["intercept", *terms]))
    return rows.withColumns({"prediction": prediction, "actual": coalesce(*targets)})


def prediction_error() -> Column:
    """The signed error of a scored row."""
    return col("prediction") - col("actual")


def root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))


def compute_metrics(scored: DataFrame, *by: str) -> DataFrame:
    """`n_test`, `rmse`, `mae` and `r2` of scored rows per group.

    `r2` compares with always predicting the group's own mean and may be negative. Where all
    targets are equal it is 1 for a perfect fit and 0 otherwise.
    """
    rmse = root_mean_square(prediction_error())
    r2 = when(
        F.min("actual") == F.max("actual"), (rmse < PERFECT_RMSE).cast("double")
    ).otherwise(
        1 - try_divide(avg(prediction_error() * prediction_error()), var_pop("actual"))
    )
    return scored.groupBy(*by).agg(
        count("*").alias("n_test"),
        rmse.alias("rmse"),
        avg(F.abs(prediction_error())).alias("mae"),
        r2.alias("r2"),
    )


def error_by_round(split: DataFrame, boosted: Sequence[Model]) -> DataFrame:
    """The train and test RMSE of boosted models after each of their trees; null without rows.

    Tasks emit sums per round, so the staged predictions themselves are never shuffled.
    """
    ddl = (
        "model_id bigint, horizon int, n_train double, n_test double, "
        "train array<double>, test array<double>"
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def squared_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch, FEATURES)
            is_train = np.asarray(batch.column("is_train"))
            membership = np.stack([is_train, ~is_train], dtype=float)
            for model in boosted:
                errors = model.intercept - np.asarray(
                    batch.column(target_name(model.horizon))
                )
                sums = np.empty((2, len(model.trees)))
                for tree_no, leaf in enumerate(model.trees.leaves(x)):
                    errors += gather(model.trees.value, leaf)
                    sums[:, tree_no] = membership @ errors**2
                values = [model.model_id, model.horizon, *membership.sum(axis=1), *sums]
                yield pa.record_batch([[value] for value in values], schema)

    rows = split.select(
        *FEATURES, *TARGETS, (col("split_name") == "train").alias("is_train")
    )
    zeros = [
        (m.model_id, m.horizon, 0, 0, *np.zeros((2, len(m.trees)))) for m in boosted
    ]
    sums = rows.mapInArrow(squared_errors, ddl).union(
        create_small_df(split.sparkSession, zeros, ddl)
    )
    rounds = sums.select(
        "*", posexplode(arrays_zip("train", "test")).alias("tree_no", "sums")
    )
    return rounds.groupBy(
        "model_id", (col("tree_no") + 1).alias("n_trees"), "horizon"
    ).agg(
        sqrt(try_divide(F.sum("sums.train"), F.sum("n_train"))).alias("train_rmse"),
        sqrt(try_divide(F.sum("sums.test"), F.sum("n_test"))).alias("test_rmse"),
    )
