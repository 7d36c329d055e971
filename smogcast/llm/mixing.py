"""Mixing sources to target weights by systematic sampling, with DataFrame functions only.

Each document of a source is expected `target / source size` times. These expectations are added up
along the source from one random offset, and a document is emitted once for every integer that the
sum crosses at it. Documents are lined up by size, so a source misses its target by no more than its
largest document, and each document's copies are its expectation rounded down or up.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smogcast.llm.tables import keep, scratch, unique_column_name, with_fields
from smogcast.llm.tokens import WORD_PATTERN

# Expectations are whole multiples of 1 / _UNIT, so their sums don't depend on the order of adding.
_UNIT = 2**24
# The documents of one source and size are spread over so many cells, each summed by one task.
_SLICES = 1024
# A cell as it is read from a table. With any other nullability the join would cast its key, and the
# window after it would shuffle the documents again.
_CELL = "struct<origin: struct<source: string>, size: bigint, slice: bigint>"

# Makes the weight column of a table that has one row for each `source`.
Weights = Callable[[], Column]


def word_count(text: str = "text") -> Column:
    """The number of words in a text column; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weights by name of source, where None names the null source."""
    return lambda: coalesce(
        *(
            when(col("source").eqNullSafe(name), float(x))
            for name, x in weights.items()
        ),
        lit(default),
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Weights that are dealt out in turn to the sources in code point order, null last."""

    def weight() -> Column:
        place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return lit([float(x) for x in cycle])[place % len(cycle)]

    return weight


def with_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_copies: float
) -> DataFrame:
    """Add each source's `weight` and `target` to a table of `source` and `source_size`.

    The sources divide `share` times their total size by weight. None gets more than `max_copies`
    times its size, and the excess is divided again until none is above.
    """
    weighted = sizes.withColumns(
        {"weight": weights(), "cap": col("source_size") * max_copies}
    )
    # Sources fill up in this order. If those before one are full, the rest share what is left; the
    # true amount per unit of weight is the greatest that any such assumption gives.
    filling = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    before = filling.rowsBetween(start, -1)
    everything = filling.rowsBetween(start, end)

    def rest(total: Column, name: str) -> Column:
        return total - coalesce(F.sum(name).over(before), lit(0))

    unshared = rest(share * F.sum("source_size").over(everything), "cap")
    level = try_divide(unshared, rest(F.sum("weight").over(everything), "weight"))
    levels = weighted.withColumn("level", when(col("weight") > 0, level))
    wanted = coalesce(col("weight") * F.max("level").over(everything), lit(0.0))
    return levels.withColumn("target", least("cap", wanted)).drop("cap", "level")


def _cell_offsets(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each cell, where the running sum of its source stands before the cell's first document.

    The sum has two levels here, so that no window holds more than the distinct sizes of a source or
    the slices of a size.
    """

    def sum_before(value: Column, group: list[str], order: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*group).orderBy(order)) - value

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    plans = targets.select(
        struct("source").alias("origin"),
        "source_size",
        "target",
        F.round(rate * _UNIT).cast("bigint").alias("expected"),
        pmod(xxhash64(lit(seed), "source"), lit(_UNIT)).alias("offset"),
    )
    sizes = (
        cells.groupBy("origin", "size").agg(F.sum("n").alias("n")).join(plans, "origin")
    )
    mass = col("n") * col("expected")
    sizes = sizes.withColumn(
        "offset", col("offset") + sum_before(mass, ["origin"], "size")
    )
    start = col("offset") + sum_before(mass, ["origin", "size"], "slice")
    return cells.join(sizes.drop("n"), ["origin", "size"]).select(
        struct("origin", "size", "slice").alias("cell"),
        struct("source_size", "target", "expected", start.alias("start")).alias("plan"),
    )


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """`docs` with `size`, `source_size`, its source's `target` and the number of its `copies`.

    `size` is by default the number of words in `text`; null counts as 0. A null `source` is a source
    like any other, and one without words or weight gets no copies. Every row is a document of its
    own, whether its `doc_id` is null or repeated. The same rows and seed give the same result
    however they are partitioned. The added columns replace any of the same name.
    """
    size = word_count() if size is None else coalesce(size.cast("bigint"), lit(0))
    draw = xxhash64(lit(seed), "doc_id")
    cell = unique_column_name(docs, "cell")
    plan = unique_column_name(docs, "plan")
    located = docs.withColumn(
        cell,
        struct(
            struct(col("source").cast("string").alias("source")).alias("origin"),
            size.alias("size"),
            pmod(draw, lit(_SLICES)).alias("slice"),
        ).cast(_CELL),
    )
    with scratch(docs.sparkSession) as save:
        counted = located.select(f"{cell}.*").groupBy("origin", "size", "slice")
        cells = save(counted.agg(expr("count(*) as n")))
        sizes = cells.groupBy("origin.source").agg(expr("sum(size * n) as source_size"))
        starts = keep(
            _cell_offsets(
                cells, with_source_targets(sizes, weights, share, max_copies), seed
            )
        )

    ties = [xxhash64("text")] if "text" in docs.columns else []
    along = (
        Window.partitionBy(cell)
        .orderBy(draw, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = col(plan)["expected"]
    # Only the fraction that the sum has reached before a document matters for what it crosses.
    reached = (col(plan)["start"] + F.sum(expected).over(along) - expected) % _UNIT
    outcome = struct(
        col(cell)["size"].alias("size"),
        col(plan)["source_size"].alias("source_size"),
        col(plan)["target"].alias("target"),
        floor((reached + expected) / _UNIT).cast("int").alias("copies"),
    )
    # The cells grow with the corpus, and the window can use the partitioning of a shuffled join.
    placed = located.join(starts.toDF(cell, plan).hint("merge"), cell, "left")
    return with_fields(placed, outcome).drop(cell, plan)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Each row of a planned mixture as often as it has `copies`, numbered from 0 by `copy_no`."""
    numbers = sequence(lit(0), col("copies") - 1)
    return planned.where("copies > 0").withColumn("copy_no", explode(numbers))
