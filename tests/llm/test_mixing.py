import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from smogcast.llm import mixing, statements
from smogcast.llm.queries import MIXTURE_CONFIG, source_mixture
from smogcast.session import create_small_df
from tests.llm.support import run_sql

DDL = "doc_id bigint, text string, source string, cell string, copies string"


def compute_capped_targets(sizes):
    """Compute the production targets, redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        scale = (budget - sum(capped.values())) / sum(
            weights[x] for x in sizes if x not in capped
        )
        newly_capped = {
            x: 2 * sizes[x]
            for x in sizes
            if x not in capped and scale * weights[x] > 2 * sizes[x]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    targets = compute_capped_targets(
        {
            x: sum(row.size for row in source_rows)
            for x, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        assert source_rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - targets[source]) <= max(
            row.size for row in source_rows
        )
        sampling_rate = targets[source] / max(source_rows[0].source_size, 1)
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 2
            for row in source_rows
        )


def test_sample_corpus_meets_targets_without_python_udfs(spark, small_data):
    mixture_df = source_mixture(spark, small_data)
    rows = mixture_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        run_sql(statements.SOURCE_SIZES, small_data)
    )
    assert_meets_targets(rows)
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()


def test_mixture_of_edge_case_rows_is_independent_of_input_order(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "\uffff", None]
    rows = [
        (n, "w " * rng.choice([1, 5, 5, 80]), rng.choice(sources)) for n in range(600)
    ]
    rows += [
        (None, None, "empty"),
        (1, "", "empty"),
        (2, "w\x0b" * 50_000, "hot"),
        *[rows[0]] * 40,
    ]

    def build_mixture(rows):
        docs_df = create_small_df(spark, [(*row, "mine", "clash") for row in rows], DDL)
        return mixing.plan_mixture(docs_df, **MIXTURE_CONFIG)

    mixture_df = build_mixture(rows)
    actual = mixture_df.collect()
    assert len(actual) == len(rows) and {row.cell for row in actual} == {"mine"}
    assert_meets_targets(actual)
    assert sorted(actual, key=str) == sorted(
        build_mixture(rows[::-1]).collect(), key=str
    )
    assert mixing.explode_copies(mixture_df).count() == sum(
        row.copies for row in actual
    )


def test_documents_are_shuffled_once(spark, small_data):
    mixture_df = mixing.plan_mixture(
        spark.read.parquet(f"{small_data}/documents.parquet"), **MIXTURE_CONFIG
    )
    physical_plan = mixture_df._jdf.queryExecution().executedPlan().toString()
    after_join, join, _ = physical_plan.partition("SortMergeJoin")
    assert join and "Window" in after_join and "Exchange" not in after_join


def test_named_weights_exclude_unlisted_sources(spark):
    sizes_df = create_small_df(
        spark, [("a", 10), (None, 100), ("c", 50)], "source string, source_size long"
    )
    targets_df = mixing.with_source_targets(
        sizes_df, mixing.named_weights({"a": 1, None: 1}), 0.5, 3
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "a": 30,
        None: 50,
        "c": 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mixture(
        create_small_df(spark, [], DDL), size=lit(1), **MIXTURE_CONFIG
    ).isEmpty()
