from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smogcast.llm import factorisation_machine as machine
from smogcast.llm.queries import quality_scores, toxicity_scores
from smogcast.llm.samples import training_sample
from smogcast.llm.tables import scratch
from smogcast.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from smogcast.session import create_small_df
from tests.llm.support import collect_by_id, documents, generate_text, run_sql

EDGE_CASE_ROWS = [(None, None), (1, ""), (1, ""), (2, generate_text(0, 100_000))]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def find_segments_recursively(scores, start, end):
    """Find the shortest maximum-scoring segment, then recurse to its left and right."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    best_score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    side_segments = find_segments_recursively(
        scores, start, a
    ), find_segments_recursively(scores, b, end)
    return [*side_segments[0], (a, b - 1, best_score), *side_segments[1]]


@settings(deadline=None)
@given(st.lists(st.sampled_from([-2, -2, 1, 3, 5]), max_size=25))
def test_finds_all_maximal_segments(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(positions, [scores[i] for i in positions], -2)
    expected = find_segments_recursively(scores, 0, len(scores))
    assert [(x.first, x.last, x.high - x.low) for x in actual] == expected


@pytest.mark.parametrize(
    ("query", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy_and_per_class_recall(spark, data_root, query, label):
    predictions = collect_by_id(query(spark, f"{data_root}/sf0.01"))
    ground_truth = run_sql(f"select doc_id, {label} from labels", f"{data_root}/sf0.01")
    outcomes = [
        (value, predictions[n].predicted)
        for n, value in ground_truth
        if predictions[n].held_out
    ]
    assert np.mean([value == predicted for value, predicted in outcomes]) > 0.9
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == class_label
                    for value, predicted in outcomes
                    if value == class_label
                ]
            )
            > 0.6
        )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_locates_toxic_passages_with_unseen_word_forms(spark):
    # The "toxic" words are synthetic and exist only for this test.
    rows = [
        (n, generate_text(n, 60) + (f" grumbl{n}x" if n < 30 else ""))
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n < 30)) for n in range(200)]),
    )
    text = f"😀 Grumbler, grumbling! {generate_text(1, 20_000)} grumbles and grumbled {generate_text(2, 10)}"
    *edge_case_rows, toxic_row = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, (3, text)], score="clash"), model
    ).collect()
    passages = [text[passage.start : passage.end] for passage in toxic_row.passages]
    assert passages == ["Grumbler, grumbling", "grumbles and grumbled"]
    assert toxic_row.score > 0.9 and all(
        row.score < 0.05 and not row.passages for row in edge_case_rows
    )


def test_fm_logits_match_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 6))
    labels = np.array([1, 0])
    rows = machine.SparseRows(
        np.array([0, 4, 5]), np.array([0, 2, 3, 5, 2]), rng.normal(size=5)
    )
    terms = (parameters[:, rows.features] * rows.values).T
    pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms[:4], 2))
    expected = [terms[:4, 0].sum() + pairwise_sum, terms[4, 0]]
    np.testing.assert_allclose(machine.logits(parameters, rows)[0], expected)

    def log_loss(weights):
        logits = machine.logits(weights, rows)[0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    step = rng.normal(size=parameters.shape) * 1e-6
    directional_derivative = (machine.gradient(parameters, rows, labels) * step).sum()
    assert (
        log_loss(parameters + step) - log_loss(parameters - step)
    ) / 2 == pytest.approx(directional_derivative, rel=1e-4)


def test_fm_learns_nonlinear_feature_interaction(spark):
    # Positive examples are uppercase with medium "sign", or lowercase with a null medium.
    # A linear model cannot learn this XNOR relationship.
    feature_values = [(n, n % 2, n // 2 % 2) for n in range(800)]
    rows = [
        (
            n,
            generate_text(n, 30).upper() if a else generate_text(n, 30),
            "sign" if b else None,
        )
        for n, a, b in feature_values
    ]
    edge_case_rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string, medium string")
    labels_df = make_labels_df(
        spark, [(n, int(a == b)) for n, a, b in feature_values[:600]]
    )
    model = machine.fit_quality(
        docs_df, labels_df, ["medium"], machine.FMTrainingConfig(shards=2)
    )
    scoring_df = docs_df.union(
        create_small_df(spark, edge_case_rows, docs_df.schema.toDDL())
    ).selectExpr("*", "'x' as score")
    scores = [row.score for row in machine.score_quality(scoring_df, model).collect()]
    assert [score > 0.5 for score in scores[600:800]] == [
        a == b for _, a, b in feature_values[600:]
    ]
    assert scores[800] == scores[801] == scores[802] and 0 <= scores[803] <= 1


def test_scores_are_constant_without_valid_labels(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, EDGE_CASE_ROWS[:2])
    invalid_labels_df = make_labels_df(spark, [(None, 1), (1, None), (2, 7)])
    toxicity_model = fit_toxicity(docs_df, invalid_labels_df)
    quality_model = machine.fit_quality(empty_df, invalid_labels_df)
    assert [
        row.score < 0.01 for row in score_toxicity(docs_df, toxicity_model).collect()
    ] == [True] * 2
    assert [
        row.score for row in machine.score_quality(docs_df, quality_model).collect()
    ] == [0.5] * 2
    assert score_toxicity(empty_df, toxicity_model).isEmpty()
    assert machine.score_quality(empty_df, quality_model).isEmpty()


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(n, generate_text(n if n % 2 else -1000, 30)) for n in range(400)]
    labels_df = make_labels_df(spark, [(n, 0) for n in range(400)])
    with scratch(spark) as save:
        texts = [
            x.text
            for x in training_sample(
                documents(spark, rows * 2), labels_df, 60, save
            ).collect()
        ]
    assert 15 < len(texts) == len(set(texts)) < 45
