from smogcast.llm.decontamination import flag_contamination
from smogcast.llm.queries import benchmark_leaks
from smogcast.session import create_small_df
from tests.llm.support import documents, generate_text, run_sql

# Synthetic benchmark question template.
QUESTION = (
    "{0} walks {2} {4} to the shop and meets {1} at the door. If {1} walked {3} {4} to get there,"
    " how much further did {0} have to go?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", 5, 3, "miles")


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def test_flags_reparameterised_questions_only_if_substitutions_are_consistent(spark):
    cases = {
        f"{generate_text(1, 50_000)} {ORIGINAL} {generate_text(2, 30)}": (1, False),
        ORIGINAL.upper().replace(" ", "\n"): (1, False),
        QUESTION.format("Zoë", "Ravi", "1,200.5", "eleven", "metres"): (1, True),
        QUESTION.format("Ann", "Ann", 9, 8, "km"): (None, False),
        QUESTION.format("Ann", "Joe", 9, 8, "km").replace("If Joe", "If Kim"): (
            None,
            False,
        ),
        "So: name the largest known planet!": (2, False),
        "yes " + generate_text(3, 100): (None, False),
        "": (None, False),
        None: (None, False),
    }
    benchmark_items = [
        (7, ORIGINAL),
        (1, ORIGINAL),
        (2, "Name the largest known planet."),
        (3, "yes"),
        (4, None),
    ]
    rows = [(doc_id, text) for text in cases for doc_id in (None, 5, 5)]
    docs_df = documents(spark, rows, item_id="clash", digest="mine", found="mine")
    actual = flag_contamination(
        docs_df, make_benchmark_df(spark, benchmark_items)
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.item_id, row.reparameterised) == cases[row.text], row.text[:200]
        assert (row.contaminated, row.digest, row.found) == (
            row.item_id is not None,
            "mine",
            "mine",
        )


def test_handles_empty_documents_or_benchmark(spark):
    assert flag_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, ORIGINAL)])
    ).isEmpty()
    (row,) = flag_contamination(
        documents(spark, [(1, ORIGINAL)]), make_benchmark_df(spark, [])
    ).collect()
    assert not row.contaminated


def test_sample_corpus_matches_substring_search(spark, small_data):
    benchmark_items = [
        text.lower() for (text,) in run_sql("select text from benchmark", small_data)
    ]
    doc_rows = run_sql("select doc_id, text from documents", small_data)
    expected = {
        doc_id: any(item in text.lower() for item in benchmark_items)
        for doc_id, text in doc_rows
    }
    assert {
        x.doc_id: x.contaminated for x in benchmark_leaks(spark, small_data).collect()
    } == expected
    assert any(expected.values())
