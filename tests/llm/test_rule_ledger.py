from smogcast.llm import rule_ledger, statements
from smogcast.llm.queries import quality_verdicts
from smogcast.session import create_small_df
from tests.llm.support import documents, generate_text, run_sql


def test_base_metrics_match_reference_sql(spark, small_data):
    actual = sorted(row[:7] for row in quality_verdicts(spark, small_data).collect())
    assert actual == sorted(run_sql(statements.BASE_MEASUREMENTS, small_data))


def test_reports_expected_failed_rules_for_each_text(spark):
    clean_text = generate_text(1, 40)
    cases = {
        clean_text: [],
        generate_text(2, 150_000): [],
        None: ["too_few_words"],
        "": ["too_few_words"],
        clean_text.upper(): ["shouting"],
        clean_text.replace(" ", "## "): ["many_symbols"],
        clean_text.replace(" ", " 123 "): ["few_letter_words"],
        "again " * 30: ["repeated_windows", "echoed_words"],
        "\n".join(f"• {generate_text(n, 8)}" for n in range(6)): ["mostly_bullets"],
        "\n".join(f"{generate_text(n, 8)}…" for n in range(6)): ["cut_off_lines"],
    }
    rows = [(doc_id, text) for text in cases for doc_id in (None, 1, 1)]
    ledger_df = rule_ledger.with_ledger(
        documents(spark, rows, n_words="clash", computed="mine")
    )
    actual = rule_ledger.apply_policy(ledger_df).collect()
    assert [(x.failed_rules, x.kept, x.computed) for x in actual] == [
        (cases[text], not cases[text], "mine") for _, text in rows
    ]


def test_metrics_count_code_points_and_split_only_on_ascii_whitespace(spark):
    text = "😀\u00a0é <b>\n \n \nx\r\nx\nx\n" + "a b c d e f g h " * 2 + "z"
    row = rule_ledger.with_ledger(documents(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (22, 26, 2)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 16)


def test_ablations_and_yields_are_computed_from_failure_bitmask(spark):
    few_words_bit, shouting_bit, short_bit = (
        rule_ledger.RULE_BITS[name] for name in ("too_few_words", "shouting", "short")
    )
    rows = [
        (0, 100),
        (short_bit, 30),
        (few_words_bit | short_bit, 5),
        (few_words_bit | short_bit | shouting_bit, 7),
        (shouting_bit, 60),
    ]
    ledger_df = create_small_df(spark, rows, "failure_bits bigint, n_words bigint")
    ablations = {
        row.rule: row[1:] for row in rule_ledger.ablations(ledger_df).collect()
    }
    assert ablations["too_few_words"] == (True, 2, 1, 5)
    assert ablations["shouting"] == (True, 2, 1, 60)
    assert ablations["short"] == (False, 3, 1, 30)
    yields = sorted(rule_ledger.policy_yields(ledger_df).collect())
    assert yields == [(1, 5, 3, 190), (2, 5, 2, 130), (3, 5, 1, 100)]


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = rule_ledger.with_ledger(documents(spark, []))
    assert ledger_df.isEmpty() and rule_ledger.ablations(ledger_df).isEmpty()
