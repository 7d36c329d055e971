"""Rule-based quality filtering backed by a ledger of per-document metrics and failure bitmasks.

Texts are scanned once. Every rule has its own bit in `failure_bits`, whether or not a policy uses
it. A policy is a versioned mask over those bits, so switching policies, comparing them or running
rule ablations needs only bitwise operations on the ledger, without rescanning the texts.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from smogcast.llm.kernels import map_rows
from smogcast.llm.tables import with_fields
from smogcast.llm.text_statistics import MEASUREMENTS, measure_texts
from smogcast.llm.tokens import Texts

# Maps each rule name to its SQL failure condition. Order determines bit position, so always append
# new rules at the end to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "echoed_words": "100 * n_echo_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_line_text": "100 * dup_line_chars > 40 * word_chars",
    "mostly_bullets": "n_lines >= 5 and 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 5 and 100 * n_ellipsis_lines > 30 * n_lines",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "short": "n_words < 50",
    "very_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
LEDGER_COLUMNS = ["doc_id", *MEASUREMENTS, "failure_bits"]


class Policy(NamedTuple):
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return `failure_bits` masked to the rules in this policy."""
        return col("failure_bits").bitwiseAND(
            sum({RULE_BITS[name] for name in self.rules})
        )

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_letter_words",
        "shouting",
        "echoed_words",
        "odd_word_length",
        "repeated_line_text",
        "mostly_bullets",
        "cut_off_lines",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, "repeated_lines", "many_digits", "short", "very_long")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def with_ledger(docs: DataFrame) -> DataFrame:
    """Add metrics and `failure_bits` computed over each document's full `text`, without a shuffle.

    Null text is treated as empty: all metrics are 0 and it fails `too_few_words`. Results depend only
    on the text, so duplicate rows get identical values. Output columns overwrite existing columns of
    the same name.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    text = col("text").cast("string")
    metrics = map_rows(
        lambda chunk: measure_texts(Texts.of(chunk["text"])).counts, schema, text=text
    )
    bits = [
        expr(f"if({condition}, {RULE_BITS[name]}L, 0L)")
        for name, condition in RULES.items()
    ]
    return with_fields(docs, metrics).withColumn(
        "failure_bits", reduce(Column.bitwiseOR, bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Evaluate `policy` on the ledger, adding `policy_version`, `kept` and `failed_rules` columns."""
    failed_rules = [
        when(policy.failures().bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate document and word counts by `failure_bits`, which is all the reports need."""
    totals = expr("count(*) as docs"), F.sum("n_words").alias("words")
    return ledger.groupBy("failure_bits").agg(*totals)


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report how many documents fail each rule and the impact of toggling that rule.

    For a rule that is `in_policy`, `docs_changed` and `words_changed` count what removing it would
    recover. Otherwise they count what adding it would filter out. An empty ledger returns no rows.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(bit).cast("bigint").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not("bit")) == 0
    )
    exploded = _count_failure_patterns(ledger).select("*", inline(array(*rules)))
    return exploded.groupBy(
        "rule", col("rule").isin(*policy.rules).alias("in_policy")
    ).agg(
        _sum_if("docs", fails_rule).alias("docs_failed"),
        _sum_if("docs", is_only_failure).alias("docs_changed"),
        _sum_if("words", is_only_failure).alias("words_changed"),
    )


def policy_yields(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count the documents and words kept by each policy version. An empty ledger returns no rows."""
    policy_results = [
        struct(
            lit(policy.version).alias("policy_version"), policy.keeps().alias("kept")
        )
        for policy in policies
    ]
    exploded = _count_failure_patterns(ledger).select(
        "*", inline(array(*policy_results))
    )
    return exploded.groupBy("policy_version").agg(
        F.sum("docs").alias("docs_total"),
        _sum_if("docs", col("kept")).alias("docs_kept"),
        _sum_if("words", col("kept")).alias("words_kept"),
    )
