"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

FP-growth finds sets of URL tokens that frequently co-occur with the label "bad". Rules that meet the
support, confidence and lift thresholds and are not subsumed by a simpler rule are stored in an inverted
index keyed by their rarest token. A URL is only checked against the rules indexed under its tokens.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from smogcast.llm.pattern_growth import Path, find_rule_extensions
from smogcast.llm.tables import keep, scratch, with_fields, with_lookup
from smogcast.llm.urls import url_host, url_path, url_query
from smogcast.session import create_small_df

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = (
    "token string, antecedent array<string>, confidence double, support double"
)


class ListedRule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    The bad examples a rule matches must number at least `min_count` and make up at least a fraction
    `min_support` of all examples.
    """

    min_support: float = 0.001
    min_count: int = 8
    min_confidence: float = 0.9
    min_lift: float = 1.2


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercased words and numbers, each prefixed with its URL part."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+|\p{N}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return array_distinct(
        concat(*(tokenize_part(name, part) for name, part in parts.items()))
    )


def _count_aggregates() -> tuple[Column, Column]:
    return expr("count(*) as n"), expr("count_if(bad) as n_bad")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of the row's `tokens`."""
    postings = df.withColumn("token", explode("tokens")).join(rules, "token")
    return postings.where(size(array_except("antecedent", "tokens")) == 0)


def _pattern_bases(entries: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build the conditional pattern base of each token in `tokens`.

    Each row holds a set of more frequent co-occurring tokens (`commoner`) and its example counts.
    """
    rarest_first = sort_array(collect_list(struct("n", "token"))).token.alias("items")
    transactions = (
        entries.join(tokens, "token").groupBy("example", "bad").agg(rarest_first)
    )
    paths = transactions.groupBy("items").agg(*_count_aggregates())
    suffixes = paths.select("*", posexplode("items").alias("place", "token"))
    more_frequent = F.slice("items", col("place") + 2, size("items")).alias("commoner")
    return suffixes.groupBy("token", more_frequent).agg(
        *(F.sum(x).alias(x) for x in ("n", "n_bad"))
    )


def _mine_antecedents(
    pattern_bases: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Run FP-growth on the pattern bases and return each antecedent with its rarest token."""

    def mine_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        token = key[0].as_py()
        rows = (row for batch in batches for row in batch.to_pylist())
        paths = [
            Path(frozenset(row["commoner"]), row["n"], row["n_bad"]) for row in rows
        ]
        for extensions in batched(
            find_rule_extensions(paths, min_count, min_confidence), 10_000
        ):
            rules = [
                {"token": token, "antecedent": sorted([token, *items])}
                for items in extensions
            ]
            yield pa.RecordBatch.from_pylist(rules)

    # Mining is CPU-heavy per byte, so fix the partition count to keep parallelism on small inputs.
    n_partitions = int(
        pattern_bases.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    by_token = pattern_bases.repartition(n_partitions, "token").groupBy("token")
    return by_token.applyInArrow(mine_group, "token string, antecedent array<string>")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose antecedent is a strict superset of another rule's."""
    matched = _match_rules(rules.select(col("antecedent").alias("tokens")), rules)
    redundant = matched.where(size("antecedent") < size("tokens")).selectExpr(
        "tokens as antecedent"
    )
    return rules.join(redundant, "antecedent", "left_anti")


def mine_url_rules(
    examples: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from examples with a `url` and a boolean `bad` label.

    Each rule has its `antecedent` tokens, the `token` it is indexed under, its `confidence` and its
    `support`. Examples with nulls are dropped and duplicates count once. No rules are returned
    unless both good and bad examples exist.
    """
    spark = examples.sparkSession
    with scratch(spark) as save:
        deduped = examples.select("url", "bad").dropna().distinct()
        examples = save(deduped.withColumn("tokens", url_tokens(col("url"))))
        n_examples, n_bad = examples.agg(count("*"), count_if("bad")).first()
        min_count = math.ceil(max(config.min_count, config.min_support * n_examples, 1))
        if n_bad < min_count:
            return create_small_df(spark, [], _RULES_SCHEMA)

        min_confidence = max(
            config.min_confidence, config.min_lift * n_bad / n_examples
        )
        entries = examples.select(
            "bad", xxhash64("url").alias("example"), explode("tokens")
        )
        entries = entries.withColumnRenamed("col", "token")
        frequent = save(
            entries.groupBy("token")
            .agg(*_count_aggregates())
            .where(col("n_bad") >= min_count)
        )
        is_rule = col("n_bad") / col("n") >= min_confidence
        single_token_rules = frequent.where(is_rule).select(
            "token", array("token").alias("antecedent")
        )
        multi_token_rules = save(
            _mine_antecedents(
                _pattern_bases(entries, frequent.where(~is_rule)),
                min_count,
                min_confidence,
            )
        )

        matched = _match_rules(
            examples,
            save(
                single_token_rules.unionByName(
                    _prune_redundant_rules(multi_token_rules)
                )
            ),
        )
        rule_counts = matched.groupBy("token", "antecedent").agg(*_count_aggregates())
        rules = rule_counts.selectExpr(
            "token",
            "antecedent",
            "n_bad / n as confidence",
            f"n_bad / {n_examples} as support",
        )
        return keep(rules)


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return `pages` with the `host`, `path`, listed `rule`, `mined_rule` and `verdict` for `url`.

    The longest matching listed rule takes precedence, with ties broken by list order. Otherwise the
    URL is blocked if a mined rule matches; `mined_rule` and `confidence` describe the match with the
    highest confidence, with ties broken by its tokens. A URL that is null or has no `://` gets an
    empty host and path and is allowed. Rows are classified independently on their full URL. Existing
    columns with the same names are overwritten.
    """
    url = col("url").cast("string")
    urls = pages.select(url).distinct()
    urls = urls.select(
        xxhash64("url").alias("digest"), url_tokens(col("url")).alias("tokens")
    )
    sort_key = struct(-col("confidence"), array_join("antecedent", " ").alias("tokens"))
    matched = _match_rules(urls, mined_rules).groupBy("digest")
    best_matches = matched.agg(
        F.min(sort_key).tokens.alias("tokens"), F.max("confidence").alias("confidence")
    )

    def build_url_fields(match: Column) -> Column:
        parts = url_host(url).alias("host"), url_path(url).alias("path")
        return struct(
            *parts,
            match.tokens.alias("mined_rule"),
            match.confidence.alias("confidence"),
        )

    def build_verdict(rule: str | None, verdict: Column | str) -> Column:
        return struct(
            lit(rule).cast("string").alias("rule"), lit(verdict).alias("verdict")
        )

    listed_verdicts = [
        when(
            rule.fits(col("host"), col("path")),
            build_verdict(rule.host + rule.path, rule.verdict),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    mined_verdict = build_verdict(
        None, when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    enriched_pages = with_lookup(pages, xxhash64(url), best_matches, build_url_fields)
    return with_fields(enriched_pages, coalesce(*listed_verdicts, mined_verdict))
