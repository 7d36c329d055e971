"""Test URL rule mining and classification. All URLs are synthetic."""

import random
from itertools import combinations

from smogcast.llm import statements
from smogcast.llm.queries import LISTED_URL_RULES, url_verdicts
from smogcast.llm.url_rules import classify_urls, mine_url_rules
from smogcast.session import create_small_df
from tests.llm.support import run_sql, words


def make_examples_df(spark, rows):
    return create_small_df(spark, rows, "url string, bad boolean")


def test_mines_multi_token_rule_and_listed_rules_take_precedence(spark):
    rows = [
        (f"http://{host}.test/{topic}/{n}", (host, topic) == ("free", "money"))
        for host in ("free", "bank")
        for topic in ("money", "books")
        for n in range(12)
    ]
    # Sixty tokens that always co-occur would produce 2**60 frequent itemsets.
    rows += [
        (f"http://bank.test/{'/'.join(words(0, 60))}/{n}", n % 2 == 0)
        for n in range(20)
    ]
    rules_df = mine_url_rules(
        make_examples_df(spark, [*rows, *rows[:5], (None, True), ("http://a/", None)])
    )
    assert [(x.antecedent, x.confidence) for x in rules_df.collect()] == [
        (["host:free", "path:money"], 1)
    ]

    long_path = "/x" * 50_000
    cases = {
        f"http://FREE.shop{long_path}/Money?q": (
            "free.shop",
            f"{long_path}/Money",
            None,
            "block",
        ),
        "http://free.shop/books#money": ("free.shop", "/books", None, "allow"),
        "https://free.example.net/en/money": (
            "free.example.net",
            "/en/money",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://net/": ("net", "/", "net/", "block"),
        "https://a.net?u=http://b.org/fr/": ("a.net", "", None, "allow"),
        "x://É.planet/\n": ("É.planet", "/\n", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    ddl = "url string, host string, tokens string"
    pages_df = create_small_df(
        spark, [(url, "clash", "mine") for url in cases] * 2, ddl
    )
    actual = classify_urls(pages_df, LISTED_URL_RULES, rules_df).collect()
    assert len(actual) == 2 * len(cases) and {row.tokens for row in actual} == {"mine"}
    assert {x.url: (x.host, x.path, x.rule, x.verdict) for x in actual} == cases


def test_mines_rules_from_individually_weak_tokens(spark):
    rows = [
        (
            f"http://{host}.test{path_prefix}/{topic}/{n}",
            (host, topic) == ("free", "money"),
        )
        for host, path_prefix in (("free", "/a/b/c/d/e/f/g/h/i"), ("bank", ""))
        for topic in ("money", "books")
        for n in range(12)
    ]
    actual = sorted(
        x[1:] for x in mine_url_rules(make_examples_df(spark, rows)).collect()
    )
    cooccurring_tokens = ["host:free", *(f"path:{letter}" for letter in "abcdefghi")]
    assert actual == [([token, "path:money"], 1, 0.25) for token in cooccurring_tokens]


def test_mines_rule_with_forty_token_antecedent(spark):
    tokens = sorted(set(words(1, 60)))[:40]
    rows = [(f"http://a.test/{'/'.join(tokens)}/{n}", True) for n in range(8)]
    rows += [
        (f"http://a.test/{'/'.join(subset)}", False)
        for subset in combinations(tokens, 39)
    ]
    rules_df = mine_url_rules(make_examples_df(spark, rows))
    assert [x.antecedent for x in rules_df.collect()] == [
        [f"path:{token}" for token in tokens]
    ]


def test_mined_rules_match_brute_force(spark):
    rng, letters = random.Random(0), "abcdefghijklm"
    paths = [{x for x in letters if rng.random() < 0.75} for _ in range(200)]
    rows = [
        (path, rng.random() < (0.85 if path >= set("abc") else 0.2)) for path in paths
    ]
    expected = {}
    for itemset in (
        frozenset(x) for size in range(1, 14) for x in combinations(letters, size)
    ):
        labels = [is_bad for path, is_bad in rows if itemset <= path]
        if (
            sum(labels) >= 8
            and sum(labels) / len(labels) >= 0.9
            and not any(x < itemset for x in expected)
        ):
            expected[itemset] = sum(labels) / len(labels), sum(labels) / len(rows)

    urls = [
        (f"http://x/{'/'.join(sorted(path))}/{n}", is_bad)
        for n, (path, is_bad) in enumerate(rows)
    ]
    actual = sorted(
        x[1:] for x in mine_url_rules(make_examples_df(spark, urls)).collect()
    )
    assert len(actual) > 10
    assert actual == sorted(
        ([f"path:{x}" for x in sorted(itemset)], *metrics)
        for itemset, metrics in expected.items()
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    rules_df = mine_url_rules(make_examples_df(spark, []))
    assert (
        rules_df.isEmpty()
        and classify_urls(make_examples_df(spark, []), [], rules_df).isEmpty()
    )


def test_listed_rules_match_reference_sql(spark, small_data):
    actual = sorted(row[:4] for row in url_verdicts(spark, small_data).collect())
    assert actual == sorted(run_sql(statements.LISTED_RULE_MATCHES, small_data))
