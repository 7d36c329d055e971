import hashlib
from itertools import groupby

import pytest

from smogcast.llm.queries import repeated_substrings
from smogcast.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from tests.llm.support import collect_by_id, documents, generate_text, run_sql


def brute_force_dedup(rows, min_bytes):
    """Return the remaining bytes and the number of removed spans for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        )
    return results


def test_sample_corpus_matches_brute_force(spark, small_data):
    expected = brute_force_dedup(
        run_sql("select doc_id, text from documents", small_data), 100
    )
    actual = collect_by_id(repeated_substrings(spark, small_data))
    assert {
        doc_id: (x.kept_sha256, x.n_bytes - x.n_removed, x.n_spans)
        for doc_id, x in actual.items()
    } == {
        doc_id: (hashlib.sha256(kept_bytes).hexdigest(), len(kept_bytes), n_spans)
        for doc_id, (kept_bytes, n_spans) in expected.items()
    }
    assert any(row.n_removed for row in actual.values())


def test_splitting_skewed_groups_preserves_results(spark):
    shared_text = generate_text(0, 12)
    texts = [
        f"{generate_text(n, 4)} {shared_text} {generate_text(-n, 4)}"
        for n in range(1, 120)
    ] + [shared_text] * 120
    texts += ["a" * 21, "b" * 20, "xy" * 3000, generate_text(500, 4000) + shared_text]
    rows = list(enumerate(texts))
    config = SubstringDedupConfig(min_bytes=20, group_bytes=4000, shard_bytes=2000)
    actual = collect_by_id(remove_repeats(documents(spark, rows), config))
    assert {
        doc_id: (x.kept_bytes, len(x.removed)) for doc_id, x in actual.items()
    } == brute_force_dedup(rows, 20)


def test_handles_edge_case_rows(spark):
    first_text = generate_text(1, 40)
    second_text = generate_text(2, 40)
    long_text = generate_text(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, first_text),
        (3, first_text),
        (None, first_text),
        (4, second_text),
        (4, "other"),
    ]
    rows += [
        (5, long_text + second_text),
        (6, "é" + "ñ" + "#" * 98),
        (-1, "ĩ" + "ñ" + "#" * 98),
    ]
    docs_df = documents(
        spark, rows, removed="clash", found="mine", content="mine", block="mine"
    )
    actual = {(x.doc_id, x.text): x for x in remove_repeats(docs_df).collect()}
    assert {key: row.kept_text for key, row in actual.items()} == {
        key: key[1] or "" for key in rows
    } | {(None, first_text): "", (5, long_text + second_text): long_text, rows[-2]: ""}
    assert actual[rows[-2]].kept_bytes == "é".encode()[:1]
    assert {(x.found, x.content, x.block) for x in actual.values()} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_config_rejects_window_too_large_for_group():
    with pytest.raises(ValueError):
        SubstringDedupConfig(min_bytes=100, group_bytes=1000)
