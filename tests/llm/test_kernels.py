"""Test the array kernels against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smogcast.llm import alignment, bwt
from smogcast.llm.hashing import HashTable, mix64, count_occurrences
from smogcast.llm.kernels import split_by_weight
from smogcast.llm.tokens import Texts

sequences = st.lists(st.integers(0, 4), max_size=30).map(
    lambda items: np.array(items, np.int64)
)
strings = st.lists(st.lists(st.integers(1, 2), max_size=40), min_size=1, max_size=4)
no_deadline = settings(deadline=None)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row[:]
        for j, right_item in enumerate(right):
            row[j + 1] = max(
                prev_row[j] + (left_item == right_item), prev_row[j + 1], row[j]
            )
    return row[-1]


def test_banded_alignment_is_exact_across_blocks(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_COLUMNS", 4)

    @no_deadline
    @given(sequences, sequences)
    def check_alignment(left, right):
        max_matches = lcs_length(left, right)
        assert alignment.aligns(left, right, max_matches)
        assert not alignment.aligns(left, right, max_matches + 1)

    check_alignment()


@no_deadline
@given(sequences, sequences)
def test_common_subsequence_has_maximum_length(left, right):
    left_indices, right_indices = alignment.common_subsequence(left, right)
    assert left[left_indices].tolist() == right[right_indices].tolist()
    assert len(left_indices) == lcs_length(left, right)


@no_deadline
@given(st.lists(strings, min_size=1, max_size=3), st.integers(1, 30))
def test_bwt_merge_sorts_suffixes_and_computes_common_prefix_lengths(
    collections, depth
):
    suffixes, shards = [], []
    for collection in collections:
        symbols = [symbol for string in collection for symbol in [*string, 0]]
        shards.append(bwt.transform(np.array(symbols, np.uint16)))
        shard_suffixes = [
            symbols[start : symbols.index(0, start)] for start in shards[-1].positions
        ]
        assert shard_suffixes == sorted(shard_suffixes)
        suffixes += shard_suffixes
    merged = bwt.merge([shard.bwt for shard in shards], depth)
    prefixes = [suffixes[row][:depth] for row in merged.interleave]
    assert prefixes == sorted(suffix[:depth] for suffix in suffixes)
    for prev_prefix, prefix, lcp_length in zip(
        [[], *prefixes], prefixes, merged.common
    ):
        assert prev_prefix[:lcp_length] == prefix[:lcp_length] and lcp_length <= len(
            prefix
        )
        assert (lcp_length == depth) == (prev_prefix == prefix and len(prefix) == depth)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3))))
def test_counts_occurrences_per_row(items):
    row_ids, values = np.array(items, np.int64).reshape(-1, 2).T
    prior_counts, total_counts = count_occurrences(mix64(values), row_ids)
    assert prior_counts.tolist() == [
        items[:i].count(item) for i, item in enumerate(items)
    ]
    assert total_counts.tolist() == [Counter(items)[item] for item in items]


def test_shingles_ignore_case_whitespace_and_adjacent_rows():
    single = Texts(["Élan b c d e f"]).shingles(5)
    batched = Texts.of(pa.array(["x 😀", None, "élan  B\tc d\ne f"])).shingles(5)
    assert np.diff(batched.bounds).tolist() == [1, 1, 2]
    assert batched.hashes[2:].tolist() == single.hashes.tolist()


def test_hash_table_returns_stored_value_or_default():
    keys = mix64(np.arange(1000))
    table = HashTable(keys[:10], np.arange(10))
    assert table.get(keys, -1).tolist() == [*range(10), *[-1] * 990]
    assert HashTable(keys[:0], np.zeros(0)).get(keys, 0.5).tolist() == [0.5] * 1000


def test_split_by_weight_covers_all_rows_and_splits_after_oversized_row():
    assert list(split_by_weight(np.array([4, 4, 4, 50, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
    assert list(split_by_weight(np.array([], int), 10)) == []
