"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge by interleave refinement.

An interleave maps each row of the merged BWT to its source shard (Holt and McMillan, 2014). An
interleave sorted by the first `h` symbols of every suffix is refined by advancing each row `h` steps
through its own BWT, which doubles `h`. Row order within a shard is preserved, so each refinement is
a merge of sorted runs, and the depth at which adjacent rows diverge bounds their longest common
prefix (LCP) (Egidi and Manzini, 2017).

Symbols are byte values plus one. Zero terminates a string and matches nothing, even another zero.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from smogcast.llm.hashing import counts_to_offsets

_SYMBOL_BITS = 9
# Two ranks and a position must fit in a 64-bit sort key.
MAX_SHARD_SYMBOLS = 2**21 - 1


class Shard(NamedTuple):
    """A BWT and its suffix array, which holds the start position of each row's suffix."""

    bwt: np.ndarray
    positions: np.ndarray


class MergedShards(NamedTuple):
    """Row indices into the concatenated shards, sorted by each suffix's first `depth` symbols.

    `common[i]` is a lower bound on the LCP length of interleave rows `i` and `i - 1`. It equals
    `depth` if and only if they share a prefix of at least that length.
    """

    interleave: np.ndarray
    common: np.ndarray


def transform(symbols: np.ndarray) -> Shard:
    """Compute the BWT of zero-terminated strings. Prefix doubling re-sorts only tied suffixes."""
    n = len(symbols)
    if n > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols, not {n}")
    bits = n.bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(n, np.int64)
    unterminated = np.ones(n, bool)
    for step in range(depth):
        unterminated &= padded[step : step + n] != 0
        keys = keys << _SYMBOL_BITS | padded[step : step + n] * unterminated

    rank = np.empty(n, np.int64)
    rows = tied = np.arange(n)
    while len(tied):
        packed = np.sort(keys << bits | tied)
        keys = packed >> bits
        tied = packed & (2**bits - 1)
        equals_prev = np.zeros(len(tied) + 1, bool)
        equals_prev[1:-1] = (keys[1:] == keys[:-1]) & unterminated[tied[1:]]
        rank[tied] = np.maximum.accumulate(rows * ~equals_prev[:-1])
        unresolved = np.flatnonzero(equals_prev[:-1] | equals_prev[1:])
        rows, tied = rows[unresolved], tied[unresolved]
        keys = rank[tied] << bits | rank[tied + depth]
        depth *= 2
    suffix_array = np.empty(n, np.int64)
    suffix_array[rank] = np.arange(n)
    return Shard(symbols[suffix_array - 1], suffix_array)


def _successors(bwts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and the row of its next suffix. Terminators map to themselves."""
    offsets = counts_to_offsets(np.array([len(bwt) for bwt in bwts]))
    shard_successors = [
        np.argsort(bwt, kind="stable") + offset for bwt, offset in zip(bwts, offsets)
    ]
    successors = np.concatenate(shard_successors)
    first_symbols = np.concatenate(bwts)[successors]
    terminators = np.flatnonzero(first_symbols == 0)
    successors[terminators] = terminators
    return first_symbols.astype(np.int64), successors


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedShards:
    """Interleave BWTs by the first `depth` symbols of their suffixes, without the source texts."""
    depths = [depth]
    while depths[0] * _SYMBOL_BITS > 63:
        depths.insert(0, (depths[0] + 1) // 2)

    first_symbols, successors = _successors(bwts)
    # `last_rows` tracks the row of the last symbol covered by each sort key.
    keys = first_symbols
    last_rows = np.arange(len(first_symbols))
    for _ in range(depths[0] - 1):
        last_rows = successors[last_rows]
        keys = keys << _SYMBOL_BITS | first_symbols[last_rows]
    terminated = first_symbols[last_rows] == 0

    block_ids = np.empty(len(first_symbols), np.int64)
    lcp = np.zeros(len(first_symbols), np.int32)
    is_boundary = np.ones(len(first_symbols), bool)
    for current_depth, next_depth in zip(depths, [*depths[1:], None]):
        # Keys are already sorted within each shard, so the stable sort only merges those runs.
        interleave = np.argsort(keys, kind="stable")
        sorted_keys = keys[interleave]
        is_boundary[1:] = sorted_keys[1:] != sorted_keys[:-1]
        if current_depth == depths[0]:
            is_boundary |= terminated[interleave]
        np.maximum(lcp, np.int32(current_depth) * ~is_boundary, out=lcp)
        if next_depth:
            block_ids[interleave] = np.cumsum(is_boundary)
            next_rows = (
                successors[last_rows] if next_depth == 2 * current_depth else last_rows
            )
            keys = block_ids << 32 | block_ids[next_rows]
            last_rows = last_rows[next_rows]
    return MergedShards(interleave, lcp)
