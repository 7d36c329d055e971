"""Vectorised 64-bit hashing of sequences. Hashes are deterministic across processes and runs."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each input bit affects all output bits."""
    mixed = values.astype(np.uint64, copy=False) + HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def _powers(n: int) -> np.ndarray:
    def geometric_sequence(ratio: int, length: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(length - 1, ratio, np.uint64)])

    block_powers = geometric_sequence(
        pow(int(HASH_MULTIPLIER), 512, 2**64), n // 512 + 1
    )
    return np.outer(
        block_powers, geometric_sequence(int(HASH_MULTIPLIER), 512)
    ).ravel()[:n]


class SpanHasher:
    """Polynomial rolling hash of any span in O(1), using prefix sums. Inputs must be well mixed."""

    def __init__(self, hashes: np.ndarray):
        powers = _powers(len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:-1], out=self._sums[1:])
        self._to_end = powers[::-1]
        self._to_origin = np.uint64(pow(int(HASH_MULTIPLIER), -len(hashes), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._to_end[starts]
            * self._to_origin
        )


def count_occurrences(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the prior and total occurrences of each hash within its row."""
    keys = hashes + row_ids.astype(np.uint64) * HASH_MULTIPLIER
    index_bits = len(keys).bit_length()
    # Sorting keys with their index packed into the low bits is much faster than an argsort. Losing
    # those bits can cause collisions, so the few candidate duplicates are re-sorted by full key.
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    same_prefix = np.zeros(len(keys) + 1, bool)
    same_prefix[1:-1] = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    candidates = (
        packed[same_prefix[1:] | same_prefix[:-1]] & np.uint64(2**index_bits - 1)
    ).astype(np.intp)
    candidates = candidates[np.argsort(keys[candidates], kind="stable")]
    counts = np.unique(keys[candidates], return_counts=True)[1]
    prior_counts = np.zeros(len(keys), np.int64)
    total_counts = np.ones(len(keys), np.int64)
    run_ids, prior_counts[candidates] = expand_runs(counts)
    total_counts[candidates] = counts[run_ids]
    return prior_counts, total_counts


class HashTable:
    """A read-only map from hashes to numbers, optimised for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = values[order]
        prefix_bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(hashes), default, self.values.dtype)
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        slots = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_hit = self.hashes[slots] == hashes[candidates]
        result[candidates[is_hit]] = self.values[slots[is_hit]]
        return result
