"""Bit-parallel longest common subsequence (LCS) of hashed tokens in linear memory.

Uses the recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001). Columns are processed in
blocks, and each block is compared only with the rows inside the alignment band.
"""

import numpy as np

BLOCK_COLUMNS = 4096


def _lcs_prefix_lengths(
    rows: np.ndarray, columns: np.ndarray, min_matches: int = 0
) -> np.ndarray:
    """Return the LCS length between `rows` and each prefix of `columns`.

    Only diagonals reachable by an alignment with at least `min_matches` matches need searching.
    """
    symbols = rows.tolist()
    carries = bytearray(len(rows))
    deltas = [np.zeros(1, np.uint8)]
    for start in range(0, len(columns), BLOCK_COLUMNS):
        block = columns[start : start + BLOCK_COLUMNS].tolist()
        width, match_masks = len(block), {}
        for pos, symbol in enumerate(block):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << pos
        first_row = max(start - (len(columns) - min_matches), 0)
        end_row = min(start + width + len(rows) - min_matches, len(rows))
        unmatched_bits = block_mask = (1 << width) - 1
        for row in range(first_row, end_row):
            match_bits = unmatched_bits & match_masks.get(symbols[row], 0)
            if match_bits or carries[row]:
                total = unmatched_bits + match_bits + carries[row]
                carries[row] = total >> width
                unmatched_bits = total & block_mask | unmatched_bits - match_bits
        packed = np.frombuffer(
            (unmatched_bits ^ block_mask).to_bytes(width // 8 + 1, "little"), np.uint8
        )
        deltas.append(np.unpackbits(packed, count=width, bitorder="little"))
    return np.cumsum(np.concatenate(deltas), dtype=np.int64)


def _common_affix_lengths(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix."""

    def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
        return int(np.argmax(np.append(a[: len(b)] != b[: len(a)], True)))

    prefix_len = common_prefix_length(left, right)
    return prefix_len, common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )


def aligns(left: np.ndarray, right: np.ndarray, matches: int) -> bool:
    """Check whether the LCS length is at least `matches`, using banded alignment."""
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    if min(len(left), len(right)) < matches:
        return False
    prefix_len, suffix_len = _common_affix_lengths(left, right)
    remaining = matches - prefix_len - suffix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    return remaining <= 0 or bool(
        _lcs_prefix_lengths(left, right, remaining)[-1] >= remaining
    )


def common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of an LCS in each sequence, using Hirschberg's algorithm."""
    left_mask = np.zeros(len(left), bool)
    right_mask = np.zeros(len(right), bool)
    stack = [
        (np.flatnonzero(np.isin(left, right)), np.flatnonzero(np.isin(right, left)))
    ]
    while stack:
        rows, columns = stack.pop()
        prefix_len, suffix_len = _common_affix_lengths(left[rows], right[columns])
        for mask, indices in ((left_mask, rows), (right_mask, columns)):
            mask[indices[:prefix_len]] = mask[indices[len(indices) - suffix_len :]] = (
                True
            )
        rows = rows[prefix_len : len(rows) - suffix_len]
        columns = columns[prefix_len : len(columns) - suffix_len]
        if len(rows) == 1:
            first_match = columns[right[columns] == left[rows]][:1]
            left_mask[rows], right_mask[first_match] = len(first_match), True
        elif len(rows) and len(columns):
            upper, lower = np.array_split(rows, 2)
            forward = _lcs_prefix_lengths(left[upper], right[columns])
            totals = (
                forward
                + _lcs_prefix_lengths(left[lower[::-1]], right[columns[::-1]])[::-1]
            )
            if totals[split := np.argmax(totals)]:
                stack += [(upper, columns[:split]), (lower, columns[split:])]
    return np.flatnonzero(left_mask), np.flatnonzero(right_mask)
