"""Vectorized tokenization of a chunk of texts into flat arrays of characters, words and n-grams."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smogcast.llm.hashing import SpanHasher, counts_to_offsets, expand_runs, mix64

# Words are separated by ASCII whitespace only.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def decode_texts(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


class Tokens(NamedTuple):
    """Token spans in `Texts.points`. Text `i` contains tokens `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])


class Windows(NamedTuple):
    """Token n-grams, each with its hash, text index and position within that text."""

    hashes: np.ndarray
    row: np.ndarray
    place: np.ndarray
    bounds: np.ndarray


class Texts:
    """A batch of texts stored as concatenated code points, with a line feed after each text."""

    def __init__(self, strings: Sequence[str]):
        self.strings = strings
        joined = "\n".join([*strings, ""]).encode("utf-32-le")
        self.points = np.frombuffer(joined, np.uint32).astype(np.intp)
        self.bounds = counts_to_offsets(
            np.array([len(string) + 1 for string in strings], np.int64)
        )
        self._alphabet = np.arange(
            self.points.max(initial=127) + 1, dtype=np.uint32
        ).view("U1")

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        return cls(decode_texts(column))

    def where(
        self, predicate: Callable[[np.ndarray], np.ndarray], indices=slice(None)
    ) -> np.ndarray:
        """Evaluate a NumPy string predicate on the characters at `indices` (all by default)."""
        return predicate(self._alphabet)[self.points[indices]]

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the positions that match any of the given ASCII characters."""
        lookup = np.zeros(len(self._alphabet), bool)
        lookup[list(characters.encode("ascii"))] = True
        return lookup[self.points]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> Tokens:
        """Return the maximal runs of characters selected by `mask`, which must exclude line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Tokens(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Tokens:
        return self.runs(~self.among(WHITE_SPACE))

    def hasher(self, fold_case: bool) -> SpanHasher:
        """Build a hasher for character spans."""
        alphabet = self._alphabet.copy()
        if fold_case:
            is_upper = np.strings.isupper(alphabet)
            alphabet[is_upper] = np.strings.lower(alphabet[is_upper])
        return SpanHasher(mix64(alphabet.view(np.uint32))[self.points])

    def shingles(self, width: int) -> Windows:
        """Return lowercased word shingles. A text under `width` words, even if empty, yields one."""
        words = self.words()
        hashes = self.hasher(fold_case=True)(words.starts, words.ends)
        return windows(hashes, words.bounds, np.minimum(words.counts, width))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int | np.ndarray) -> Windows:
    """Return all sliding windows of `width` tokens within each text. `width` may vary per text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    row, position = expand_runs(counts)
    starts = bounds[row] + position
    ends = starts + (width[row] if np.ndim(width) else width)
    return Windows(
        SpanHasher(hashes)(starts, ends), row, position, counts_to_offsets(counts)
    )
