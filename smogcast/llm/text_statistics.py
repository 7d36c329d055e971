"""Character, word and line statistics for texts, computed in a single pass."""

from typing import NamedTuple

import numpy as np

from smogcast.llm.hashing import counts_to_offsets, count_occurrences
from smogcast.llm.tokens import WHITE_SPACE, Texts, Tokens, windows

SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "‣", "◦")
ELLIPSES = ("...", "…")
REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has more than once",
    "n_echo_words": "words that equal the word before them",
    "n_letter_words": "words that hold a letter",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the lines of n_dup_lines",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}
_LINE_COUNTS = (
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


class TextMeasurements(NamedTuple):
    """Per-text MEASUREMENTS keyed by name, and the words they were computed from."""

    counts: dict[str, np.ndarray]
    words: Tokens
    word_hashes: np.ndarray


def _line_counts(text: str) -> tuple[int, ...]:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    distinct = set(lines)
    return (
        len(lines),
        len(lines) - len(distinct),
        sum(map(len, lines)) - sum(map(len, distinct)),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    )


def _in_repeated_window(words: Tokens, hashes: np.ndarray) -> np.ndarray:
    ngrams = windows(hashes, words.bounds, REPEAT_WINDOW)
    is_repeated = count_occurrences(ngrams.hashes, ngrams.row)[1] > 1
    starts = words.bounds[ngrams.row[is_repeated]] + ngrams.place[is_repeated]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def measure_texts(texts: Texts) -> TextMeasurements:
    """Compute statistics over full texts. Words are compared exactly; lines split on line feeds."""
    words = texts.words()
    hashes = texts.hasher(fold_case=False)(words.starts, words.ends)
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    equals_previous[words.bounds] = False
    letter_cumsum = counts_to_offsets(texts.where(np.strings.isalpha))
    counts = {
        "n_words": words.counts,
        "word_chars": words.sums(words.ends - words.starts),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_repeat_words": words.sums(_in_repeated_window(words, hashes)),
        "n_echo_words": words.sums(equals_previous[:-1]),
        "n_letter_words": words.sums(
            letter_cumsum[words.ends] > letter_cumsum[words.starts]
        ),
        "n_letters": np.diff(letter_cumsum[texts.bounds]),
        "n_capitals": texts.count(texts.where(np.strings.isupper)),
        "n_digits": texts.count(texts.where(np.strings.isdigit)),
    }
    line_counts = np.array([_line_counts(text) for text in texts.strings], np.int64)
    return TextMeasurements(
        counts | dict(zip(_LINE_COUNTS, line_counts.T)), words, hashes
    )
