"""Toxic passage detection using maximal-scoring segments of token log-odds.

A token's score is the toxic-versus-clean log-odds of its word or stem, smoothed by a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008); tokens outside the lexicon score slightly below zero. A single
linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). High scores also occur by
chance, especially in long texts, so each segment gets an E-value: the expected number of segments
scoring at least as high in a clean text of the same length (Karlin and Altschul, 1990). Segments with
an E-value below one are reported as passages, and their total surprisal is calibrated to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
)

from smogcast.llm.hashing import HashTable, expand_runs, mix64, count_occurrences
from smogcast.llm.kernels import map_chunks, map_rows
from smogcast.llm.samples import training_sample
from smogcast.llm.tables import scratch, with_fields
from smogcast.llm.tokens import Texts, Tokens

# Word prefixes of these lengths also count as terms, so the lexicon generalizes to unseen word forms.
STEM_LENGTHS = (4, 5, 6, 7)

_SEGMENTS_SCHEMA = (
    "n_tokens bigint, passages array<struct<start: int, end: int, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    `max_docs` caps the labelled sample and therefore the lexicon size. The prior adds `prior_docs`
    pseudo-documents to every term, split in proportion to the labels. A term is included in the
    lexicon if its log-odds are at least `min_log_odds` and `min_z` standard errors above zero.
    """

    max_docs: int = 100_000
    prior_docs: float = 1.0
    min_log_odds: float = 2.0
    min_z: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, background token score, null distribution of segment scores and calibration.

    A clean text of `n` tokens is expected to have `n * exp(log_rate - decay * s)` segments that
    score at least `s`.
    """

    lexicon: HashTable
    background: float
    decay: float = 1.0
    log_rate: float = 0.0
    intercept: float = 0.0
    slope: float = 0.0


class Segment(NamedTuple):
    """Tokens `first` to `last` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    low: float
    high: float


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[Segment]:
    """Find all maximal-scoring segments, given positive `scores` at `positions` and `background` elsewhere.

    Each segment links to the nearest earlier one with a smaller `low`, which keeps the scan linear.
    """
    segments, predecessors = [], []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        total += (position - prev_position - 1) * background
        current = Segment(position, position, total, total + score)
        total, prev_position = current.high, position
        idx = len(segments) - 1
        while True:
            while idx >= 0 and segments[idx].low >= current.low:
                idx = predecessors[idx]
            if idx < 0 or segments[idx].high >= current.high:
                break
            current = current._replace(first=segments[idx].first, low=segments[idx].low)
            merge_start, idx = idx, predecessors[idx]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(current)
        predecessors.append(idx)
    return segments


def _tokenize(texts: Texts) -> Tokens:
    return texts.runs(texts.where(np.strings.isalnum))


def _iter_terms(
    texts: Texts, tokens: Tokens
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token indices, term hashes) for whole words, then for each stem length."""
    hasher = texts.hasher(fold_case=True)
    lengths = tokens.ends - tokens.starts
    yield np.arange(len(lengths)), hasher(tokens.starts, tokens.ends)
    for length in STEM_LENGTHS:
        token_idx = np.flatnonzero(lengths > length)
        yield token_idx, mix64(
            hasher(tokens.starts[token_idx], tokens.starts[token_idx] + length)
        )


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Compute each term's document frequency, overall and among toxic documents."""
    texts = Texts.of(chunk["text"])
    tokens = _tokenize(texts)
    token_row = expand_runs(tokens.counts)[0]
    token_idx, terms = (
        np.concatenate(column) for column in zip(*_iter_terms(texts, tokens))
    )
    is_first = count_occurrences(terms, token_row[token_idx])[0] == 0
    terms = terms[is_first]
    is_toxic = chunk["label"].to_numpy()[token_row[token_idx[is_first]]] == 1
    distinct, n_docs = np.unique(terms, return_counts=True)
    n_toxic = np.bincount(
        np.searchsorted(distinct, np.sort(terms[is_toxic])), minlength=len(distinct)
    )
    return {"term": distinct.view(np.int64), "n_docs": n_docs, "n_toxic": n_toxic}


def _token_scores(texts: Texts, tokens: Tokens, lexicon: HashTable) -> np.ndarray:
    """Return the maximum log-odds over each token's terms, or 0 if none are in the lexicon."""
    scores = np.zeros(len(tokens.starts))
    for token_idx, terms in _iter_terms(texts, tokens):
        log_odds = lexicon.get(terms, default=0.0)
        hits = np.flatnonzero(log_odds)
        scores[token_idx[hits]] = np.maximum(scores[token_idx[hits]], log_odds[hits])
    return scores


def _count_hits(chunk: pa.RecordBatch, lexicon: HashTable) -> dict:
    texts = Texts.of(chunk["text"])
    tokens = _tokenize(texts)
    n_hits = tokens.sums(_token_scores(texts, tokens, lexicon) > 0)
    return {"label": chunk["label"], "n_tokens": tokens.counts, "n_hits": n_hits}


def _scan_segments(chunk: pa.RecordBatch, model: ToxicityModel) -> dict:
    texts = Texts.of(chunk["text"])
    tokens = _tokenize(texts)
    scores = _token_scores(texts, tokens, model.lexicon)
    hits = np.flatnonzero(scores)
    hit_bounds = np.searchsorted(hits, tokens.bounds)
    passages = [[] for _ in texts.strings]
    for row in np.flatnonzero(np.diff(hit_bounds)):
        row_hits = hits[hit_bounds[row] : hit_bounds[row + 1]]
        offset = tokens.bounds[row]
        positions = (row_hits - offset).tolist()
        hit_scores = scores[row_hits].tolist()
        for first, last, low, high in find_maximal_segments(
            positions, hit_scores, model.background
        ):
            start = tokens.starts[offset + first]
            end = tokens.ends[offset + last]
            passages[row].append(
                (start - texts.bounds[row], end - texts.bounds[row], high - low)
            )
    return {"n_tokens": tokens.counts, "passages": passages}


def _with_segments(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    text = col("text").cast("string")
    return with_fields(
        docs,
        map_rows(partial(_scan_segments, model=model), _SEGMENTS_SCHEMA, text=text),
    )


def _with_evidence(segmented: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter to significant segments and sum their surprisal (negative log E-value) as `evidence`."""
    log_expected = log(greatest("n_tokens", lit(1))) + model.log_rate

    def add_surprisal(segment: Column) -> Column:
        return segment.withField(
            "surprise", model.decay * segment.log_odds - log_expected
        )

    passages = F.filter(
        transform("passages", add_surprisal), lambda passage: passage.surprise > 0
    )
    evidence = aggregate(
        "passages", lit(0.0), lambda acc, passage: acc + passage.surprise
    )
    return segmented.withColumn("passages", passages).withColumn("evidence", evidence)


def _fit_lexicon(sample: DataFrame, config: ToxicityTrainingConfig) -> HashTable:
    n_docs, n_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    toxic_rate = (n_toxic + 0.5) / (n_docs + 1)
    ddl = "term bigint, n_docs bigint, n_toxic bigint"
    counts = map_chunks(
        sample.select("text", "label"), _count_terms, ddl, 2**20
    ).groupBy("term")
    counts = counts.agg(
        expr("sum(n_toxic) as toxic"), expr("sum(n_docs - n_toxic) as clean")
    )
    toxic, clean = col("toxic"), col("clean")
    prior = config.prior_docs
    log_odds = log(toxic / toxic_rate + prior) - log(clean / (1 - toxic_rate) + prior)

    def deviance(count: Column, expected_rate: float) -> Column:
        expected = (toxic + clean) * expected_rate
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0.0)

    is_significant = (
        deviance(toxic, toxic_rate) + deviance(clean, 1 - toxic_rate) >= config.min_z**2
    )
    selected = counts.where(is_significant & (log_odds >= config.min_log_odds))
    terms = selected.select("term", log_odds.alias("log_odds")).toArrow()
    return HashTable(
        terms["term"].to_numpy().view(np.uint64), terms["log_odds"].to_numpy()
    )


def _fit_background(sample: DataFrame, lexicon: HashTable) -> float:
    """Estimate the log-odds of a token that is not in the lexicon."""
    kernel = partial(_count_hits, lexicon=lexicon)
    hits = map_chunks(sample, kernel, "label int, n_tokens bigint, n_hits bigint")
    miss_rate_expr = expr("(sum(n_tokens - n_hits) + 1) / (sum(n_tokens) + 1)")
    miss_rates = dict(hits.groupBy("label").agg(miss_rate_expr).collect())
    return min(math.log(miss_rates.get(1, 1.0) / miss_rates.get(0, 1.0)), -0.01)


def _fit_tail(segmented: DataFrame, threshold: float) -> dict[str, float]:
    """Fit an exponential tail to the segment scores of clean texts using peaks over threshold.

    Exact log-odds would decay at rate 1, so the prior is one pseudo-observation at that rate.
    """
    n_segments = size("passages")
    total = aggregate("passages", lit(0.0), lambda acc, segment: acc + segment.log_odds)
    # Cast to decimal so the sum doesn't depend on aggregation order.
    excess = (total - n_segments * threshold).cast("decimal(28, 6)")
    sums = (
        segmented.where("label = 0")
        .agg(*map(F.sum, (n_segments, excess, "n_tokens")))
        .first()
    )
    n_segments, excess, n_tokens = (float(value or 0) + 1 for value in sums)
    decay = n_segments / excess
    return {
        "decay": decay,
        "log_rate": math.log(n_segments / n_tokens) + decay * threshold,
    }


def _fit_calibration(scored: DataFrame) -> dict[str, float]:
    """Fit Platt scaling to a histogram of `log1p(evidence)`."""
    bins = scored.groupBy(F.round(log1p("evidence"), 2), "label").count()
    x, label, count = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    n_toxic = count[label == 1].sum()
    n_clean = count[label == 0].sum()
    targets = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones_like(x), x])
    weights = np.zeros(2)
    # The curvature of the logistic loss is at most 1/4, so these steps can't overshoot.
    step = np.linalg.inv(design * count @ design.T / 4 + 1e-6 * np.eye(2))
    for _ in range(5000):
        predicted = (1 + np.tanh(weights @ design / 2)) / 2
        weights += step @ design @ (count * (targets - predicted))
    # Without toxic examples there is only one class, so every text is scored as clean.
    return {
        "intercept": float(weights[0]) if n_toxic else -10.0,
        "slope": float(weights[1]),
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model to the texts in `docs`. See `training_sample` for the `labels` format."""
    with scratch(docs.sparkSession) as save:
        texts = docs.select("doc_id", "text")
        sample = training_sample(texts, labels, config.max_docs, save).drop("doc_id")
        lexicon = _fit_lexicon(sample, config)
        model = ToxicityModel(lexicon, _fit_background(sample, lexicon))
        segmented = save(_with_segments(sample, model).drop("text"))
        model = replace(model, **_fit_tail(segmented, config.min_log_odds))
        return replace(model, **_fit_calibration(_with_evidence(segmented, model)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `docs` with `n_tokens`, toxic `passages`, their total `evidence` and a 0 to 1 `score`.

    Each passage has `start` and `end` code point offsets (zero-based, end-exclusive), `log_odds` and
    `surprise`. Rows are scored independently on their full `text`, without a shuffle. Null or empty
    text has no passages and scores like any other text without them. Tied segments are reported as
    separate passages. Existing columns with the same names are overwritten.
    """
    logit = model.intercept + model.slope * log1p("evidence")
    scored = _with_evidence(_with_segments(docs, model), model)
    return scored.withColumn("score", 1 / (1 + exp(-logit)))
