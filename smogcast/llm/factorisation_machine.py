"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a linear weight and a latent factor vector, and each pairwise interaction is the dot
product of two such vectors. The sum-of-squares identity computes all interactions in linear time:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2

Training uses iterative parameter mixing: shards of a bounded sample run AdaGrad in parallel from
the same initial parameters, and the results are averaged. Shard assignment and row order are
deterministic, so reruns and task retries produce the same model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from smogcast.llm.hashing import counts_to_offsets, expand_runs
from smogcast.llm.kernels import list_array, map_chunks, map_rows
from smogcast.llm.samples import training_sample
from smogcast.llm.tables import scratch, with_fields
from smogcast.llm.text_statistics import measure_texts
from smogcast.llm.tokens import Texts

# Text structure features, as (numerator, denominator) pairs of text statistics.
RATIO_FEATURES = (
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_words", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("dup_line_chars", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**10
# Each ratio, and the document length, is encoded as both a continuous value and a one-hot bin.
_BINS = 8
_STATISTICS_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
_BIAS_INDEX = _STATISTICS_OFFSET + (len(RATIO_FEATURES) + 1) * (_BINS + 1)
N_FEATURES = _BIAS_INDEX + 1


@dataclass(frozen=True)
class FMTrainingConfig:
    """Training hyperparameters. `max_docs` caps the sample size; a task loads one shard at a time."""

    max_docs: int = 50_000
    rank: int = 8
    shards: int = 8
    epochs: int = 3
    min_steps: int = 40
    batch_docs: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


class SparseRows(NamedTuple):
    """A CSR feature matrix. Row `i` spans `bounds[i]` to `bounds[i + 1]` and is never empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        counts = np.diff(self.bounds)[row_indices]
        row_ids, positions = expand_runs(counts)
        idx = self.bounds[row_indices][row_ids] + positions
        return SparseRows(
            counts_to_offsets(counts),
            self.features[idx].astype(np.intp),
            self.values[idx],
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. `parameters` has one column per feature: weights in row 0, then latent factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()


def logits(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and its intermediate sums of `parameters` times feature values."""
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1, dtype=np.float64)
    sum_of_squares = np.add.reduceat(
        (terms[1:] ** 2).sum(axis=0), rows.bounds[:-1], dtype=np.float64
    )
    return sums[0] + (sum(factor**2 for factor in sums[1:]) - sum_of_squares) / 2, sums


def gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss."""
    row_logits, sums = logits(parameters, rows)
    counts = np.diff(rows.bounds)
    grads = (
        np.repeat((_sigmoid(row_logits) - labels) / len(labels), counts) * rows.values
    )
    scatter_add = partial(np.bincount, rows.features, minlength=parameters.shape[1])
    interactions = np.stack(
        [scatter_add(grads * np.repeat(factor, counts)) for factor in sums[1:]]
    )
    return np.vstack(
        [
            scatter_add(grads),
            interactions - parameters[1:] * scatter_add(grads * rows.values),
        ]
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    counts, words, hashes = measure_texts(Texts.of(chunk["text"]))
    n_rows = len(chunk)
    word_keys = expand_runs(words.counts)[0] * WORD_BUCKETS + (
        hashes % WORD_BUCKETS
    ).view(np.int64)
    word_keys, term_counts = np.unique(word_keys, return_counts=True)
    word_rows, word_buckets = np.divmod(word_keys, WORD_BUCKETS)
    counts["n_distinct_words"] = np.bincount(word_rows, minlength=n_rows)

    ratios = [
        np.sqrt(counts[num] / np.maximum(counts[denom], 1))
        for num, denom in RATIO_FEATURES
    ]
    statistics = np.stack([*ratios, np.log1p(counts["n_words"]) / 12], axis=1).clip(
        max=1
    )
    value_idx = np.tile(
        _STATISTICS_OFFSET + np.arange(statistics.shape[1]) * (_BINS + 1), (n_rows, 1)
    )
    bin_idx = value_idx + 1 + (statistics * _BINS).astype(np.int64).clip(max=_BINS - 1)
    metadata_buckets = (
        chunk["metadata"].flatten().to_numpy().reshape(n_rows, -1) % METADATA_BUCKETS
    )
    onehot_idx = np.hstack(
        [bin_idx, WORD_BUCKETS + metadata_buckets, np.full((n_rows, 1), _BIAS_INDEX)]
    )
    dense_idx = np.hstack([value_idx, onehot_idx])
    dense_values = np.hstack([statistics, np.ones(onehot_idx.shape)])

    insert_idx = np.repeat(
        counts_to_offsets(counts["n_distinct_words"])[:-1], dense_idx.shape[1]
    )
    word_values = np.sqrt(term_counts / counts["n_words"][word_rows])
    return SparseRows(
        counts_to_offsets(counts["n_distinct_words"] + dense_idx.shape[1]),
        np.insert(word_buckets, insert_idx, dense_idx.ravel()),
        np.insert(word_values, insert_idx, dense_values.ravel()).astype(np.float32),
    )


def _example_rows(chunk: pa.RecordBatch) -> dict:
    offsets, features, values = _extract_features(chunk)
    sparse_columns = {
        "features": list_array(offsets, features),
        "values": list_array(offsets, values),
    }
    return {"draw": chunk["draw"], "label": chunk["label"]} | sparse_columns


def _train_shard(
    shard: pa.Table, initial_params: np.ndarray, config: FMTrainingConfig
) -> pa.Table:
    """Run one AdaGrad pass over a shard, repeating it if needed to reach `min_steps` updates."""
    shard = shard.sort_by("draw")
    features, values = (shard[name].combine_chunks() for name in ("features", "values"))
    offsets = counts_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    labels = shard["label"].to_numpy()
    parameters = initial_params.copy()
    grad_sq_sum = np.full(initial_params.shape, 1e-3, np.float32)
    batches = np.array_split(
        np.arange(len(labels)), -(-len(labels) // config.batch_docs)
    )
    for batch in batches * -(-config.min_steps // len(batches)):
        examples = rows.take(batch)
        active_idx, local_idx = np.unique(examples.features, return_inverse=True)
        active_params = parameters.take(active_idx, axis=1)
        grad = gradient(
            active_params, examples._replace(features=local_idx), labels[batch]
        )
        grad += config.penalty * active_params
        grad_sq_sum[:, active_idx] = active_sq_sum = (
            grad_sq_sum.take(active_idx, axis=1) + grad**2
        )
        parameters[:, active_idx] = (
            active_params - config.learning_rate * grad / np.sqrt(active_sq_sum)
        )
    result = {
        "shard": shard["shard"][:1],
        "n": [len(labels)],
        "parameters": [parameters.tobytes()],
    }
    return pa.table(result)


def _train_averaged_epoch(
    examples: DataFrame, initial_params: np.ndarray, config: FMTrainingConfig
) -> np.ndarray:
    trained = examples.groupBy("shard").applyInArrow(
        lambda shard: _train_shard(shard, initial_params, config),
        "shard bigint, n bigint, parameters binary",
    )
    shards = sorted(trained.collect())
    if not shards:
        return np.zeros_like(initial_params)
    shard_params = [np.frombuffer(shard.parameters, np.float32) for shard in shards]
    mean_params = np.average(
        shard_params, axis=0, weights=[shard.n for shard in shards]
    )
    return mean_params.astype(np.float32).reshape(initial_params.shape)


def _metadata_hashes(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return array(*hashes).cast("array<bigint>")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: FMTrainingConfig = FMTrainingConfig(),
) -> QualityModel:
    """Train a quality model on `docs`, with `labels` in the format `training_sample` expects.

    `metadata` lists SQL expressions over `docs` to use as categorical features; null is its own
    category. If no documents are labelled, the model scores every document 0.5.
    """
    initial_factors = np.random.default_rng(config.seed).normal(
        0, 0.01, (config.rank, N_FEATURES)
    )
    parameters = np.vstack([np.zeros(N_FEATURES), initial_factors]).astype(np.float32)
    inputs = docs.select("doc_id", "text", _metadata_hashes(metadata).alias("metadata"))
    with scratch(docs.sparkSession) as save:
        sample = training_sample(inputs, labels, config.max_docs, save)
        sample = sample.withColumn("draw", xxhash64(lit(config.seed), "doc_id", "text"))
        ddl = "draw bigint, label int, features array<int>, values array<float>"
        examples = map_chunks(sample, _example_rows, ddl)
        examples = examples.withColumn("shard", pmod("draw", lit(config.shards)))
        examples = examples.repartition(4 * config.shards, "shard").persist()
        try:
            for _ in range(config.epochs):
                parameters = _train_averaged_epoch(examples, parameters, config)
        finally:
            examples.unpersist()
    return QualityModel(parameters, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, replacing any existing `score`.

    Each row is scored independently from its full `text` and metadata, without a shuffle, so ids may
    be null or duplicated. Null text is treated as an empty string.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "score": _sigmoid(
                logits(broadcast_params.value, _extract_features(chunk))[0]
            )
        }

    inputs = {
        "text": col("text").cast("string"),
        "metadata": _metadata_hashes(model.metadata),
    }
    return with_fields(docs, map_rows(score_chunk, "score double", **inputs))
