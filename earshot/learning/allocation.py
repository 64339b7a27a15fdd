"""Latent Dirichlet allocation (LDA) by variational Bayes, on documents given as ``words`` indices and ``counts``.

Each pass is one Spark job. Tasks infer the topic mixtures of their documents, thousands per vectorised operation, and
an aggregation sums the sufficient statistics by topic and word. The driver holds only the model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from earshot import schemas

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of (topic, document word) pairs that a task processes at a time.
BLOCK_CELLS = 1 << 23

# A mixture has converged once an iteration changes it by at most TOLERANCE words per topic, or only by rounding error.
TOLERANCE, NOISE_PER_WORD = 1e-3, 1e-5
MAX_ITERATIONS = 10_000

# Products of smaller weights would underflow float32.
_MIN_LOG_WEIGHT = -35

# The document-topic prior (alpha) and the topic-word affinity matrix.
LdaModel = tuple[np.ndarray, np.ndarray]


def fit_lda(
    documents: DataFrame, count: int, num_features: int, passes: int, seed: int
) -> LdaModel:
    """Fit ``count`` topics over ``num_features`` word indices. Each pass scans ``documents``, so persist it first."""
    weights = np.random.default_rng(seed % 2**64).gamma(
        100, 1 / 100, (count, num_features)
    )
    prior = np.full(count, 1 / count)
    for iteration in range(passes):
        e_step = partial(
            _compute_sufficient_stats, (prior, _compute_word_affinities(weights))
        )
        stats_df = documents.select("words", "counts").mapInArrow(
            e_step, "cell long, credit double"
        )
        cells, totals = stats_df.groupBy("cell").sum("credit").toArrow().columns
        stats = np.zeros((count, num_features + 2))
        stats.flat[cells.to_numpy()] = totals.to_numpy()
        if not (num_docs := stats[0, -1]):
            break
        # Each pass uses the full corpus, so there is no sampling noise to average out and the step size barely decays.
        step_size = (iteration + 2) ** -0.01
        weights += step_size * (stats[:, :num_features] + 1 / count - weights)
        prior = _update_prior(prior, stats[:, -2] / num_docs, step_size)
    return prior, _compute_word_affinities(weights)


def assign_dominant_topic(documents: DataFrame, model: LdaModel) -> DataFrame:
    """Replace ``words`` and ``counts`` with ``topic_no``, the highest-weighted topic, or null for empty documents."""
    passthrough_schema = documents.drop("words", "counts").schema

    def assign_topics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, model):
            dominant = np.full(len(block), -1, np.int32)
            for rows, words, counts in _batch_by_length(block):
                dominant[rows] = _infer_topic_mixtures(
                    model[0], model[1].take(words, axis=1), counts
                ).argmax(axis=0)
            topic_no = pa.array(dominant, mask=dominant < 0)
            yield from block.select(passthrough_schema.names).append_column(
                "topic_no", topic_no
            ).to_batches()

    return documents.mapInArrow(
        assign_topics, schemas.columns(passthrough_schema, topic_no=schemas.INT)
    )


def _compute_sufficient_stats(
    model: LdaModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-topic sums: expected word counts, expected log topic proportions, then document count."""
    prior, affinities = model
    num_features = affinities.shape[1]
    stats = np.zeros((len(prior), num_features + 2))
    for block in _blocks(batches, model):
        for rows, words, counts in _batch_by_length(block):
            word_affinities = affinities.take(words, axis=1)
            mixtures = _infer_topic_mixtures(prior, word_affinities, counts)
            topic_weights, scales = _compute_responsibilities(
                mixtures, word_affinities, counts
            )
            for topic, weight in enumerate(topic_weights):
                stats[topic, :num_features] += np.bincount(
                    words.ravel(),
                    (word_affinities[topic] * weight * scales).ravel(),
                    num_features,
                )
            stats[:, -2] += (_digamma(mixtures) - _digamma(mixtures.sum(axis=0))).sum(
                axis=1, dtype=float
            )
            stats[:, -1] += len(rows)
    cells = np.flatnonzero(stats)
    yield pa.record_batch({"cell": cells, "credit": stats.flat[cells]})


def _blocks(batches: Iterable[pa.RecordBatch], model: LdaModel) -> Iterator[pa.Table]:
    buffer, num_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        num_cells += len(model[0]) * (len(batch) + len(batch["words"].flatten()))
        if num_cells >= BLOCK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, num_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _batch_by_length(
    block: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, words and counts per length bucket, one column per document. Padding has a count of zero."""
    words, counts = (block[name].combine_chunks() for name in ("words", "counts"))
    lengths = words.value_lengths().fill_null(0).to_numpy()
    words = words.flatten().to_numpy().astype(np.intp)
    counts = counts.flatten().to_numpy().astype(np.float32)
    starts = np.cumsum(lengths) - lengths
    buckets = np.ceil(2 * np.log1p(lengths))
    for bucket in np.unique(buckets[lengths > 0]):
        rows = np.flatnonzero(buckets == bucket)
        positions = np.arange(lengths[rows].max())[:, None]
        indices = starts[rows] + np.minimum(positions, lengths[rows] - 1)
        yield rows, words[indices], counts[indices] * (positions < lengths[rows])


def _infer_topic_mixtures(
    prior: np.ndarray, chosen: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Infer each document's topic weights. ``chosen`` holds word affinities indexed by (topic, position, document)."""
    prior = prior.astype(np.float32)[:, None]
    num_docs = counts.shape[1]
    result = np.ones((len(prior), num_docs), np.float32)
    mixtures, doc_indices, active = (
        result.copy(),
        np.arange(num_docs),
        np.ones(num_docs, bool),
    )
    thresholds = len(prior) * np.maximum(TOLERANCE, NOISE_PER_WORD * counts.sum(axis=0))
    for _ in range(MAX_ITERATIONS):
        topic_weights, scales = _compute_responsibilities(mixtures, chosen, counts)
        previous = mixtures
        mixtures = prior + topic_weights * np.einsum("twd,wd->td", chosen, scales)
        converged = np.flatnonzero(
            active & (np.abs(mixtures - previous).sum(axis=0) <= thresholds)
        )
        result[:, doc_indices[converged]], active[converged] = (
            mixtures[:, converged],
            False,
        )
        if not (num_active := np.count_nonzero(active)):
            break
        if 2 * num_active <= len(active):
            arrays = mixtures, chosen, counts, thresholds, doc_indices, active
            mixtures, chosen, counts, thresholds, doc_indices, active = [
                arr.compress(active, axis=-1) for arr in arrays
            ]
    result[:, doc_indices[active]] = mixtures[:, active]
    return result


def _compute_responsibilities(
    mixtures: np.ndarray, chosen: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return unnormalised topic weights per document, and scales that make word responsibilities sum to ``counts``."""
    topic_weights = np.exp(np.maximum(_digamma(mixtures), _MIN_LOG_WEIGHT))
    return topic_weights, counts / np.einsum("twd,td->wd", chosen, topic_weights)


def _compute_word_affinities(weights: np.ndarray) -> np.ndarray:
    log_probs = _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))
    return np.exp(
        np.maximum(log_probs - log_probs.max(axis=0), _MIN_LOG_WEIGHT)
    ).astype(np.float32)


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, step_size: float
) -> np.ndarray:
    """Take one Newton step towards the maximum-likelihood prior, unless any component would become non-positive."""
    if len(prior) == 1:
        return prior
    gradient = _digamma(prior.sum()) - _digamma(prior) + mean_log_proportions
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated = prior + step_size * (gradient - correction) / curvature
    return updated if (updated > 0).all() else prior


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with four recurrence steps and an asymptotic expansion. The error is below 0.00005."""
    shifted, product = x + 3.5, x * (x + 3)
    return np.log(shifted + (1 / 24) / shifted) - (2 * x + 3) * (
        1 / product + 1 / (product + 2)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 3.5
    return (
        sum((x + shift) ** -2 for shift in range(4))
        + 1 / shifted
        - 1 / (12 * shifted**3)
    )
