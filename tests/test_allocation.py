"""Batched LDA inference matches per-document inference. All documents are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from earshot.learning import allocation
from tests.support import collect_as_map

digamma = np.vectorize(
    lambda x: (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)
)


def infer_topic_mixture(prior, topic_word_weights, counts):
    mixture, previous_mixture = np.ones(len(prior)), 0
    while True:
        weights = topic_word_weights * np.exp(digamma(mixture))[:, None]
        topic_word_counts = counts * weights / weights.sum(axis=0)
        if np.abs(mixture - previous_mixture).mean() <= allocation.TOLERANCE:
            return mixture, topic_word_counts
        previous_mixture = mixture
        mixture = prior + topic_word_counts.sum(axis=1)


def test_batched_inference_matches_per_document_inference(spark, monkeypatch):
    monkeypatch.setattr(allocation, "BLOCK_CELLS", 50)
    rng = random.Random(1)
    bags = [
        Counter(rng.choices(range(n % 3 * 8, n % 3 * 8 + 12), k=n % 40))
        for n in range(90)
    ]
    rows = [(doc_id, list(bag), list(bag.values())) for doc_id, bag in enumerate(bags)]
    documents = spark.createDataFrame(
        rows, "id int, words array<int>, counts array<int>"
    )
    prior, topic_word_weights = model = allocation.fit_lda(
        documents, 3, 28, passes=3, seed=1
    )

    expected_stats = np.zeros((3, 28))
    dominant_topics = dict.fromkeys(range(90))
    for doc_id, words, counts in (row for row in rows if row[1]):
        mixture, topic_word_counts = infer_topic_mixture(
            prior, topic_word_weights[:, words], np.array(counts)
        )
        expected_stats[:, words] += topic_word_counts
        dominant_topics[doc_id] = mixture.argmax()
    assert (
        collect_as_map(
            allocation.assign_dominant_topic(documents, model), "id", "topic_no"
        )
        == dominant_topics
    )

    (stats_batch,), actual_stats = allocation._compute_sufficient_stats(
        model, documents.toArrow().to_batches()
    ), np.zeros((3, 30))
    actual_stats.flat[stats_batch["cell"].to_numpy()] = stats_batch["credit"].to_numpy()
    assert (
        actual_stats[:, :28] == pytest.approx(expected_stats, abs=0.01)
        and actual_stats[0, -1] == 87
    )
    single_partition_model = allocation.fit_lda(
        documents.coalesce(1), 3, 28, passes=3, seed=1
    )
    assert single_partition_model[0] == pytest.approx(
        prior, abs=1e-3
    ) and single_partition_model[1] == pytest.approx(topic_word_weights, abs=1e-3)


def test_prior_update_converges_to_true_prior():
    true_prior = np.array([0.05, 0.3, 2.0])
    prior = np.full(3, 0.04)
    for _ in range(30):
        prior = allocation._update_prior(
            prior, digamma(true_prior) - digamma(true_prior.sum()), 1
        )
    assert prior == pytest.approx(true_prior, rel=1e-3)
