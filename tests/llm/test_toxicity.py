"""Tests for exact k-NN search and toxicity classification of held-out documents. The insults are made-up words."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from earshot.llm import queries, toxicity
from earshot.llm.block_max import BLOCK_SIZE, BlockMaxIndex, Vectors
from tests.llm.corpus import (
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["grobnak", "snerdle", "vorpish"]


def to_sparse_vectors(matrix):
    return Vectors(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


def build_index(matrix):
    return BlockMaxIndex.build(to_sparse_vectors(matrix), matrix.shape[1])


@pytest.mark.parametrize(
    ("examples", "k"),
    [(0, 3), (5, 10), (3_000, 1), (3_000, 15), (3_000, BLOCK_SIZE + 1)],
)
def test_index_returns_nearest_neighbours_with_stable_tie_breaking(examples, k):
    rng = np.random.default_rng(1)
    densities = np.geomspace(0.005, 0.3, 40)
    matrix, query_matrix = (
        rng.integers(1, 5, (n, 40)) * (rng.random((n, 40)) < densities) / 4
        for n in (examples, 100)
    )
    expected = [
        (query_idx, example_idx, dot_products[example_idx])
        for query_idx, dot_products in enumerate(query_matrix @ matrix.T)
        for example_idx in np.argsort(-dot_products, kind="stable")[:k]
        if dot_products[example_idx] > 0
    ]
    assert (
        list(zip(*build_index(matrix).nearest(to_sparse_vectors(query_matrix), k)))
        == expected
    )


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    matrix = np.full((100 * BLOCK_SIZE, 1), 0.1)
    scanned_blocks = []
    original_products = BlockMaxIndex._products
    matrix[5_000] = 1
    monkeypatch.setattr(
        BlockMaxIndex,
        "_products",
        lambda *args: scanned_blocks.append(args[1]) or original_products(*args),
    )
    assert build_index(matrix).nearest(
        to_sparse_vectors(np.ones((1, 1))), 1
    ).example.tolist() == [5_000]
    assert scanned_blocks == [5_000 // BLOCK_SIZE]


def create_labels_df(spark, rows):
    labels = table(spark, rows, LABELS_SCHEMA)
    return labels.withColumn("toxic", labels.label)


@pytest.fixture(scope="module")
def planted():
    """Return document and label rows. Every fifth text has insults; only the first 300 are labelled."""
    rng = random.Random(1)
    texts = [
        generate_words(rng, 60, 300)
        + rng.choices(INSULTS, k=rng.randrange(1, 4) * (i % 5 == 0))
        for i in range(400)
    ]
    rows = with_edge_case_rows(map(" ".join, texts)) + [
        (None, "you GROBNAK!"),
        (301, "all grobnaks"),
    ]
    return rows, [(i, int(i % 5 == 0)) for i in range(300)] + [
        (None, 1),
        (302, None),
        (0, 0),
        (9_999, 1),
    ]


def contains_insult(text):
    return any(word in (text or "").lower() for word in INSULTS)


def test_scores_reflect_nearest_neighbour_labels(spark, planted):
    rows, labels = planted
    scored = toxicity.score_toxicity(
        table(spark, rows), create_labels_df(spark, labels)
    ).collect()
    assert in_order((row.doc_id, row.score >= 0.5) for row in scored) == in_order(
        (i, contains_insult(t)) for i, t in rows
    )
    assert all(0 < row.score < 0.05 or 0.9 < row.score < 1 for row in scored)

    evidence = next(row.evidence for row in scored if row.doc_id == 305)
    assert len(evidence) == 15 and all(
        neighbour.toxic and neighbour.doc_id % 5 == 0 and neighbour.doc_id < 300
        for neighbour in evidence
    )
    assert [neighbour.cosine for neighbour in evidence] == sorted(
        (neighbour.cosine for neighbour in evidence), reverse=True
    )


def test_size_limited_model_drops_only_toxic_rows(spark, planted):
    rows, labels = planted
    docs = table(spark, rows)
    filtered = toxicity.drop_toxic(
        docs,
        create_labels_df(spark, labels),
        toxicity.Settings(max_examples=200, max_postings=6_000),
    )
    assert filtered.columns == docs.columns
    assert collect_sorted_tuples(filtered, "doc_id", "text") == in_order(
        row for row in rows if not contains_insult(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, "grobnak"), (2, None)]])
def test_scores_are_zero_without_labels(spark, rows):
    scored = toxicity.score_toxicity(table(spark, rows), create_labels_df(spark, []))
    assert collect_sorted_tuples(scored, "doc_id", "score", "evidence") == [
        (doc_id, 0.0, []) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_scores_are_zero_with_single_class_labels(spark, label):
    docs = table(spark, [(1, "you grobnak"), (2, "you there"), (3, "")])
    scored = toxicity.score_toxicity(docs, create_labels_df(spark, [(1, label)]))
    assert collect_sorted_tuples(scored, "doc_id", "score", "evidence.doc_id") == [
        (1, 0.0, [1]),
        (2, 0.0, [1]),
        (3, 0.0, []),
    ]


def test_neighbours_and_votes_match_dense_reference(spark, planted):
    texts = [text for _, text in planted[0][:400]]
    toxic = np.arange(300) % 5 == 0
    term_counts = [
        Counter(
            (word[:prefix_len] if prefix_len else word, prefix_len)
            for word in text.split()
            for prefix_len in (0, 4, 5, 6, 7, 8)
            if prefix_len <= len(word)
        )
        for text in texts
    ]
    terms = sorted(set().union(*term_counts[:300]))
    tf = np.array([[counts[term] for term in terms] for counts in term_counts])
    toxic_doc_freq = (tf[:300][toxic] > 0).sum(axis=0)
    labelled_doc_freq = (tf[:300] > 0).sum(axis=0)
    odds = (
        np.exp(
            toxic_doc_freq * math.log(400)
            - labelled_doc_freq * math.log(1 + 399 * toxic.mean())
        )
        / 1_000
    )
    term_weights = np.array([prefix_len == 0 for _, prefix_len in terms]) + np.floor(
        30 * odds / (1 + odds) + 0.5
    )
    idf = np.log(401 / (1 + (tf > 0).sum(axis=0))) + 1
    vectors = (tf > 0) * (1 + np.log(np.maximum(tf, 1))) * idf * term_weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    labels = create_labels_df(spark, enumerate(toxic.astype(int).tolist()))
    scored = (
        toxicity.score_toxicity(table(spark, enumerate(texts)), labels)
        .orderBy("vote")
        .collect()
    )
    assert len(scored) == 400 and [row.score for row in scored] == sorted(
        row.score for row in scored
    )
    for row in scored:
        cosines = vectors[:300] @ vectors[row.doc_id]
        expected_ids = np.argsort(-cosines)[:15]
        actual_ids = [neighbour.doc_id for neighbour in row.evidence]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            cosines[expected_ids], abs=1e-5
        )
        assert cosines[actual_ids] == pytest.approx(cosines[expected_ids], abs=1e-5)
        votes = cosines[expected_ids] ** 2
        assert row.vote == pytest.approx(
            votes[toxic[expected_ids]].sum() / (votes.sum() + 1), abs=1e-5
        )


def test_small_training_set_yields_evidence_and_distinct_scores(spark, data_root):
    scored = queries.toxicity_scores(spark, str(data_root / "sf0.001")).collect()
    assert (
        sum(bool(row.evidence) for row in scored) > 0.95 * len(scored)
        and len({row.score for row in scored}) > 20
    )


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled = scored.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    score, predicted, toxic = np.array(
        collect_sorted_tuples(labelled, "score", "predicted", "toxic")
    ).T
    assert toxic[predicted == 1].mean() >= 0.9 and predicted[toxic == 1].mean() >= 0.85
    assert (
        np.mean((score - toxic) ** 2) < 0.02 and abs(score.mean() - toxic.mean()) < 0.02
    )
