"""Toxicity scoring with k-nearest neighbours (kNN) over labelled examples.

Documents are TF-IDF vectors over the vocabulary of the examples. With TF-IDF alone, the nearest neighbours would just
be examples on the same topic, so words and word prefixes associated with toxic labels are boosted (supervised term
weighting: Debole and Sebastiani, SAC 2003). The exact nearest neighbours by cosine similarity vote, weighted by their
squared similarity, and the vote is calibrated on leave-one-out predictions for the examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.batches import (
    slice_batches,
    to_list_array,
    counts_to_run_ids,
    concat_ranges,
    release_memory,
    use_small_batches,
)
from earshot.llm.block_max import BlockMaxIndex, Hits, Vectors
from earshot.llm.columns import select_id_and_text, row_key, exclude_keys
from earshot.llm.terms import (
    Vocabulary,
    compute_document_frequencies,
    count_terms_by_label,
    with_text_profile,
    build_unit_vectors,
)
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import written

THRESHOLD = 0.5

# Priors: a discriminative term is this many times as common in toxic texts as in clean ones,
# and one in this many terms is discriminative.
TELLING_LIFT, TELLING_RARITY = 400, 1_000

# Weight of a clean pseudo-vote added to every vote, so that a few distant neighbours cannot decide the result.
VOTE_SMOOTHING = 1.0

# Keep the calibration finite when all votes are equal, and monotonically increasing even with very few examples.
RIDGE, MIN_SLOPE = 1e-3, 1.0

_EVIDENCE_SCHEMA = "evidence array<struct<doc_id long, toxic boolean, cosine double>>"


@dataclass(frozen=True)
class Settings:
    """Limits on the size of the model. Only the model is broadcast; document frequencies cover the whole corpus.

    Term weights are fitted on a deterministic sample of at most ``max_examples`` labelled documents. These are indexed
    for kNN search up to a total of ``max_postings`` postings (distinct words per example). Each indexed word is
    weighted by its IDF. Words and prefixes get up to ``boost`` times their IDF in extra weight, in proportion to the
    probability that they are discriminative.
    """

    neighbours: int = 15
    max_examples: int = 40_000
    max_postings: int = 2_000_000
    boost: int = 30


class _Model(NamedTuple):
    """Fitted kNN model. The three rows of ``weights`` are for unseen texts and left-out clean and toxic examples."""

    hashes: np.ndarray
    weights: np.ndarray
    index: tuple
    ids: np.ndarray
    toxic: np.ndarray


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the kNN ``vote`` and its ``evidence`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Labels with nulls or no matching document are ignored, and an id
    with conflicting labels is treated as toxic. Each row is scored on its full text alone, regardless of length,
    including duplicate rows and rows with a null id. Any text that shares a word with an example gets its nearest
    neighbours as evidence, with ties broken deterministically. A null or empty text has no evidence and gets the
    lowest score. Unless the examples include both classes, every score is 0. Empty input returns no rows. Other
    columns are ignored.
    """
    return _score_documents(docs, labels, settings).select(
        "key.doc_id", "score", "vote", "evidence"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows of ``docs`` whose ``score_toxicity`` score is below ``THRESHOLD``, keeping all columns."""
    return exclude_keys(
        docs,
        written(
            _score_documents(docs, labels, settings)
            .filter(F.col("score") >= THRESHOLD)
            .select("key")
        ),
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def _score_documents(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs).select(row_key().alias("key"), "text")
    examples = _sample_examples(docs, labels, settings)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(_fit_model(texts, examples, settings.boost))
    )
    release_memory()
    indexed_examples = examples.filter("indexed").select("key", "text", "toxic")
    slope, intercept = _fit_platt_scaling(
        _with_knn_votes(indexed_examples, broadcast_model, settings.neighbours)
    )
    score = 1 / (1 + F.exp(-(slope * F.col("vote") + intercept)))
    return _with_knn_votes(texts, broadcast_model, settings.neighbours).withColumn(
        "score", score
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Sample labelled documents, returning their ``key``, ``text``, text profile, ``toxic`` and ``indexed`` columns.

    Deduplicates by label and minimum shingle hash, so the words of a widely copied text do not all look discriminative.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = written(
        valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    )
    matched_labels = join_lookup(
        select_id_and_text(docs).select("doc_id"),
        valid_labels,
        ["doc_id"],
        ["doc_id"],
        "inner",
    )
    sampled_labels = (
        matched_labels.distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_examples)
    )

    labelled_docs = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    labelled_docs = labelled_docs.agg(F.max("text").alias("text")).select(
        row_key().alias("key"), "text", "toxic"
    )
    labelled_docs = written(with_text_profile(labelled_docs))
    cumulative_window = Window.orderBy(F.xxhash64("key.version"), "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    deduplicated_keys = (
        labelled_docs.groupBy("toxic", "lowest_shingle")
        .agg(
            F.min("key").alias("key"), F.min_by("n_distinct", "key").alias("n_distinct")
        )
        .select(
            "key",
            (
                F.sum("n_distinct").over(cumulative_window) <= settings.max_postings
            ).alias("indexed"),
        )
    )
    return labelled_docs.join(F.broadcast(written(deduplicated_keys)), "key")


def _fit_model(texts: DataFrame, examples: DataFrame, boost: int) -> _Model:
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    log_normaliser = float(
        np.log(1 + (TELLING_LIFT - 1) * n_toxic / max(n_toxic + n_clean, 1))
    )

    def idf_multiplier(toxic_count: Column, clean_count: Column) -> Column:
        log_odds = (
            toxic_count * np.log(TELLING_LIFT)
            - (toxic_count + clean_count) * log_normaliser
            - np.log(TELLING_RARITY)
        )
        return F.col("is_word").cast("int") + F.floor(
            boost / (1 + F.exp(-log_odds)) + 0.5
        )

    toxic_count = F.col("bad")
    clean_count = F.col("good")
    multipliers = {
        "unseen": idf_multiplier(toxic_count, clean_count),
        "clean": idf_multiplier(toxic_count, clean_count - 1),
        "toxic": idf_multiplier(toxic_count - 1, clean_count),
    }
    weighted_terms = (
        count_terms_by_label(examples).withColumns(multipliers).filter("unseen > 0")
    )
    terms = weighted_terms.select("term", *multipliers).toArrow().sort_by("term")
    hashes = terms["term"].to_numpy()
    broadcast_hashes = texts.sparkSession.sparkContext.broadcast(hashes)
    idf = (
        np.log(
            (1 + texts.count())
            / (1 + compute_document_frequencies(texts, broadcast_hashes))
        )
        + 1
    )
    weights = np.stack([terms[name].to_numpy() * idf for name in multipliers])
    return _Model(
        hashes,
        weights,
        *_build_index(examples.filter("indexed"), broadcast_hashes, weights[0]),
    )


def _build_index(
    examples: DataFrame, broadcast_hashes: Broadcast, weights: np.ndarray
) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Return the examples' index, ids and labels, sorted by label and most frequent word so similar ones share a block."""

    def vectorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(broadcast_hashes.value)
        for batch in slice_batches(batches):
            counts = vocabulary.counts(batch["text"])
            vectors = build_unit_vectors(counts, weights[counts.term])
            sizes = np.bincount(counts.row, minlength=len(batch))
            vector_columns = {
                "terms": to_list_array(vectors.term.astype(np.int32), sizes),
                "weights": to_list_array(vectors.weight, sizes),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in sort_keys}, **vector_columns}
            )

    sort_keys = ["toxic", "commonest", "doc_id"]
    schema = "toxic boolean, commonest long, doc_id long, terms array<int>, weights array<float>"
    table = (
        examples.select("toxic", "commonest", "key.doc_id", "text")
        .mapInArrow(vectorise_partition, schema)
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    is_toxic, _, ids, terms, term_weights = (
        column.combine_chunks() for column in table.columns
    )
    rows = counts_to_run_ids(terms.value_lengths().to_numpy()).astype(np.int32)
    release_memory()
    vectors = Vectors(
        len(table), rows, terms.flatten().to_numpy(), term_weights.flatten().to_numpy()
    )
    return (
        tuple(BlockMaxIndex.build(vectors, len(weights))),
        ids.to_numpy(),
        is_toxic.to_numpy(zero_copy_only=False),
    )


def _with_knn_votes(texts: DataFrame, broadcast_model: Broadcast, k: int) -> DataFrame:
    """Replace ``text`` with its ``k`` nearest examples (``evidence``) and their weighted toxic fraction (``vote``).

    If ``texts`` has a ``toxic`` column, its rows are treated as training examples and scored leave-one-out.
    """
    leave_one_out = "toxic" in texts.columns

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _Model(*broadcast_model.value)
        vocabulary = Vocabulary(model.hashes)
        index = BlockMaxIndex(*model.index)
        for batch in slice_batches(batches):
            counts = vocabulary.counts(batch["text"])
            weight_row = (
                1 + batch["toxic"].to_numpy(zero_copy_only=False)[counts.row]
                if leave_one_out
                else 0
            )
            hits = index.nearest(
                build_unit_vectors(counts, model.weights[weight_row, counts.term]),
                k + leave_one_out,
            )
            if leave_one_out:
                non_self_hits = np.flatnonzero(
                    model.ids[hits.example]
                    != batch["key"].field("doc_id").to_numpy()[hits.row]
                )
                hits = Hits(
                    *(
                        column[
                            non_self_hits[
                                concat_ranges(0, np.bincount(hits.row[non_self_hits]))
                                < k
                            ]
                        ]
                        for column in hits
                    )
                )

            is_toxic, cosine = model.toxic[hits.example], np.minimum(hits.product, 1)
            toxic_votes, total_votes = (
                np.bincount(hits.row, votes, len(batch))
                for votes in (cosine**2 * is_toxic, cosine**2)
            )
            evidence = pa.record_batch(
                {"doc_id": model.ids[hits.example], "toxic": is_toxic, "cosine": cosine}
            )
            evidence = to_list_array(
                evidence.to_struct_array(), np.bincount(hits.row, minlength=len(batch))
            )
            result = batch.drop_columns("text").append_column(
                "vote", pa.array(toxic_votes / (total_votes + VOTE_SMOOTHING))
            )
            yield result.append_column("evidence", evidence)

    return texts.mapInArrow(
        score_partition,
        f"{texts.drop('text').schema.toDDL()}, vote double, {_EVIDENCE_SCHEMA}",
    )


def _fit_platt_scaling(labelled_votes: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling from vote to probability with Newton's method, and return the slope and intercept.

    A text with no toxic votes always scores below ``THRESHOLD``.
    """
    table = (
        labelled_votes.select("vote", "toxic")
        .toArrow()
        .sort_by([("vote", "ascending"), ("toxic", "ascending")])
    )
    votes = table["vote"].to_numpy()
    is_toxic = table["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return 0.0, -np.inf
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + RIDGE * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + RIDGE * coefficients
        )
    return max(float(coefficients[0]), MIN_SLOPE), min(float(coefficients[1]), -RIDGE)
