"""TF-IDF vectorisation of texts. Terms are words and word prefixes, identified by 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import slice_batches, find_run_starts
from earshot.llm.block_max import Vectors
from earshot.llm.words import PUNCTUATION_TRANSLATION, Words

# Word prefixes of these byte lengths are also terms, so that different inflections of a word can match.
PREFIX_BYTES = (4, 5, 6, 7, 8)

# Unit vector entries are quantised to multiples of this, so dot products are exact regardless of summation order.
QUANTISATION_STEP = 2.0**-24

# The low bits of a hash select a hash table slot holding its term id. Only collisions need a binary search.
_TABLE_MASK = (1 << 22) - 1
_VACANT = -1
_SHARED = -2


class Vocabulary:
    """Maps the terms in texts to term ids, which are their positions in the sorted ``hashes`` array."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._slots = np.full(_TABLE_MASK + 1, _VACANT, np.int32)
        slots, first_term_ids, slot_counts = np.unique(
            hashes & _TABLE_MASK, return_index=True, return_counts=True
        )
        self._slots[slots] = np.where(slot_counts == 1, first_term_ids, _SHARED)

    def counts(self, texts: pa.Array) -> Vectors:
        """Return the term frequencies of each text as sparse vectors."""
        flat_indices = []
        n_terms = max(len(self._hashes), 1)
        for hashes, rows in _hash_terms(Words(texts, PUNCTUATION_TRANSLATION)):
            term_ids = self._slots[hashes & _TABLE_MASK]
            term_ids = term_ids[candidates := np.flatnonzero(term_ids != _VACANT)]
            collisions = np.flatnonzero(term_ids == _SHARED)
            term_ids[collisions] = (
                self._hashes.searchsorted(hashes[candidates[collisions]]) % n_terms
            )
            flat_indices.append(
                (rows[candidates] * n_terms + term_ids)[
                    self._hashes[term_ids] == hashes[candidates]
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return Vectors(len(texts), *np.divmod(flat_indices, n_terms), counts)


def build_unit_vectors(counts: Vectors, weights: np.ndarray) -> Vectors:
    """Multiply log term frequencies by per-entry ``weights`` and L2-normalise. Zero-weight entries are dropped."""
    rows, term_ids, term_freqs, weights = (
        column[weights > 0] for column in (*counts[1:], weights)
    )
    values = (1 + np.log(term_freqs)) * weights
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    return Vectors(
        counts.count,
        rows,
        term_ids,
        (np.ceil(values / QUANTISATION_STEP) * QUANTISATION_STEP).astype(np.float32),
    )


def compute_document_frequencies(
    texts: DataFrame, broadcast_hashes: Broadcast
) -> np.ndarray:
    """Return the number of ``texts`` that contain each term in a broadcast array of term hashes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(broadcast_hashes.value)
        doc_counts = np.zeros(len(broadcast_hashes.value), np.int64)
        for batch in slice_batches(batches):
            np.add.at(doc_counts, vocabulary.counts(batch["text"]).term, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(len(broadcast_hashes.value))
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Count all toxic (``bad``) and clean (``good``) examples containing each ``term`` of the ``indexed`` examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 << 20):
            words = Words(batch["text"], PUNCTUATION_TRANSLATION)
            is_toxic, is_indexed = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("toxic", "indexed")
            )
            for term_type, (hashes, rows) in enumerate(_hash_terms(words)):
                unique_hashes, term_ids, rows, _ = _count_term_frequencies(
                    hashes, rows, len(batch)
                )
                masks = {"bad": is_toxic, "good": ~is_toxic, "indexed": is_indexed}
                doc_counts = {
                    name: np.bincount(
                        term_ids[mask[rows]], minlength=len(unique_hashes)
                    )
                    for name, mask in masks.items()
                }
                yield pa.record_batch(
                    {
                        "term": unique_hashes,
                        "is_word": np.full(len(unique_hashes), term_type == 0),
                        **doc_counts,
                    }
                )

    return (
        examples.select("text", "toxic", "indexed")
        .mapInArrow(
            count_partition,
            "term long, is_word boolean, bad long, good long, indexed long",
        )
        .groupBy("term")
        .agg(
            F.bool_or("is_word").alias("is_word"),
            *[F.sum(name).alias(name) for name in ("bad", "good", "indexed")],
        )
        .filter("indexed > 0")
    )


def with_text_profile(texts: DataFrame) -> DataFrame:
    """Add each text's distinct word count, most frequent word hash and minimum five-word shingle hash."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], PUNCTUATION_TRANSLATION)
            unique_hashes, term_ids, rows, counts = _count_term_frequencies(
                *next(_hash_terms(words)), len(batch)
            )
            order = np.lexsort((unique_hashes[term_ids], -counts, rows))
            top_word_hashes, min_shingle_hashes = np.zeros((2, len(batch)), np.int64)
            top_word_hashes[words.counts > 0] = unique_hashes[
                term_ids[order[find_run_starts(rows[order])]]
            ]
            min_shingle_hashes[words.counts > 0] = np.minimum.reduceat(
                words.grams(5), find_run_starts(words.text)
            )
            profile_arrays = [
                np.bincount(rows, minlength=len(batch)),
                top_word_hashes,
                min_shingle_hashes,
            ]
            yield pa.record_batch(
                [*batch.columns, *profile_arrays],
                [*batch.column_names, *profile_columns],
            )

    profile_columns = ["n_distinct", "commonest", "lowest_shingle"]
    return texts.mapInArrow(
        profile_partition,
        ", ".join(
            [texts.schema.toDDL(), *(f"{name} long" for name in profile_columns)]
        ),
    )


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and their row indices, first for whole words and then for each prefix length."""
    yield words.hashes().view(np.int64), words.text
    for prefix_length in PREFIX_BYTES:
        long_enough, hashes = words.beginnings(prefix_length)
        yield hashes.view(np.int64), words.text[long_enough]


def _count_term_frequencies(
    hashes: np.ndarray, rows: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the unique hashes, followed by the hash index, row index and count of each (hash, text) pair."""
    encoded = pa.array(hashes).dictionary_encode()
    flat_indices, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * n_texts + rows, return_counts=True
    )
    return encoded.dictionary.to_numpy(), *np.divmod(flat_indices, n_texts), counts
