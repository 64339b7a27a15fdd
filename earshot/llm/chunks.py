"""Phrase counting with prefix-free parsing (Boucher, Gagie, Kuhnle and Manzini, WABI 2018).

A trigger is a window of words whose hash is a multiple of a modulus. Texts are split into content-defined chunks
that run from one trigger to the end of the next, so a repeated passage always produces the same chunks, and adjacent
chunks overlap by one window. The dictionary holds the distinct chunks and their frequencies. Phrases are counted once
per distinct chunk and weighted by its frequency, so duplicates and boilerplate only add parsing cost.

The window is one word shorter than the longest phrase. Every phrase is therefore fully contained in the chunk where
it starts before the final window, and is counted only in that chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    slice_batches,
    to_list_array,
    counts_to_run_ids,
    concat_ranges,
    find_run_starts,
    use_small_batches,
)
from earshot.llm.words import WHITE_SPACE_TRANSLATION, Words

# Regex for phrase boundaries, and the marker that replaces them in a chunk.
BREAKS, BREAK = r"[.,;:!?\x0A-\x0D]+", "."
UNKNOWN_LANGUAGE = "und"

MODULUS = 32

# Approximate amount of text whose phrases are held in memory at once, both before and after the shuffle.
COUNTED_BYTES = 4 << 20


def chunk_dictionary(
    docs: DataFrame, max_words: int = 3, modulus: int = MODULUS
) -> DataFrame:
    """Return each distinct ``chunk`` (about ``modulus`` words long) per ``lang``, with its ``frequency``."""
    if max_words < 2 or modulus < 1:
        raise ValueError("max_words must be at least 2, and modulus at least 1.")
    window = max_words - 1

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], WHITE_SPACE_TRANSLATION)
            is_start = (words.grams(window) % modulus == 0) | (
                words.left == words.counts[words.text]
            )
            starts = np.flatnonzero(is_start & (words.left > window))
            lengths = np.minimum(
                np.diff(starts, append=len(is_start)) + window, words.left[starts]
            )
            languages = batch["lang"].take(words.text[starts])
            yield pa.record_batch(
                {"lang": languages, "chunk": _phrases(words, starts, lengths)}
            )

    use_small_batches(docs.sparkSession)
    # Pad each text with a window of break markers so its last chunk needs no special handling.
    padded = F.concat(
        F.regexp_replace(F.col("text").cast("string"), BREAKS, f" {BREAK} "),
        F.lit(f" {BREAK}" * window),
    )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    chunks = docs.select(language.alias("lang"), padded.alias("text")).mapInArrow(
        split_into_chunks, "lang string, chunk string"
    )
    return chunks.groupBy("lang", "chunk").agg(F.count("*").alias("frequency"))


def count_phrases(
    dictionary: DataFrame, text_bytes: int, max_words: int = 3, min_count: int = 1
) -> DataFrame:
    """Return the exact ``count`` per ``lang`` of each ``phrase`` of up to ``max_words`` words.

    Phrases with fewer than ``min_count`` occurrences are dropped. The empty phrase holds the total word count.
    ``dictionary`` must be built with the same ``max_words``, and ``text_bytes`` is the size of its source text.

    Most phrases occur once, and a shuffle row would be several times larger than its phrase. Each task therefore
    pre-aggregates its phrases and emits one compressed row per hash bucket. The bucket count scales with the input
    to keep buckets small, and hashing the whole phrase avoids skew from frequent words. Phrases are compared as text.
    """
    buckets = text_bytes // COUNTED_BYTES + 1

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, COUNTED_BYTES):
            lang_starts = find_run_starts(
                batch["lang"].dictionary_encode().indices.to_numpy()
            )
            for start, end in pairwise([*lang_starts, len(batch)]):
                yield _serialise_phrase_buckets(batch[start:end], max_words, buckets)

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(_deserialise_phrase_buckets(batch))
            if (
                sum(table.nbytes for table in buffered)
                > 2 * buffered[0].nbytes + 16 * COUNTED_BYTES
            ):
                buffered = [_sum_phrase_counts(buffered)]
        frequent = _sum_phrase_counts(buffered).filter(pc.field("count") >= min_count)
        yield from frequent.add_column(
            0, "lang", pa.repeat(key[0], len(frequent))
        ).to_batches()

    return (
        dictionary.selectExpr("lang", "chunk AS text", "frequency")
        .sortWithinPartitions("lang")
        .mapInArrow(
            compute_partial_counts,
            "lang string, bucket long, phrases binary, counts binary",
        )
        .groupBy("lang", "bucket")
        .applyInArrow(merge_partial_counts, "lang string, phrase string, count long")
    )


def _phrases(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words.spelled(concat_ranges(starts, lengths)), lengths), " "
    )


def _distinct_phrases(
    words: Words, frequencies: np.ndarray, max_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each phrase length, yield one start position, the length, hash and weighted count per distinct phrase."""
    encoded = words.spelled(np.arange(len(words.text))).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    is_word = word_ids != encoded.dictionary.index(BREAK).as_py()

    # Equal phrases share an id. All start as the empty phrase, and each additional word refines the ids.
    starts = np.flatnonzero(is_word & (words.left >= max_words))
    phrase_ids = np.zeros_like(starts)
    for length in range(max_words + 1):
        if length:
            can_extend = is_word[starts + length - 1]
            starts = starts[can_extend]
            phrase_ids = (
                phrase_ids[can_extend] * len(encoded.dictionary)
                + word_ids[starts + length - 1]
            )
        order = np.argsort(phrase_ids)
        starts = starts[order]
        run_starts = find_run_starts(phrase_ids[order])
        phrase_ids = counts_to_run_ids(np.diff(run_starts, append=len(starts)))
        positions = starts[run_starts]
        hashes = words.grams(length)[positions] if length else np.zeros_like(positions)
        yield positions, np.full(len(positions), length), hashes, np.add.reduceat(
            frequencies[words.text[starts]], run_starts
        )


def _serialise_phrase_buckets(
    chunks: pa.RecordBatch, max_words: int, buckets: int
) -> pa.RecordBatch:
    """Serialise the phrases and weighted counts of one language's chunks into one compressed row per bucket."""
    words = Words(chunks["text"], WHITE_SPACE_TRANSLATION)
    by_length = _distinct_phrases(words, chunks["frequency"].to_numpy(), max_words)
    starts, lengths, hashes, counts = map(np.concatenate, zip(*by_length))
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = find_run_starts(bucket_ids[order])
    phrases = to_list_array(
        _phrases(words, starts[order], lengths[order]),
        np.diff(bucket_starts, append=len(order)),
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "lang": pa.repeat(chunks["lang"][0], len(bucket_starts)),
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int64),
            "phrases": pa.array(
                [
                    compress(payload.as_buffer())
                    for payload in pc.binary_join(phrases, BREAK)
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                map(compress, np.split(counts[order], bucket_starts)[1:]), pa.binary()
            ),
        }
    )


def _deserialise_phrase_buckets(batch: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    phrases, counts = (
        list(map(decompress, batch[name].to_pylist())) for name in ("phrases", "counts")
    )
    phrases = pc.split_pattern(
        pa.array(phrases, pa.binary()).view(pa.string()), BREAK
    ).flatten()
    return pa.table(
        {"phrase": phrases, "count": np.frombuffer(b"".join(counts), np.int64)}
    )


def _sum_phrase_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})
