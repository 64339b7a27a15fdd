"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The word k-gram with the lowest hash in each sliding window is selected as its fingerprint. Identical windows
select the same k-gram, so a document and a benchmark item that share a window also share a fingerprint. After a join
on fingerprints, each match is expanded to its surrounding windows, which are then compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.llm.batches import (
    slice_batches,
    to_list_array,
    concat_ranges,
    find_run_starts,
)
from earshot.llm.columns import select_id_and_text, row_key, exclude_keys
from earshot.llm.words import PUNCTUATION_TRANSLATION, Words
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import written

# Each fingerprint is stored with the words of the consecutive windows that select it, and their start position.
_WINNOWED_SCHEMA = "n_words long, kept array<struct<fingerprint long, width long, start long, words array<string>>>"

# The bitmap filter uses a 64-bit cell per benchmark fingerprint, up to 32 MB. False positives increase as it fills.
MAX_FILTER_CELLS = 1 << 22

FingerprintFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 5
) -> DataFrame:
    """For each row of ``docs``, find the words in any run of ``window`` words shared with a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than
    ``window`` is one window. ``gram_size`` only affects performance: longer k-grams give more but rarer fingerprints.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (zero-based, end exclusive) and
    the sorted ``item_ids``. Texts that are null or have no words never match. Each document row is evaluated on its
    own text, even if its id is null or duplicated. Items with the same id are treated as one, and an item with a null
    id can match but is not listed. Long texts are never truncated. Empty ``docs`` returns no rows, and an empty
    benchmark produces no matches. Other columns are ignored.
    """
    benchmark_windows = _build_benchmark_windows(benchmark, window, gram_size)
    word_counts, matches = _find_matching_windows(
        docs, benchmark_windows, window, gram_size
    )
    return join_lookup(
        word_counts,
        _aggregate_overlaps(matches, benchmark_windows),
        ["key"],
        spread_by=["n_words"],
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_size: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap the benchmark, as defined by ``find_overlaps``. Preserves all columns."""
    _, matches = _find_matching_windows(
        docs, _build_benchmark_windows(benchmark, window, gram_size), window, gram_size
    )
    return exclude_keys(docs, written(matches.select("key").distinct()))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return the distinct windows of each benchmark ``item``, as ``passage`` and ``fingerprint``."""
    if min(window, gram_size) < 1:
        raise ValueError("window and gram must be at least 1.")
    items = _winnow(
        benchmark.select(F.col("item_id").alias("key"), F.col("text").cast("string")),
        range(1, window + 1),
        gram_size,
        lambda _, n_words, width: np.minimum(n_words, window) == width,
    )
    windows = _expand_to_windows(items.select("key", F.inline("kept")))
    return written(
        windows.selectExpr("key AS item", "fingerprint", "passage").distinct()
    )


def _find_matching_windows(
    docs: DataFrame, benchmark_windows: DataFrame, window: int, gram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document row's ``n_words`` and its windows found in ``benchmark_windows``, both by ``key``."""
    benchmark_fingerprints = written(
        benchmark_windows.select(
            "fingerprint", F.size(F.split("passage", " ")).alias("width")
        ).distinct()
    )
    widths, count = benchmark_fingerprints.agg(
        F.collect_set("width"), F.count("*")
    ).first()

    keyed = select_id_and_text(docs).select(row_key().alias("key"), "text")
    winnowed = written(
        _winnow(
            keyed,
            widths or [window],
            gram_size,
            _build_bitmap_filter(benchmark_fingerprints, count),
        )
    )
    candidates = join_lookup(
        winnowed.select("key", F.inline("kept")),
        benchmark_fingerprints.drop("width"),
        ["fingerprint"],
        ["key"],
        "semi",
    )
    passages = benchmark_windows.select("passage").distinct()
    return winnowed.drop("kept"), join_lookup(
        _expand_to_windows(candidates), passages, ["passage"], ["key"], "semi"
    )


def _aggregate_overlaps(matches: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Compute ``n_hit``, ``spans`` and ``item_ids`` for each ``key`` in ``matches``.

    A passage can repeat within a document and across items, so occurrences are aggregated first to limit join fan-out.
    """
    passages = written(
        matches.groupBy("key", "passage", "width").agg(
            F.collect_set("start").alias("starts")
        )
    )
    positions = F.expr(
        "flatten(transform(starts, start -> sequence(start, start + width - 1)))"
    )
    matched_words = passages.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(positions)))).alias(
            "hit"
        )
    )
    matched_items = join_lookup(
        passages.select("key", "passage"),
        benchmark_windows.drop("fingerprint"),
        ["passage"],
        ["key"],
        "inner",
    )
    overlaps = matched_words.join(
        matched_items.groupBy("key").agg(
            F.sort_array(F.collect_set("item")).alias("item_ids")
        ),
        "key",
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return written(
        overlaps.select("key", n_hit, _runs("hit").alias("spans"), "item_ids")
    )


def _winnow(
    texts: DataFrame,
    widths: Sequence[int],
    gram_size: int,
    predicate: FingerprintFilter,
) -> DataFrame:
    """Compute each text's ``n_words`` and its fingerprints (``kept``) for the given window ``widths``.

    ``predicate`` takes the fingerprints, the word counts of their texts and the width, and returns a mask to keep.
    """

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], PUNCTUATION_TRANSLATION)
            selected = np.concatenate(
                [
                    _compute_fingerprints(words, width, gram_size, predicate)
                    for width in widths
                ],
                axis=1,
            )
            fingerprint, width, start, length = selected[
                :, np.argsort(selected[2], kind="stable")
            ]
            text_idx = words.text[start]
            fields = {
                "fingerprint": fingerprint.copy(),
                "width": width.copy(),
                "start": start - words.offsets[text_idx],
                "words": to_list_array(
                    words.spelled(concat_ranges(start, length)), length
                ),
            }
            per_text = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(text_idx, minlength=len(batch)),
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.counts, "kept": per_text}
            )

    return texts.mapInArrow(
        winnow_batches,
        StructType([texts.schema["key"], *StructType.fromDDL(_WINNOWED_SCHEMA)]),
    )


def _compute_fingerprints(
    words: Words, width: int, gram_size: int, predicate: FingerprintFilter
) -> np.ndarray:
    """Return a four-row array: fingerprint, ``width``, and the start and word count of the windows that select it."""
    gram_hashes = words.grams(min(gram_size, width))
    min_hashes = gram_hashes.copy()
    for shift in range(1, width - gram_size + 1):
        np.minimum(min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift])
    window_starts = np.flatnonzero(words.left >= width)
    run_starts = find_run_starts(min_hashes[window_starts], words.text[window_starts])
    starts = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + width - 1
    mask = predicate(min_hashes[starts], words.counts[words.text[starts]], width)
    starts, lengths = starts[mask], lengths[mask]
    return np.stack([min_hashes[starts], np.full(len(starts), width), starts, lengths])


def _build_bitmap_filter(fingerprints: DataFrame, count: int) -> FingerprintFilter:
    """Build a size-bounded broadcast bitmap that filters out most non-matching fingerprints before the join."""
    mask = min(max(1 << count.bit_length(), 1 << 16), MAX_FILTER_CELLS) - 1
    cell_bits = fingerprints.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {mask} AS cell")
    )
    cell_bits = cell_bits.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    cells = np.zeros(mask + 1, np.int64)
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    bitmap = fingerprints.sparkSession.sparkContext.broadcast(cells)
    return (
        lambda hashes, *_: (bitmap.value[(hashes >> 6) & mask] >> (hashes & 63)) & 1
        == 1
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows that select it, with the window text as ``passage``."""
    passages = "transform(sequence(1, size(words) - width + 1), at -> array_join(slice(words, at, width), ' '))"
    exploded = fingerprints.selectExpr("*", f"posexplode({passages}) AS (at, passage)")
    return exploded.selectExpr(
        "key", "fingerprint", "width", "start + at AS start", "passage"
    )


def _runs(positions: str) -> Column:
    """Collapse sorted, distinct positions into spans of consecutive positions."""
    starts = (
        f"filter({positions}, (word, at) -> NOT get({positions}, at - 1) <=> word - 1)"
    )
    inclusive_ends = (
        f"filter({positions}, (word, at) -> NOT get({positions}, at + 1) <=> word + 1)"
    )
    return F.expr(
        f"zip_with({starts}, {inclusive_ends}, (start, last) -> named_struct('start', start, 'end', last + 1))"
    )
