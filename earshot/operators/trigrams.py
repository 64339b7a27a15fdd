"""Inverted index from byte trigrams to the rows that contain them, for substring search.

Rows are numbered, and each posting is a bitmask over a block of 64 rows. A text can contain a term only if it contains
all of the term's trigrams, so intersecting a few postings yields the candidate blocks. Matches are then verified
against the text.

The index is built per partition, without a shuffle. Each task emits segments with one row per trigram, sorted by
trigram, so that Parquet can skip the pages of all other trigrams.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 64
SEGMENT_POSTINGS = 1 << 21

# Queries use only a term's MAX_QUERY_TRIGRAMS rarest trigrams. Above MAX_BLOCKS candidates, a full scan is cheaper.
MAX_QUERY_TRIGRAMS = 6
MAX_BLOCKS = 20_000
MAX_RANGES = 128


def build_postings(rows: DataFrame, text: Column) -> DataFrame:
    """Build posting lists: for each ``trigram`` in a segment, the count of matching ``rows`` and their block ``masks``.

    Each mask sets the ``bit`` of every matching row. Its ``block`` is delta-encoded in ``gaps``. The index is smallest
    when the input is sorted; otherwise a block has several masks, which are ORed together.
    """
    texts = rows.select(
        "block", "bit", evaluate_once(text.cast("binary")).alias("bytes")
    ).filter("length(bytes) >= 3")
    return texts.mapInArrow(
        _iter_segments, "trigram binary, rows long, gaps array<long>, masks array<long>"
    )


def trigram_counts(index: DataFrame) -> DataFrame:
    """Count the ``rows`` containing each trigram. There are at most 2 ** 24 trigrams, regardless of the input."""
    return index.groupBy("trigram").agg(F.sum("rows").alias("rows"))


def find_candidate_blocks(
    index: DataFrame, counts: DataFrame, term: str
) -> list[int] | None:
    """Return the blocks that may contain ``term``, or None if it is too short or too common to use the index."""
    term_bytes = term.encode()
    trigrams = {term_bytes[i : i + 3] for i in range(len(term_bytes) - 2)}
    if not trigrams:
        return None
    frequencies = (
        counts.filter(F.col("trigram").isin(trigrams))
        .select("rows", "trigram")
        .collect()
    )
    if len(frequencies) < len(trigrams):
        return []
    rarest = [trigram for _, trigram in sorted(frequencies)[:MAX_QUERY_TRIGRAMS]]
    mask_exprs = [
        f"bit_or(if(trigram = X'{trigram.hex()}', mask, 0))" for trigram in rarest
    ]
    candidates = (
        _explode_postings_by_block(index.filter(F.col("trigram").isin(rarest)))
        .groupBy("block")
        .agg(F.expr(f"{' & '.join(mask_exprs)} AS mask"))
        .filter("mask != 0")
    )
    blocks = [block for (block,) in candidates.select("block").take(MAX_BLOCKS + 1)]
    return blocks if len(blocks) <= MAX_BLOCKS else None


def block_predicate(blocks: list[int]) -> Column:
    """Build a predicate that selects the rows in ``blocks`` and can be pushed down to Parquet.

    A long IN list prunes row groups but not pages, so range predicates are added too, split at the largest gaps.
    """
    if not blocks:
        return F.lit(False)
    blocks = sorted(blocks)
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1] - blocks[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(blocks)]
    ranges = [
        f"block >= {blocks[start]}L AND block <= {blocks[end - 1]}L"
        for start, end in pairwise(boundaries)
    ]
    return F.expr(
        f"block IN ({', '.join(f'{block}L' for block in blocks)}) AND ({' OR '.join(ranges)})"
    )


def _explode_postings_by_block(index: DataFrame) -> DataFrame:
    """Explode postings to one row per ``trigram``, ``block`` and ``mask``. Legacy indexes already have this schema."""
    if "block" in index.columns:
        return index

    @F.arrow_udf("array<long>")
    def delta_decode(gap_lists: pa.Array) -> pa.Array:
        return pa.array(
            [np.cumsum(gaps) for gaps in gap_lists.to_numpy(zero_copy_only=False)],
            pa.list_(pa.int64()),
        )

    decoded = index.withColumn("blocks", delta_decode("gaps"))
    return decoded.selectExpr(
        "trigram", "inline(arrays_zip(blocks, masks)) AS (block, mask)"
    )


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, posting_count = [], 0
    for batch in batches:
        for postings in _iter_block_postings(batch):
            buffer.append(postings)
            posting_count += len(postings[0])
            if posting_count >= SEGMENT_POSTINGS:
                yield _build_segment(buffer)
                buffer, posting_count = [], 0
    if buffer:
        yield _build_segment(buffer)


def _iter_block_postings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of integer-encoded trigrams, blocks, row counts and masks per run of same-block rows."""
    blocks = batch["block"].to_numpy()
    bits = batch["bit"].to_numpy().astype(np.uint8)
    for start, end in pairwise([*_find_run_starts(blocks), len(batch)]):
        texts = batch["bytes"][start:end].to_numpy(zero_copy_only=False)
        text_bytes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
        bit = np.repeat(bits[start:end], [len(text) for text in texts])
        packed = (
            text_bytes[:-2] << 22
            | text_bytes[1:-1] << 14
            | text_bytes[2:] << 6
            | bit[2:]
        )[bit[:-2] == bit[2:]]
        packed.sort()
        packed = packed[_find_run_starts(packed)]
        run_starts = _find_run_starts(packed >> 6)
        masks = np.bitwise_or.reduceat(1 << (packed & 63).astype(np.int64), run_starts)
        row_counts = np.diff(run_starts, append=len(packed)).astype(np.uint8)
        yield packed[run_starts] >> 6, np.full(
            len(run_starts), blocks[start], np.int64
        ), row_counts, masks


def _build_segment(block_postings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    order = np.concatenate([postings[0] for postings in block_postings]).argsort(
        kind="stable"
    )
    trigrams, blocks, row_counts, masks = (
        np.concatenate(column)[order] for column in zip(*block_postings)
    )
    run_starts = _find_run_starts(trigrams)
    gaps = np.diff(blocks, prepend=0)
    gaps[run_starts] = blocks[run_starts]
    offsets = np.append(run_starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "trigram": [
                trigram.to_bytes(3) for trigram in trigrams[run_starts].tolist()
            ],
            "rows": np.add.reduceat(row_counts, run_starts, dtype=np.int64),
            "gaps": pa.ListArray.from_arrays(offsets, gaps),
            "masks": pa.ListArray.from_arrays(offsets, masks),
        }
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
