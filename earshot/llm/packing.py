"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into pieces according to the binary representation of its token count, and pieces of equal
length form a bucket. Each piece is its own sequence, so sequences never span documents or need padding: the trainer
samples each batch from a single bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.batches import slice_batches, counts_to_offsets, counts_to_run_ids
from earshot.llm.columns import select_id_and_text
from earshot.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Number of salt values per bucket. Each is numbered independently, so even the largest bucket spreads over all tasks.
LANES = 1 << 16


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence by applying ``decompose_documents`` and then ``assign_buckets``."""
    return assign_buckets(decompose_documents(docs, tokenizer_file, max_length, end_id))


def decompose_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of power-of-two length, longest first.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, encoded as little-endian unsigned
    32-bit integers. ``tokenizer_file`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.

    A null or empty text produces one piece containing ``end_id``, and a long text produces as many ``max_length``
    pieces as it can fill. Every row is packed, even if its ``doc_id`` is null or duplicated. Empty input returns no
    rows, and other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(Vocabulary.parse(path.read_text(encoding="utf-8")))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(*vocabulary.value))
        for batch in slice_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def assign_buckets(pieces: DataFrame) -> DataFrame:
    """Turn each piece into a sequence by adding ``bucket`` (log2 of length), ``sequence_id`` and ``offset`` (always 0).

    Ids are unique but not consecutive. They sort by bucket, then in a deterministic pseudorandom order within it.
    """
    piece_hash = F.xxhash64("doc_id", "start")
    salt = F.pmod(piece_hash, F.lit(LANES))
    bucket = F.bit_count(F.col("length") - 1)
    row_index = (
        F.row_number()
        .over(Window.partitionBy("length", salt).orderBy(piece_hash, *pieces.columns))
        .cast("long")
        - 1
    )
    sequence_id = F.shiftleft(bucket.cast("long"), 56) + row_index * LANES + salt
    return pieces.withColumns(
        {"sequence_id": sequence_id, "offset": F.lit(0).cast("long"), "bucket": bucket}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet directory, partitioned by bucket."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(path)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_sizes = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_tokens[:, None] // piece_sizes
    piece_counts[:, 1:] %= 2
    doc_idx = counts_to_run_ids(piece_counts.sum(axis=1))
    lengths = np.repeat(np.tile(piece_sizes, len(doc_tokens)), piece_counts.ravel())
    offsets = counts_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - counts_to_offsets(doc_tokens)[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )
