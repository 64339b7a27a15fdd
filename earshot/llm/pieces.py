"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A text starts as one symbol per character. Every adjacent pair that forms a vocabulary piece is pushed onto a priority
queue ordered by that piece's score. The best pair is merged, with ties going to the leftmost, and its two new adjacent
pairs are queued (Kudo and Richardson, EMNLP 2018). A merge cannot span two bytes that are never adjacent in any piece,
so texts are split into runs at those boundaries and each task merges each distinct run only once.

Neither encoding nor decoding shuffles. Both validate every Arrow batch against the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from earshot.functions.arrays import evaluate_once
from earshot.llm.batches import (
    slice_batches,
    concat_bytes,
    to_list_array,
    use_small_batches,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits of the per-task LRU cache of token ids: the number of runs, and the maximum size of a cached run.
CACHED_RUNS, CACHED_RUN_BYTES = 500_000, 64

# Validation covers every newly merged run, plus every Nth full text in a batch.
VALIDATION_STRIDE = 16

# The character that represents a space within a piece.
SPACE_MARKER = "\u2581"

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_file: str | None = None, check: bool = True
) -> DataFrame:
    """Add an ``ids`` column: the BOS id, the token ids of ``text`` and the EOS id, packed as little-endian uint32.

    ``model_file`` defaults to the 32k vocabulary in ``$TOKENIZER_DIR``. With ``check``, every merged run and a sample
    of full texts from each batch are also encoded by the reference library. Any mismatch fails the job, as happens
    with a unigram model or one with user-defined pieces.

    Null or empty text yields only the BOS and EOS ids, and long text is never truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. Other columns are preserved; an existing ``ids`` column
    is replaced.
    """
    encode_udf = _make_batch_udf(
        docs, model_file, SentencePieceModel.encode, check, "binary"
    )
    return docs.withColumn(
        "ids", evaluate_once(encode_udf(F.col("text").cast("string")))
    )


def decode(
    df: DataFrame, model_file: str | None = None, check: bool = True
) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``. It equals the original text, except U+2581 becomes a space.

    Control ids produce no output, and each byte piece that is not part of a valid character decodes to U+FFFD. Null or
    empty ``ids`` yield an empty string. An out-of-vocabulary id fails the job, as does, with ``check``, any mismatch
    with the reference library. Rows and columns are preserved as in ``encode``.
    """
    decode_udf = _make_batch_udf(
        df, model_file, SentencePieceModel.decode, check, "string"
    )
    return df.withColumn("decoded", evaluate_once(decode_udf("ids")))


def _make_batch_udf(
    df: DataFrame,
    model_file: str | None,
    method: Callable,
    check: bool,
    return_type: str,
) -> Callable:
    use_small_batches(df.sparkSession)
    proto = Path(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    broadcast_proto = df.sparkSession.sparkContext.broadcast(proto)

    @F.arrow_udf(return_type)
    def sentence_pieces(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceModel(broadcast_proto.value)
        for batch in slice_batches(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield method(model, batch["text"], check)

    return sentence_pieces


class SentencePieceModel:
    """A SentencePiece tokenizer for Arrow arrays. Only normalisation is delegated to the library."""

    def __init__(self, proto: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=proto)
        vocab_ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(vocab_ids)
        self._byte_ids = {
            int(pieces[id_][1:-1], 16): id_
            for id_ in vocab_ids
            if processor.is_byte(id_)
        }
        if len(self._byte_ids) < 256 or min(processor.bos_id(), processor.eos_id()) < 0:
            raise ValueError("The model needs byte fallback, a begin id and an end id.")

        self._is_control = np.array(processor.is_control(vocab_ids))
        special_ids = {
            processor.unk_id(),
            *self._byte_ids.values(),
            *np.flatnonzero(self._is_control),
        }
        self._ids = {pieces[id_]: id_ for id_ in vocab_ids if id_ not in special_ids}
        self._costs = {
            piece: -processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        self._may_merge = _build_byte_adjacency(self._ids)
        self._remembered_ids = lru_cache(CACHED_RUNS)(self._ids_of_run)
        self._newly_merged: list[bytes] = []

        bytes_by_id = {
            id_: piece.replace(SPACE_MARKER, " ").encode()
            for piece, id_ in self._ids.items()
        }
        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in self._byte_ids.items()}
        bytes_by_id[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        forms = [bytes_by_id.get(id_, b"") for id_ in vocab_ids]
        # A text's first piece drops the leading space added by normalisation. These variants go after the regular forms.
        has_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        initial_forms = [
            form[has_prefix and piece.startswith(SPACE_MARKER) :]
            for piece, form in zip(pieces, forms)
        ]
        self._spellings = pa.array(forms + initial_forms, pa.binary())
        self._continues = np.isin(
            vocab_ids, [self._byte_ids[byte] for byte in range(0x80, 0xC0)]
        )

    def encode(self, texts: pa.Array, check: bool = True) -> pa.Array:
        """Encode each text as packed token ids."""
        strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
        self._newly_merged.clear()
        ids = self._encoded(strings)
        if check:
            samples = [
                b"\n".join(self._newly_merged).decode(),
                *strings[::VALIDATION_STRIDE],
            ]
            expected = self._library.encode(
                samples, add_bos=True, add_eos=True, num_threads=1
            )
            _assert_matches_reference(
                self._encoded(samples), list(map(_pack_ids, expected))
            )
        return ids

    def decode(self, packed_ids: pa.Array, check: bool = True) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, offsets = concat_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any() or data.view(TOKEN_ID_DTYPE).max(
            initial=0
        ) >= len(self._is_control):
            raise ValueError(
                "The ids must be 32-bit numbers from the model's vocabulary."
            )
        ids, offsets = (
            data.view(TOKEN_ID_DTYPE).astype(np.int32),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )

        is_control = self._is_control[ids]
        lookup_ids = ids.copy()
        # A control id terminates a UTF-8 sequence, so a continuation byte directly after it is invalid.
        lookup_ids[1:][is_control[:-1] & self._continues[ids[1:]]] = self._byte_ids[
            0xFF
        ]
        non_control = np.flatnonzero(~is_control)
        first_indices = np.unique(non_control.searchsorted(offsets[:-1]))
        lookup_ids[non_control[first_indices[first_indices < len(non_control)]]] += len(
            self._is_control
        )

        text_bytes = pc.binary_join(
            to_list_array(self._spellings.take(lookup_ids), np.diff(offsets)), b""
        )
        texts = pa.array(
            map(_decode_with_replacement, text_bytes.to_numpy(zero_copy_only=False)),
            pa.string(),
        )
        if check and len(texts):
            rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
            _assert_matches_reference(
                texts, [self._library.decode(row) for row in rows]
            )
        return texts

    def _encoded(self, texts: list[str]) -> pa.Array:
        processor = self._library
        runs, run_counts = self._runs(
            pa.array(processor.normalize(texts), pa.large_string())
        )
        dict_runs = runs.dictionary_encode()
        run_ids = [
            (
                self._remembered_ids(run)
                if len(run) <= CACHED_RUN_BYTES
                else self._ids_of_run(run)
            )
            for run in dict_runs.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pc.binary_join(
            to_list_array(
                pa.array(run_ids, pa.binary()).take(dict_runs.indices), run_counts
            ),
            b"",
        )
        return pc.binary_join_element_wise(
            _pack_ids([processor.bos_id()]), ids, _pack_ids([processor.eos_id()]), b""
        )

    def _runs(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts wherever no merge is possible, and return the runs and the run count per text."""
        data, offsets = concat_bytes(normalised)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._may_merge[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        runs = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return runs, np.diff(splits.searchsorted(offsets))

    def _ids_of_run(self, run: bytes) -> bytes:
        self._newly_merged.append(run)
        ids = []
        for symbol in self._merged(run.decode()):
            ids += (
                [self._ids[symbol]]
                if symbol in self._ids
                else map(self._byte_ids.get, symbol.encode())
            )
        return _pack_ids(ids)

    def _merged(self, run: str) -> Iterator[str]:
        """Apply all BPE merges and return the resulting symbols. Each is stored at the index of its first character."""
        costs = self._costs
        symbols = [*run, ""]
        prev = list(range(-1, len(run)))
        heap = [
            (costs[pair], i, pair)
            for i, pair in enumerate(map(add, run, run[1:]))
            if pair in costs
        ]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = left + len(symbols[left])
            end = left + len(pair)
            if not left < right < end or right + len(symbols[right]) != end:
                continue
            symbols[left], symbols[right], prev[end] = pair, "", left
            if left and (candidate := symbols[prev[left]] + pair) in costs:
                heappush(heap, (costs[candidate], prev[left], candidate))
            if symbols[end] and (candidate := pair + symbols[end]) in costs:
                heappush(heap, (costs[candidate], left, candidate))
        return filter(None, symbols)


def _build_byte_adjacency(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    adjacent = np.zeros((256, 256), bool)
    adjacent[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        adjacent[first, second] = True
    return adjacent.ravel()


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _decode_with_replacement(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", spelled.decode(errors="surrogateescape"))


def _assert_matches_reference(actual: pa.Array, expected: list) -> None:
    if n_mismatches := pc.sum(
        pc.not_equal(actual, pa.array(expected, actual.type))
    ).as_py():
        raise ValueError(
            f"{n_mismatches} of {len(actual)} checked texts differ from the sentencepiece library's."
        )
