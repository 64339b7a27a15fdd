"""Batch encoding of texts to token ids, using a ``tokenizers`` definition."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from earshot.llm.batches import concat_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_WORD_BYTES = 256

# The pattern a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A Unicode noncharacter, used as a separator when many words are encoded in one call.
_GAP, _GAP_ID = "\U0010ffff", 2**31 - 1

_LETTER, _STOP, _SOLID = 1, 2, 4

# Class flags for each byte. _SOLID (non-whitespace) excludes C2, E1, E2 and E3, which can start non-ASCII whitespace.
_BYTE_KINDS = bytes(
    _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in b".,\n")
    + _SOLID * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition`` and ``added`` tokens, and its merge ``ranks`` if it is plain byte-level BPE."""

    definition: str
    added: dict[str, int]
    ranks: dict[bytes, int] | None

    @staticmethod
    def parse(definition: str) -> Vocabulary:
        config = json.loads(Tokenizer.from_str(definition).to_str())
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return Vocabulary(
            definition,
            added_tokens,
            (
                _build_merge_ranks(config["model"])
                if _preserves_word_boundaries(config)
                else None
            ),
        )


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a word, or between a word and a following period, comma or
    newline. Texts are split at these boundaries, and each distinct word in a batch is encoded once by ``tiktoken``,
    which uses the same merge ranks but does not track offsets. Very long words, and whole texts for any other type of
    tokenizer, fall back to ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts produce no ids."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._vocabulary.ranks
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        encode_segments = self._words if self._vocabulary.ranks else self._one_by_one
        ids, segment_offsets = concat_bytes(
            encode_segments(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            segment_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.or_(
            pc.greater(pc.binary_length(words), MAX_WORD_BYTES),
            pc.match_substring(words, _GAP),
        )
        joined_words = (
            concat_bytes(pc.if_else(needs_fallback, "", words), _GAP.encode())[0]
            .tobytes()
            .decode()
        )
        ids = self._merger.encode_to_numpy(joined_words, allowed_special="all")
        end_offsets = np.flatnonzero(ids == _GAP_ID) - np.arange(len(words))
        buffers = [
            None,
            pa.py_buffer(np.append(0, end_offsets) * TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids[ids != _GAP_ID].astype(TOKEN_ID_DTYPE)),
        ]
        encoded = pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
        return pc.replace_with_mask(
            encoded, needs_fallback, self._one_by_one(words.filter(needs_fallback))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in encoded],
            pa.large_binary(),
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        special_tokens = {**self._vocabulary.added, _GAP: _GAP_ID}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = sorted(token["content"] for token in config["added_tokens"])
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[ .,\n]", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            next_token.startswith(token) for token, next_token in pairwise(added_tokens)
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless all bytes and merges have ids and the ids increase in merge order."""
    # The vocabulary represents printable bytes as themselves and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    byte_tokens = [
        chr(code_point)
        for code_point in [*range(256), *byte_decoder]
        if code_point not in remapped_bytes
    ]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    if not all(token in vocab for token in byte_tokens + merged_tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of each space before a non-whitespace byte and each period, comma or newline after a letter."""
    byte_flags = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & (byte_flags[1:] & _SOLID > 0)
    is_boundary[1:-1] |= (byte_flags[:-1] & _LETTER > 0) & (byte_flags[1:] & _STOP > 0)
    return is_boundary
