"""Vectorized tokenization and 64-bit hashing of words and word n-grams, with no per-word Python objects."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from earshot.llm.batches import (
    concat_bytes,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)

_SPACE = 0x20
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps bytes matching ``separator_pattern`` to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITE_SPACE_TRANSLATION = _build_translation_table(rb"[\x09-\x0D]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[^a-z0-9\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """A flat sequence of the words in ``texts``, tokenized and lowercased using ``translation_table``.

    Null texts have no words. For each text, ``counts`` holds its word count and ``offsets`` the index of its first
    word. For each word, ``text`` holds the index of its text and ``left`` the number of words remaining in that
    text, including the word itself.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, byte_offsets = concat_bytes(texts, b" ")
        self._bytes = data.tobytes().translate(translation_table) + b" " * 8
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(self._bytes, np.uint8) != _SPACE, prepend=False)
        )
        self._starts = self._edges[::2].copy()
        self._lengths = self._edges[1::2] - self._starts
        self._eights = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        self.offsets = np.searchsorted(self._starts, byte_offsets)
        self.counts = np.diff(self.offsets)
        self.text = counts_to_run_ids(self.counts)
        self.left = self.offsets[1:][self.text] - np.arange(len(self.text))

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        uint64_view, lengths = self._eights, self._lengths
        hashes = (
            mix64(uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )

        long_word_ids = np.flatnonzero(lengths > 8)
        if len(long_word_ids):
            extra_chunk_counts = (lengths[long_word_ids] - 1) // 8
            word_ids = np.repeat(long_word_ids, extra_chunk_counts)
            chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
            chunks = (
                uint64_view[self._starts[word_ids] + chunk_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - chunk_offsets, 8)]
            )
            hashes[long_word_ids] += np.add.reduceat(
                mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
                counts_to_offsets(extra_chunk_counts)[:-1],
            )
        return hashes

    def beginnings(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and prefix hashes of words with at least ``prefix_length`` bytes (maximum 8)."""
        positions = np.flatnonzero(self._lengths >= prefix_length)
        return positions, mix64(
            self._eights[self._starts[positions]] & _LOW_BYTE_MASKS[prefix_length]
        )

    def grams(self, n: int) -> np.ndarray:
        """Return a signed hash of the n-gram starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for shift in range(1, n):
            ngram_hashes = mix64(ngram_hashes)
            ngram_hashes[:-shift] += word_hashes[shift:] * (self.left[:-shift] > shift)
        return mix64(ngram_hashes).view(np.int64)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as strings."""
        byte_offsets = np.append(self._edges, len(self._bytes))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(self._bytes)
        )
        return words_and_separators.take(2 * positions).cast(pa.string())
