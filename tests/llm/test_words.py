"""Tests that word and n-gram hashes are equal if and only if the underlying words are equal."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.batches import slice_batches
from earshot.llm.words import PUNCTUATION_TRANSLATION, WHITE_SPACE_TRANSLATION, Words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    ",",
    "_",
    "7",
    "abcdefg",
    "abcdefgh",
    "\u00a0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    ("folding", "word"),
    [
        (WHITE_SPACE_TRANSLATION, r"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TRANSLATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(deadline=None)
@given(texts=TEXTS, size=st.integers(1, 4))
def test_ngram_hash_equality_matches_string_equality(folding, word, texts, size):
    token_lists = [
        re.findall(word, (text or "").encode().lower().decode()) for text in texts
    ]
    words = Words(pa.array(texts, pa.string()), folding)
    assert words.counts.tolist() == [len(tokens) for tokens in token_lists]
    assert words.spelled(np.arange(len(words.text))).to_pylist() == sum(token_lists, [])

    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in token_lists
        for i in range(len(tokens))
    ]
    hashes = words.grams(size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slice_batches_preserves_rows_without_splitting_texts():
    texts = ["abc", None, "x" * 50, "", "defg", "hij"]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in ([], texts)
    ]
    assert [batch["text"].to_pylist() for batch in slice_batches(batches, 8)] == [
        texts[:3],
        texts[3:5],
        texts[5:],
    ]
