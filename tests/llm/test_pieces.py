"""Test that encoding and decoding match the reference sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from earshot.llm import pieces, queries
from tests.llm.corpus import (
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\t",
    "a",
    "aa",
    "the",
    "in",
    "=",
    "--",
    "1",
    "é",
    "中",
    "<s>",
    "<0x41>",
    "<unk>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def proto():
    return (Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(proto):
    return SentencePieceProcessor(model_proto=proto, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def model(proto):
    return pieces.SentencePieceModel(proto)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts), check=False).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_decode_matches_sentencepiece(model, library, data):
    edge_case_ids = library.piece_to_id(
        ["<unk>", "<s>", "</s>", "▁", "<0x20>", "<0xC3>", "<0xA9>", "<0xE2>", "<0x96>"]
    )
    id_strategy = (
        st.sampled_from(edge_case_ids)
        | st.integers(0, 300)
        | st.integers(0, library.vocab_size() - 1)
    )
    rows = data.draw(
        st.lists(st.lists(id_strategy, max_size=8), min_size=1, max_size=5)
    )
    decoded = model.decode(pa.array(map(packed, rows), pa.binary()), check=False)
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_rejects_batch_that_differs_from_sentencepiece(proto):
    corrupted_model = pieces.SentencePieceModel(proto)
    del corrupted_model._costs["▁the"]
    with pytest.raises(ValueError, match="1 of 2 checked texts differ"):
        corrupted_model.encode(pa.array(["a", "the"]))


@pytest.mark.parametrize("ids", [packed([32_000]), b"\x01\x00"])
def test_rejects_invalid_token_ids(model, ids):
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([ids]))


def test_edge_case_rows_round_trip_and_preserve_columns(spark, library):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [" ".join(generate_words(rng, size)) for size in (5, 50, 200_000)]
        + [" " * 1_000]
    )
    docs_df = table(spark, rows)
    decoded_df = pieces.decode(
        pieces.encode(docs_df.withColumn("ids", docs_df.doc_id), check=False),
        check=False,
    )
    assert decoded_df.columns == [*docs_df.columns, "ids", "decoded"]
    expected = [
        (doc_id, packed(library.encode(text or "")), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded") == in_order(
        expected
    )


def test_null_ids_decode_to_empty_string_and_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(
        pieces.decode(table(spark, [(None,), (b"",)], "ids binary")), "decoded"
    ) == [("",), ("",)]
    assert pieces.decode(pieces.encode(table(spark, []))).collect() == []


def test_query_digests_match_sentencepiece(spark, sample_dir, sample, library):
    expected = []
    for row in sample.sql("SELECT doc_id, text FROM documents"):
        ids = library.encode(row["text"] or "")
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (packed(ids), library.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.sentence_pieces(spark, sample_dir)
    ) == in_order(expected)
