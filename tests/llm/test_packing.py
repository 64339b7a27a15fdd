"""Test that sequences with power-of-two lengths reassemble into each document's token ids."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import packing, queries
from earshot.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'sda7!é€\u00a0\u0085\u2003\u3000\x1c\x00\U0010ffff",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
    "z" * 300,
]


def definition(filename=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    vocabulary = Vocabulary.parse(definition(request.param))
    assert (vocabulary.ranks is not None) == (
        request.param == packing.DEFAULT_TOKENIZER
    )
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def pack_longest_first(rows, max_length):
    tokenizer = Tokenizer.from_str(definition())
    sequences = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            sequences.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    return sequences


def test_packs_each_token_into_exactly_one_unpadded_sequence(spark, tmp_path):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            *(" ".join(generate_words(rng, count)) for count in (5, 40, 700)),
            " a" * 63,
            " a" * 64,
        ]
    )
    packing.write_buckets(
        packing.pack_sequences(table(spark, rows), max_length=64),
        str(tmp_path / "packed"),
    )
    packed_df = spark.read.parquet(str(tmp_path / "packed"))

    assert collect_sorted_tuples(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == in_order(pack_longest_first(rows, 64))
    sequences = sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "bucket", "length", "offset")
    )
    assert len({row[0] for row in sequences}) == len(sequences)
    assert [row[1:] for row in sequences] == sorted(
        (bucket, 2**bucket, 0) for _, bucket, *_ in sequences
    )


def test_query_returns_token_checksums_and_deterministic_sequence_ids(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected = [
        (*sequence[:4], zlib.crc32(sequence[4]))
        for sequence in pack_longest_first(
            collect_sorted_tuples(docs_df, "doc_id", "text"), 1024
        )
    ]
    result_df = queries.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ) == in_order(expected)
    key_columns = ["doc_id", "start", "sequence_id"]
    assert collect_sorted_tuples(result_df, *key_columns) == collect_sorted_tuples(
        packing.pack_sequences(docs_df.repartition(3)), *key_columns
    )


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_sequences(table(spark, [])).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_sequences(table(spark, []), max_length=1000)
