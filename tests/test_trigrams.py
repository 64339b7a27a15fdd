"""Tests that the trigram index is built without shuffling or dropping rows. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.operators import trigrams
from earshot.sources.scratch import written
from tests.support import collect_as_map
from tests.test_scale import get_query_plan


@pytest.mark.parametrize("in_order", [True, False])
def test_postings_are_exact_across_tasks_and_segments_without_shuffle(
    spark, monkeypatch, in_order
):
    monkeypatch.setattr(trigrams, "SEGMENT_POSTINGS", 300)
    rng = random.Random(1)
    rows = [
        (2**40 + n // 64, n % 64, "".join(rng.choices("abcdefgh\0é👍", k=n % 9)))
        for n in range(2_000)
    ]
    rows = rows if in_order else rng.sample(rows, len(rows))
    texts_df = spark.createDataFrame(
        [*rows, (0, 0, None)], "block long, bit int, text string"
    )
    index_df = trigrams.build_postings(texts_df, F.col("text"))
    assert "Exchange" not in get_query_plan(index_df)

    index_df = written(index_df)
    encoded_texts = [text.encode() for *_, text in rows]
    counts_df = written(trigrams.trigram_counts(index_df))
    expected_counts = Counter(
        trigram
        for text in encoded_texts
        for trigram in {text[i : i + 3] for i in range(len(text) - 2)}
    )
    assert collect_as_map(counts_df, "trigram", "rows") == expected_counts
    for term in ("abc", "é\0"):
        expected_blocks = {block for block, _, text in rows if term in text}
        assert (
            set(trigrams.find_candidate_blocks(index_df, counts_df, term))
            == expected_blocks
            != set()
        )


def test_search_supports_index_with_one_row_per_block(spark):
    rows = [(b"abc", 1, 3), (b"bcd", 1, 2), (b"abc", 2, 1), (b"bcd", 2, 2)]
    index_df = spark.createDataFrame(rows, "trigram binary, block long, mask long")
    counts_df = spark.createDataFrame(
        [(b"abc", 3), (b"bcd", 2)], "trigram binary, rows long"
    )
    assert trigrams.find_candidate_blocks(index_df, counts_df, "abcd") == [1]
