"""Test that n-gram counts over deduplicated chunks match brute-force counts over the full texts."""

import random
import re
from collections import Counter

import pytest

from earshot.functions.literals import create_small_df
from earshot.llm import chunks, collocations, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, treated_as_huge

DOCUMENTS_SCHEMA = "lang string, text string"


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang or "und", tuple(words[start:end])] += 1
    return counts


def compute_expected_collocations(counts, min_count):
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, words), freq in candidates.items():
        enclosing_counts = (
            count
            for (other_lang, other_words), count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
        )
        if 100 * max(enclosing_counts, default=0) < 50 * freq:
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            yield lang, " ".join(words), freq, left, right, counts[
                lang, ()
            ], 10**6 * freq * freq // (left * right)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        *"abcdef",
        "A",
        "É",
        "é",
        "New York",
        "new york City",
        "ha ha ha ha",
        "x y",
        *".,;:!?\n\x0b\r\t",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "a.b c,d", "so " * 5_000, *["once upon a time"] * 40]
    return [(rng.choice(["en", "de", None, "und"]), text) for text in texts + texts[:9]]


@pytest.mark.parametrize(("max_words", "modulus"), [(2, 2), (3, 1), (3, 4), (4, 10**9)])
def test_counts_each_occurrence_once_regardless_of_chunk_boundaries(
    spark, rows, max_words, modulus, monkeypatch
):
    monkeypatch.setattr(chunks, "COUNTED_BYTES", 500)
    dictionary_df = chunks.chunk_dictionary(
        table(spark, rows, DOCUMENTS_SCHEMA), max_words, modulus
    )
    counts_df = chunks.count_phrases(dictionary_df, 5_000, max_words)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_ngrams(rows, max_words).items()
    ]
    assert collect_sorted_tuples(counts_df) == in_order(expected)


def test_deduplicates_repeated_passage_regardless_of_context(spark):
    rng = random.Random(2)
    passage = generate_words(rng, 2_000)
    docs = [
        ("en", " ".join(generate_words(rng, offset) + passage + generate_words(rng, 3)))
        for offset in range(30)
    ]
    chunk_rows = chunks.chunk_dictionary(
        table(spark, docs, DOCUMENTS_SCHEMA), modulus=8
    ).collect()
    assert sum(len(row.chunk.split()) for row in chunk_rows) < 3 * len(passage)
    assert max(row.frequency for row in chunk_rows) == 30


@pytest.mark.parametrize("max_words", [3, 4])
def test_scores_splits_and_nested_phrase_filter_match_brute_force(
    spark, rows, max_words
):
    expected = in_order(compute_expected_collocations(count_ngrams(rows, max_words), 4))
    with treated_as_huge():
        collocations_df = collocations.mine_collocations(
            table(spark, rows, DOCUMENTS_SCHEMA), max_words, min_count=4, modulus=3
        )
        assert (
            len(expected) > 100 and collect_sorted_tuples(collocations_df) == expected
        )


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    large_count = 10**14 + 7
    rows = [("en", "a b . .", large_count), ("en", "a . .", 1)]
    dictionary_df = create_small_df(
        spark, rows, "lang string, chunk string, frequency long"
    )
    monkeypatch.setattr(collocations, "chunk_dictionary", lambda *_: dictionary_df)
    collocations_df = collocations.mine_collocations(table(spark, [], DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(collocations_df) == [
        (
            "en",
            "a b",
            large_count,
            large_count + 1,
            large_count,
            2 * large_count + 1,
            999_999,
        )
    ]


def test_breaks_ties_by_count_then_byte_order(spark):
    texts = ["\U0001f600 a", "\uff21 b", "z c", "y d", "y d"]
    collocations_df = collocations.mine_collocations(
        table(spark, [("en", text) for text in texts], DOCUMENTS_SCHEMA), min_count=1
    )
    top_df = collocations.get_top_collocations(collocations_df, 3)
    assert collect_sorted_tuples(top_df, "rank", "phrase") == [
        (1, "y d"),
        (2, "z c"),
        (3, texts[1]),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "..."), ("en", "")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        collocations.mine_collocations(
            table(spark, rows, DOCUMENTS_SCHEMA), min_count=1
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, sample):
    expected = sample.sql(queries.read_query_sql("frequent_phrases"))
    assert {row["phrase"].count(" ") for row in expected} == {1, 2}
    assert_same_rows(queries.frequent_phrases(spark, sample_dir), expected)
