"""Test that winnowing finds every matching window that a brute-force search finds."""

import random
import re

from earshot.llm import decontamination, queries
from tests.llm.corpus import (
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, treated_as_huge

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlaps(rows, items, window_size):
    overlaps = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_words in [
            (item_id, tokenize_words(text))
            for item_id, text in items
            if tokenize_words(text)
        ]:
            width = min(window_size, len(item_words))
            windows = {
                tuple(item_words[pos : pos + width])
                for pos in range(len(item_words) - width + 1)
            }
            for pos in range(len(words)):
                if tuple(words[pos : pos + width]) in windows:
                    hit_positions.update(range(pos, pos + width))
                    item_ids.add(item_id)
        overlaps.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(item_ids - {None}),
            )
        )
    return in_order(overlaps)


def generate_contaminated_corpus(seed):
    """Generate benchmark items of varying length and documents with whole items or excerpts near the window size."""
    rng = random.Random(seed)
    items = [generate_words(rng, length) for length in [*range(1, 14), 30, 60]] + [
        ["la"] * 12,
        list("ababbabaababbab"),
    ]
    texts = []
    for item in items * 5:
        start = rng.randrange(max(1, len(item) - 9))
        excerpt = item[start : start + rng.choice([len(item) - 1, 9, 10, 11, 100])]
        padding = [generate_words(rng, rng.choice([0, 7])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"])
            .join(padding[0] + excerpt + padding[1] + excerpt * rng.randrange(2))
            .upper()
        )
    rng.shuffle(texts)
    item_rows = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    edge_case_items = [
        (50, None),
        (51, "?!"),
        item_rows[12],
        (100, item_rows[13][1]),
        (None, "one"),
    ]
    return (
        with_edge_case_rows([item_rows[13][1], item_rows[14][1], *texts, "la " * 3_000])
        + [(0, "clean")],
        item_rows + edge_case_items,
    )


def collect_overlaps(spark, rows, items, window_size, ngram_size):
    overlaps = decontamination.find_overlaps(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), window_size, ngram_size
    ).collect()
    assert all(
        a.end < b.start for row in overlaps for a, b in zip(row.spans, row.spans[1:])
    )
    return in_order(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in overlaps
    )


def test_overlaps_match_brute_force(spark):
    rows, items = generate_contaminated_corpus(1)
    assert collect_overlaps(spark, rows, items, 10, 5) == brute_force_overlaps(
        rows, items, 10
    )


def test_saturated_filter_and_shuffle_joins_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rows, items = generate_contaminated_corpus(2)
    with treated_as_huge():
        assert collect_overlaps(spark, rows, items, 8, 2) == brute_force_overlaps(
            rows, items, 8
        )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = table(
        spark,
        [(1, "a b c"), (1, "c b a"), (None, "A, b. C!"), (None, "b c"), (2, None)],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, table(spark, [(1, "a b c")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == in_order(
        [(1, "c b a"), (None, "b c"), (2, None)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_overlaps(spark, [(1, "a b")], [], 10, 5) == [(1, 2, 0, [], [])]
    assert collect_overlaps(spark, [], [(1, "a b")], 10, 5) == []


def test_query_matches_reference_sql(spark, sample_dir, sample):
    expected = sample.sql(queries.read_query_sql("benchmark_overlap"))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_passage_repeated_in_document_and_items_avoids_join_explosion(spark):
    # Joining every occurrence to every window of every item would produce over a billion rows.
    docs_df = table(spark, [(1, "la " * 50_000), (2, "la " * 9)])
    benchmark_df = table(
        spark, [(item_id, "la " * 60) for item_id in range(500)], ITEMS_SCHEMA
    )
    overlaps = decontamination.find_overlaps(docs_df, benchmark_df).collect()
    assert {row.doc_id: (row.n_hit, row.item_ids) for row in overlaps} == {
        1: (50_000, list(range(500))),
        2: (0, []),
    }
    assert collect_sorted_tuples(
        decontamination.drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == [(2,)]
