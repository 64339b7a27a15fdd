"""Test that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from earshot.llm import jaccard, queries
from tests.llm.corpus import (
    in_order,
    generate_words,
    table,
    collect_sorted_tuples,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, treated_as_huge


def brute_force_components(rows, shingle_size, min_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        if labels[a] != labels[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= min_percent * len(shingles[a] | shingles[b]):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return in_order(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(3)] = generate_words(
            rng, rng.randrange(3), vocabulary=rng.choice([3, 5_000])
        )
    return words


def generate_near_duplicates(seed):
    """Generate chains of edited copies with many pairs near the similarity threshold, some sharing a common passage."""
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 60)
    for length, n_copies in [
        (3, 8),
        (8, 12),
        (25, 30),
        (60, 120),
        (90, 80),
        (400, 15),
        *[(40, 3)] * 25,
    ]:
        cluster = [generate_words(rng, length) + passage * rng.randrange(2)]
        for _ in range(n_copies):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice([cluster[0], rng.choice(cluster)]), rng.randrange(4)
                )
            )
        texts += [rng.choice([" ", " \n"]).join(words) for words in cluster]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(60)]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


def collect_components(spark, rows, shingle_size, min_percent):
    components_df = jaccard.find_similarity_components(
        table(spark, rows), shingle_size, min_percent
    )
    return collect_sorted_tuples(components_df, "doc_id", "n_shingles", "component_id")


def test_components_match_brute_force(spark):
    base_words = [f"t{i}" for i in range(23)]
    other_words = [f"u{i}" for i in range(23)]
    boundary_cases = [
        (-1, base_words),
        (-2, base_words[:20]),
        (-3, other_words),
        (-4, other_words[:19]),
    ]
    rows = generate_near_duplicates(1) + [
        (doc_id, " ".join(words)) for doc_id, words in boundary_cases
    ]
    expected = brute_force_components(rows, 4, 85)
    assert {(-1, 20, -2), (-3, 20, -3)} <= set(expected)
    assert collect_components(spark, rows, 4, 85) == expected


def test_small_groups_salted_joins_and_partitioned_edges_preserve_results(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "GROUP_WEIGHT", 2_000)
    monkeypatch.setattr(jaccard, "LINKS_PER_TASK", 150)
    monkeypatch.setattr(jaccard, "SAMPLE_STEP", 4)
    rows = generate_near_duplicates(2)
    with treated_as_huge():
        assert collect_components(spark, rows, 5, 80) == brute_force_components(
            rows, 5, 80
        )


def test_connects_large_cluster_without_comparing_its_groups(spark, monkeypatch):
    rng, tile_counts = random.Random(3), []
    base_words = generate_words(rng, 300)
    template = generate_words(rng, 200)
    texts = [
        base_words[: i % 300] + [f"edit{i}"] + base_words[i % 300 + 1 :]
        for i in range(900)
    ]
    texts += [template + [f"own{i}x{n}" for n in range(24)] for i in range(600)]
    original_probe = jaccard.probe_groups
    monkeypatch.setattr(jaccard, "GROUP_WEIGHT", 4_000)
    monkeypatch.setattr(
        jaccard,
        "probe_groups",
        lambda tiles_df, min_percent: tile_counts.append(tiles_df.count())
        or original_probe(tiles_df, min_percent),
    )

    components = collect_components(spark, enumerate(map(" ".join, texts)), 4, 85)
    assert {doc_id: label for doc_id, _, label in components} == {
        i: 0 if i < 900 else i for i in range(1_500)
    }
    assert tile_counts == [0]


def generate_templated_texts(count, positions):
    """Yield documents based on one 300-word template, each with unique words at four of the ``positions``."""
    rng = random.Random(5)
    template = [f"t{pos}" for pos in range(300)]
    for doc_id in range(count):
        replacements = {pos: f"v{doc_id}x{pos}" for pos in rng.sample(positions, 4)}
        yield doc_id, " ".join(
            replacements.get(pos, word) for pos, word in enumerate(template)
        )


def test_finds_edges_between_distant_groups_of_templated_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_WEIGHT", 8_000)
    rows = list(generate_templated_texts(500, range(300)))
    expected = brute_force_components(rows, 4, 85)
    assert 10 < len({label for _, _, label in expected}) < 400
    assert collect_components(spark, rows, 4, 85) == expected


def test_comparisons_scale_near_linearly_for_templated_texts(spark, monkeypatch):
    comparison_counts = {}
    original_probe = jaccard.probe_groups

    def count_and_probe(tiles_df, min_percent):
        (n_pairs,) = tiles_df.selectExpr(
            "coalesce(sum(size(queries) * size(members)), 0)"
        ).first()
        comparison_counts[n_docs] = comparison_counts.get(n_docs, 0) + n_pairs
        return original_probe(tiles_df, min_percent)

    monkeypatch.setattr(jaccard, "probe_groups", count_and_probe)
    # Space out the replacements so that no text is similar enough to the template to match all the others.
    for n_docs in (4_000, 8_000):
        assert {
            label
            for _, _, label in collect_components(
                spark, generate_templated_texts(n_docs, range(4, 296, 4)), 4, 85
            )
        } == {0}
    assert comparison_counts[8_000] < 2.3 * comparison_counts[4_000]


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = " ".join(generate_words(random.Random(4), 80))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (8, None),
        (None, text),
        (9, "a"),
        (9, "b"),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == in_order(
        [(2,), (7,), (8,), (None,), (9,)]
    )


def test_empty_input_returns_no_components(spark):
    assert collect_components(spark, [], 5, 80) == []
    assert jaccard.drop_near_duplicates(table(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        jaccard.find_similarity_components(table(spark, []), min_percent=0)


def test_query_matches_reference_sql(spark, sample_dir, sample):
    expected = sample.sql(queries.read_query_sql("near_duplicates"))
    assert any(row["component_id"] != row["doc_id"] for row in expected)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
