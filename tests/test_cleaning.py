"""Tests for review cleaning, duplicate grouping and campaign metrics on small datasets."""

import random
from datetime import date

from earshot import schemas
from earshot.operators.campaigns import campaign_metrics
from earshot.operators.cleaning import clean_reviews
from earshot.operators.duplicates import (
    find_duplicate_groups,
    find_connected_components,
)
from tests.support import create_df

RUN_DATE = date(2025, 6, 30)
COLUMNS = (
    "id",
    "review_id",
    "customer_name",
    "product_name",
    "review_text",
    "rating",
    "review_date",
)
RAW_ROWS = [
    (1, "R1", "Ann", "A", "good fit", 5, "2025-01-02"),
    (2, "R1", "Bob", "A", "a later copy", 1, "2025-03-01"),
    (3, "R2", None, "A", "no name, no stars", None, "2025-01-03"),
    (4, "R3", "Cy", None, "no product, no date", 2, None),
    (5, "R4", "Di", "A", "", 4, "2025-01-04"),
    (6, "R5", "Ed", "B", None, 4, "2025-01-04"),
    (7, None, "Flo", "B", "first without an id", 4, "2025-01-05"),
    (8, None, "Gus", "B", "second without an id", 4, "2025-01-06"),
    (9, "R6", "Hal", "B", "", 4, "2025-01-07"),
    (10, "R6", "Hal", "B", "lost to its empty first copy", 4, "2025-01-08"),
    (11, "R7", "Ida", "A", " ", 10, "2025-01-03"),
    (12, "R8", "Jo", "B", "an impossible day", 5, "2025-02-30"),
]


def create_raw_reviews_df(spark, rows):
    return create_df(
        spark, [dict(zip(COLUMNS, row)) for row in rows], schemas.RAW_REVIEWS
    )


def test_clean_reviews_keeps_first_occurrence_fills_nulls_and_ranks(spark):
    cleaned_df = clean_reviews(create_raw_reviews_df(spark, RAW_ROWS[::-1]), RUN_DATE)
    result_df = cleaned_df.select(
        "id", "customer_name", "product_name", "rating", "review_date", "row_rank"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "Ann", "A", 5, date(2025, 1, 2), 3),
        (3, "Anonymous", "A", 3, date(2025, 1, 3), 1),
        (4, "Cy", "Unknown Product", 2, RUN_DATE, 1),
        (7, "Flo", "B", 4, date(2025, 1, 5), 1),
        (11, "Ida", "A", 10, date(2025, 1, 3), 2),
        (12, "Jo", "B", 5, None, 2),
    ]


def test_volume_change_skips_campaigns_without_reviews_but_includes_unknown_campaigns(
    spark,
):
    volumes = {"C1": 22, "C2": 7, "C3": 48, "C4": 9, "C6": 4, "C7 unknown": 8, "C8": 2}
    reviews_df = spark.createDataFrame(
        [
            (campaign, "Boots", 0.5, "Positive")
            for campaign, count in volumes.items()
            for _ in range(count)
        ],
        "campaign_id string, product_name string, sentiment_compound double, sentiment_label string",
    )
    campaigns_df = create_df(
        spark,
        [{"campaign_id": f"C{n}"} for n in (1, 2, 3, 4, 5, 6, 8)],
        schemas.CAMPAIGNS,
    )
    metrics_df = campaign_metrics(reviews_df, campaigns_df).select(
        "campaign_id", "total_reviews", "review_volume_change_pct"
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        ("C1", 22, 0.0),
        ("C2", 7, -68.2),
        ("C3", 48, 585.7),
        ("C4", 9, -81.3),
        ("C5", 0, 0.0),
        ("C6", 4, -55.6),
        ("C8", 2, -75.0),
    ]


def test_connected_components_match_union_find_on_random_graph(spark):
    rng = random.Random(4)
    edges = [
        tuple(sorted(rng.sample(range(3000), 2), reverse=True)) for _ in range(1800)
    ]
    parents = list(range(3000))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        lower, higher = sorted(map(find_root, edge))
        parents[higher] = lower
    actual = find_connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, find_root(node)) for node in range(3000) if find_root(node) != node
    ]


def test_long_chain_of_transitive_duplicates_forms_one_group(spark):
    def make_duplicate_chain(prefix, ids):
        return [
            (id_, f"{prefix}{n // 2}", "Ann", "A", f"{prefix} text {(n + 1) // 2}")
            for n, id_ in enumerate(ids)
        ]

    ascending_ids = range(1000, 1200)
    permuted_ids = [n * 77 % 201 for n in range(1, 201)]
    groups_df = find_duplicate_groups(
        create_raw_reviews_df(
            spark,
            make_duplicate_chain("a", ascending_ids)
            + make_duplicate_chain("b", permuted_ids)
            + [(500, "", "", "A", "x")],
        )
    )
    assert sorted(
        map(tuple, groups_df.groupBy("group_id", "group_size").count().collect())
    ) == [
        (1, 200, 200),
        (500, 1, 1),
        (1000, 200, 200),
    ]
