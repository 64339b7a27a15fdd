"""Listing queries match a full scan while skipping most data, and cursor pagination covers every row."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from earshot.operators import trigrams
from earshot.operators.browsing import Filters
from earshot.plans import listing, stages
from earshot.queries.common import create_scored_store
from earshot.queries.dashboard import FOCAL_PRODUCT
from earshot.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def listed(spark, sample_dir):
    store = create_scored_store(Inputs(spark, sample_dir))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(listing, "ROW_GROUP_ROWS", 128)
        listing.build_listing(store)
    return store


def measure_scan_fraction(store, df):
    """Execute ``df``, a filtered scan, and return the fraction of all reviews output by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return (
        scan.metrics().apply("numOutputRows").value()
        / store.read("cleaned_reviews").count()
    )


def assert_search_matches_full_scan(store, terms):
    reviews = collect_rows(store.read("cleaned_reviews").drop("origin", "delivery"))
    with ThreadPoolExecutor(4) as pool:
        for term, actual in zip(
            terms,
            pool.map(
                lambda term: collect_rows(listing.find_reviews(store, term=term)), terms
            ),
        ):
            fields = ("review_text", "product_name", "source")
            assert_same_rows(
                actual,
                [
                    row
                    for row in reviews
                    if term.lower() in "".join(map(row.get, fields)).lower()
                ],
            )


def test_review_id_search_scans_small_fraction_of_rows(listed, sample):
    review_id = max(row["review_id"] or "" for row in sample.rows("clean_reviews"))
    result_df = listing.find_reviews(
        listed, term=f'"review_id":"{review_id}"', all_fields=True
    )
    assert review_id in [
        row.review_id for row in result_df.select("review_id").collect()
    ]
    assert measure_scan_fraction(listed, result_df) < 0.05


def test_sparse_matches_read_only_matching_pages_of_full_size_row_group(
    listed, store, monkeypatch
):
    store.write("cleaned_reviews", listed.read("cleaned_reviews"))
    listing.build_listing(store)
    expected_ids = {
        row.id
        for row in store.read("cleaned_reviews")
        .filter("review_date = '2025-02-14'")
        .collect()
    }
    scan_fractions = []
    for max_ranges in (trigrams.MAX_RANGES, 2):
        monkeypatch.setattr(trigrams, "MAX_RANGES", max_ranges)
        result_df = listing.find_reviews(store, term="2025-02-14", all_fields=True)
        scan_fractions.append(measure_scan_fraction(store, result_df))
        assert {row.id for row in result_df.collect()} == expected_ids
    assert 0 < scan_fractions[0] < 0.25 < scan_fractions[1]


def test_bloom_filter_skips_row_group_when_cardinality_is_too_high_for_dictionary(
    spark, listed, store
):
    store.write(
        "cleaned_reviews",
        listed.read("cleaned_reviews").withColumn(
            "product_name", F.expr("md5(string(id))")
        ),
    )
    listing.build_listing(store)
    names = sorted(
        name
        for (name,) in store.read("cleaned_reviews").select("product_name").collect()
    )
    assert listing.find_reviews(store, Filters(names[10])).count() == 1

    unknown_product_filter = Filters(f"{names[10]} II")
    assert (
        measure_scan_fraction(
            store, listing.find_reviews(store, unknown_product_filter)
        )
        == 0
    )
    spark.conf.set("parquet.filter.bloom.enabled", "false")
    try:
        assert (
            measure_scan_fraction(
                store, listing.find_reviews(store, unknown_product_filter)
            )
            > 0
        )
    finally:
        spark.conf.unset("parquet.filter.bloom.enabled")


def test_rare_term_search_scans_small_fraction_of_rows(listed, sample):
    longest_text = max(
        (row["review_text"] for row in sample.rows("clean_reviews")), key=len
    )
    result_df = listing.find_reviews(listed, term=longest_text[:200])
    assert longest_text in [
        row.review_text for row in result_df.select("review_text").collect()
    ]
    assert measure_scan_fraction(listed, result_df) < 0.05


def test_product_filter_skips_most_row_groups_and_additional_filters_skip_more(listed):
    scan_fractions = []
    for filters in (
        Filters(FOCAL_PRODUCT, "Positive", "Winter", "Phone App", 5),
        Filters(FOCAL_PRODUCT),
    ):
        result_df = listing.find_reviews(listed, filters)
        scan_fractions.append(measure_scan_fraction(listed, result_df))
        assert_same_rows(
            result_df, listed.read("cleaned_reviews").filter(filters.condition())
        )
    assert 0 < scan_fractions[0] < scan_fractions[1] < 0.15
