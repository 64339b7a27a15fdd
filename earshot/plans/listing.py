"""A read-optimized copy of the stored reviews that enables data skipping for dashboard filters and searches.

``cleaned_reviews`` is bucketed by review, so every file contains every product. ``listed_reviews`` is sorted by the
filter columns, in small row groups that Parquet can prune using min/max statistics, dictionaries and Bloom filters. A
trigram index identifies the candidate blocks for review list and explorer searches. Deliveries update neither the
listing nor the index: their reviews are staged in ``unlisted_reviews``, which is scanned, until the listing is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import trigrams
from earshot.operators.browsing import (
    Filters,
    matches_term,
    record,
    searchable_text,
    with_season,
)
from earshot.operators.joins import broadcast_if_small
from earshot.plans.totals import is_current, mark_current
from earshot.sources.store import Store

# Filter columns, most selective first.
SORT_ORDER = ("product_name", "source", "rating", "season", "sentiment_label")
ROW_GROUP_ROWS = 4_096

# A search reads one page of each segment per trigram. Mask cardinality is too high for dictionary encoding.
_INDEX_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 128,
    "parquet.enable.dictionary#masks.list.element": False,
}


def build_listing(store: Store) -> None:
    """Write a sorted copy of the current reviews and build the trigram index over their text and full records."""
    reviews = with_season(
        store.read("cleaned_reviews").select(*schemas.CLEANED_REVIEWS.names)
    )
    # Use a total ordering so that even a single product's reviews are distributed across many tasks.
    numbered = reviews.orderBy(*SORT_ORDER, "review_id").withColumn(
        "number", F.monotonically_increasing_id()
    )
    block = f"number div {trigrams.BLOCK_ROWS} AS block"
    bit = f"int(number % {trigrams.BLOCK_ROWS}) AS bit"
    reviews_with_blocks = numbered.selectExpr(*reviews.columns, block, bit)
    bloom_options = {
        f"parquet.bloom.filter.expected.ndv#{name}": ROW_GROUP_ROWS
        for name in SORT_ORDER[:2]
    }
    page_options = {"parquet.page.row.count.limit": trigrams.BLOCK_ROWS}

    def write_and_reload(
        table: str, df: DataFrame, row_group_rows: int, **options: object
    ) -> DataFrame:
        store.write(
            table, df, **{"parquet.block.row.count.limit": row_group_rows}, **options
        )
        return store.read(table)

    with store.transaction():
        listing = write_and_reload(
            "listed_reviews",
            reviews_with_blocks,
            ROW_GROUP_ROWS,
            **bloom_options,
            **page_options,
        )
        index = trigrams.build_postings(listing, F.concat(searchable_text(), record()))
        index = write_and_reload(
            "trigram_postings", index, 16 * ROW_GROUP_ROWS, **_INDEX_WRITE_OPTIONS
        )
        store.write("trigram_counts", trigrams.trigram_counts(index))
        store.write("unlisted_reviews", store.read("cleaned_reviews").limit(0))
        mark_current(store, "listed_reviews")


def find_reviews(
    store: Store, filters: Filters = Filters(), term: str = "", all_fields: bool = False
) -> DataFrame:
    """Return the stored reviews matching ``filters`` and ``term``, using a full scan if the listing is missing or stale.

    Searches text, product and source by default, or all fields and field names if ``all_fields`` is set.
    """
    store, is_match = store.snapshot(), matches_term(term, all_fields)

    def scan_table(table: str) -> DataFrame:
        return (
            store.read(table)
            .filter(filters.condition() & is_match)
            .select(*schemas.CLEANED_REVIEWS.names)
        )

    if not is_current(store, "listed_reviews"):
        return scan_table("cleaned_reviews")
    blocks = trigrams.find_candidate_blocks(
        store.read("trigram_postings"), store.read("trigram_counts"), term.lower()
    )
    is_candidate = F.lit(True) if blocks is None else trigrams.block_predicate(blocks)
    matches = store.read("listed_reviews").filter(
        is_candidate & filters.condition(F.col("season")) & is_match
    )
    matches = matches.select(*schemas.CLEANED_REVIEWS.names)
    upserted_ids = store.read("unlisted_reviews").select("review_id")
    if upserted_ids.isEmpty():
        return matches
    return scan_table("unlisted_reviews").unionByName(
        matches.join(broadcast_if_small(upserted_ids), "review_id", "anti")
    )
