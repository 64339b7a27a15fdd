"""Deduplicate and normalize raw reviews into one clean row per review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.dates import recency_sort_key, date_literal, parse_strict_date
from earshot.operators.ordering import SortOrder, with_row_number, top
from earshot.sources.buckets import BUCKET_KEY
from earshot.sources.staging import StagingArea, is_hot_key

# Default values used to fill nulls.
COLUMN_DEFAULTS = {
    "customer_name": "Anonymous",
    "product_name": "Unknown Product",
    "product_category": "Uncategorized",
    "rating": 3,
    "source": "Unknown",
    "is_verified_purchase": 0,
}


def has_text() -> Column:
    """Return true if the review text is neither null nor empty; whitespace counts as text."""
    return F.expr("coalesce(review_text, '') != ''")


def has_known_customer() -> Column:
    """Return true if a cleaned review's customer name is neither the default nor empty."""
    return ~F.col("customer_name").isin(COLUMN_DEFAULTS["customer_name"], "")


def recency_order() -> list[Column]:
    """Return the per-product sort order for ``row_rank``: newest first, null dates last, then by ``review_id``."""
    return [recency_sort_key(), F.col("review_id")]


def quote_candidate(reviews: DataFrame, length: int) -> Column:
    """Build a struct of sort keys and a ``quote`` (text prefix) whose per-product minimum has the lowest ``row_rank``.

    Deliveries have their own ranks, and a review from a delivery wins ties. Without deliveries, recency sets the rank.
    """
    delivery_sort_keys = (
        [F.col("row_rank"), F.isnull("delivery")]
        if "delivery" in reviews.columns
        else []
    )
    return F.struct(
        *delivery_sort_keys,
        *recency_order(),
        F.substring("review_text", 1, length).alias("quote"),
    )


def deduplicate_by_review_id(raw: DataFrame, tiebreakers: SortOrder = ()) -> DataFrame:
    """Keep the first row per ``review_id``, ordered by ``id`` then ``tiebreakers``; null review IDs form one group."""
    return top(raw, 1, ["id", *tiebreakers], within=["review_id"]).drop("position")


def fill_defaults(reviews: DataFrame, default_date: Column) -> DataFrame:
    """Fill nulls with defaults. Null dates become ``default_date``; unparseable dates become null."""
    review_date = F.when(F.isnull("review_date"), default_date).otherwise(
        parse_strict_date("review_date")
    )
    return reviews.fillna(COLUMN_DEFAULTS).withColumn("review_date", review_date)


def normalize_reviews(raw: DataFrame, run_date: date) -> DataFrame:
    """Drop raw rows without text and fill nulls with defaults.

    ``stars`` holds the original rating if it is from 1 to 5, and null if it is missing or out of
    range, so that analyses can distinguish real ratings from the imputed default.
    """
    with_stars = raw.filter(has_text()).selectExpr(
        "*", "if(rating BETWEEN 1 AND 5, rating, NULL) AS stars"
    )
    return fill_defaults(with_stars, date_literal(run_date))


def deduplicate_and_normalize(raw: DataFrame, run_date: date) -> DataFrame:
    """Return one normalized, unranked row per review. A review is dropped if its lowest-``id`` row has no text."""
    return normalize_reviews(deduplicate_by_review_id(raw), run_date)


def with_row_rank(reviews: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add ``row_rank``, numbering each product's reviews newest first; see ``with_row_number`` for ``like``."""
    return with_row_number(
        reviews, "row_rank", recency_order(), within=["product_name"], like=like
    )


def clean_reviews(
    raw: DataFrame, run_date: date, staging: StagingArea | None = None
) -> DataFrame:
    """Return cleaned reviews with ``row_rank``, hashed by ``review_id`` into the session's shuffle partitions.

    Review text is shuffled only once, for deduplication. Ranks are computed without it and joined on that partitioning.
    With ``staging``, deduplication runs within its buckets and the result stays bucketed. Only hot keys are then
    shuffled, after map-side deduplication.
    """
    # Both join sides must keep the same row even if an ``id`` repeats. A struct key makes the join null-safe.
    tiebreakers = [~has_text(), "product_name", "review_date"]
    if staging:
        is_hot = is_hot_key(raw, "review_id")
        non_hot_rows = staging.in_shares(raw, "review_id").filter(~is_hot)
        staged = staging.by(
            non_hot_rows.unionByName(
                deduplicate_by_review_id(raw.filter(is_hot), tiebreakers)
            ),
            "review_id",
        )
        keyed = staged.withColumn("review_id", F.col(BUCKET_KEY)).drop(BUCKET_KEY)
    else:
        keyed = raw.withColumn("review_id", F.struct("review_id"))

    def clean(df: DataFrame) -> DataFrame:
        return normalize_reviews(deduplicate_by_review_id(df, tiebreakers), run_date)

    rank_input = clean(keyed.withColumn("review_text", F.when(has_text(), "text")))
    rank_input = rank_input.select("review_id.*", "product_name", "review_date")
    ranks = with_row_rank(rank_input, like=fill_defaults(raw, date_literal(run_date)))
    ranks = ranks.selectExpr("struct(review_id) AS review_id", "row_rank")
    ranked = clean(keyed).join(ranks.hint("merge"), "review_id")
    return ranked.withColumn("review_id", F.col("review_id.review_id")).select(
        *schemas.UNSCORED_REVIEWS.names, "row_rank"
    )
