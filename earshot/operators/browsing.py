"""Filtering, search and pagination for the review list."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.dates import NULL_DATE_SORT_KEY, recency_sort_key, season
from earshot.functions.literals import sql_string
from earshot.functions.text import preview
from earshot.operators.ordering import in_order, with_row_number, top
from earshot.sources.scratch import checkpoint

PAGE_SIZE, PREVIEW_LENGTH = 20, 140

_DISPLAY_COLUMNS = ("id", "review_date", "product_name", "rating", "sentiment_compound")
_CURSOR_SCHEMA = "struct<age int, product_name string, review_id string, id long>"


@dataclass(frozen=True)
class Filters:
    """The dashboard's five filters. Each requires an exact match; None disables the filter."""

    product_name: str | None = None
    sentiment_label: str | None = None
    season: str | None = None
    source: str | None = None
    rating: int | None = None

    def condition(self, stored_season: Column | None = None) -> Column:
        """Build the filter predicate.

        A filter on ``stored_season`` can be pushed down to Parquet; one on a season derived from the date cannot.
        """
        column_overrides = {
            "season": season() if stored_season is None else stored_season
        }
        active_filters = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        predicates = [
            column_overrides.get(name, F.col(name)) == value
            for name, value in active_filters.items()
        ]
        return reduce(and_, predicates, F.lit(True))


def with_season(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("season", season())


def review_sort_order() -> list[Column]:
    """Return the review list's sort keys: newest first with null dates last, then product and its ``row_rank``."""
    return [recency_sort_key(), F.col("product_name"), F.col("review_id")]


def sort_newest_first(reviews: DataFrame) -> DataFrame:
    """Sort all reviews in list order. The sort key is unique, so even a skewed date is split across many tasks."""
    return in_order(reviews, review_sort_order())


def get_facet_options(reviews: DataFrame) -> DataFrame:
    """Return the distinct products and sources as filter options, numbered in sort order within each facet."""
    options_df = reviews.selectExpr(
        "stack(2, 'product', product_name, 'source', source) AS (facet, option_value)"
    )
    return with_row_number(
        checkpoint(options_df.distinct()),
        "position",
        ["option_value"],
        within=["facet"],
    )


def searchable_text() -> Column:
    """Concatenate and lowercase a review's text, product and source."""
    return F.expr("lower(concat(review_text, product_name, source))")


def record() -> Column:
    """Serialize a review's field names and values as the lowercase JSON object that the explorer searches."""
    fields = F.struct(
        *[name for name in schemas.SCORED_REVIEWS.names if name != "id"],
        season().alias("season"),
    )
    return F.lower(F.to_json(fields, {"ignoreNullFields": "false"}))


def matches_term(term: str, all_fields: bool = False) -> Column:
    """Build a case-insensitive match for ``term`` in ``searchable_text``, or in ``record`` if ``all_fields`` is set.

    An empty term matches every review without reading any text columns.
    """
    return (
        (record() if all_fields else searchable_text()).contains(term.lower())
        if term
        else F.lit(True)
    )


def search_reviews(reviews: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` and matching review (see ``matches_term``), using a single scan."""
    return _hits(reviews, searchable_text(), terms)


def search_all_fields(
    reviews: DataFrame, terms: Sequence[str], limit: int = 100
) -> DataFrame:
    """Search all field names and values, returning each term's first ``limit`` hits in list order and ``total_hits``."""
    output_columns = [
        "id",
        "review_date",
        "customer_name",
        "product_name",
        "sentiment_label",
    ]
    hits_df = checkpoint(
        _hits(reviews, record(), terms).select("term", "review_id", *output_columns)
    )
    totals_df = hits_df.groupBy("term").agg(F.count("*").alias("total_hits"))
    top_hits_df = top(hits_df, limit, review_sort_order(), within=["term"])
    return top_hits_df.join(totals_df, "term").select(
        "term", "position", "total_hits", *output_columns
    )


def paginate_by_offset(
    reviews: DataFrame,
    pages: Sequence[int],
    page_size: int = PAGE_SIZE,
    preview_length: int = PREVIEW_LENGTH,
) -> DataFrame:
    """Return the requested zero-based pages of the review list. Pages past the end are clamped to the last page.

    Daily counts identify the days each page spans, so only reviews from those days are checkpointed and sorted.
    """
    if not pages or min(pages) < 0:
        raise ValueError("request at least one page, counting from 0")
    hits_df = reviews.select(
        *_DISPLAY_COLUMNS,
        "review_id",
        recency_sort_key().alias("age"),
        _preview_column(preview_length),
    )
    pages_sql = ", ".join(f"{page}L" for page in dict.fromkeys(pages))
    # These unpartitioned windows process only one row per calendar day. The result has one row per day and page.
    page_days_df = checkpoint(
        hits_df.groupBy("age")
        .count()
        .withColumn("through", F.sum("count").over(Window.orderBy("age")))
        .selectExpr(
            "age",
            "through - count AS earlier",
            "through",
            "max(through) OVER () AS total_hits",
        )
        .selectExpr("*", f"explode(array({pages_sql})) AS requested_page")
        .selectExpr(
            "*", f"least(requested_page, (total_hits - 1) div {page_size}) AS page"
        )
        .filter(
            f"page BETWEEN earlier div {page_size} AND (through - 1) div {page_size}"
        )
    )
    candidates_df = checkpoint(hits_df.join(F.broadcast(page_days_df), "age", "semi"))
    return (
        with_row_number(
            candidates_df, "place", ["product_name", "review_id"], within=["age"]
        )
        .join(F.broadcast(page_days_df), "age")
        .selectExpr(
            "requested_page",
            "earlier + place AS position",
            "page",
            "total_hits",
            *_DISPLAY_COLUMNS,
            "preview",
        )
        .filter(f"(position - 1) div {page_size} = page")
    )


def paginate_by_cursor(
    reviews: DataFrame,
    cursor: str = "",
    page_size: int = PAGE_SIZE,
    backwards: bool = False,
) -> DataFrame:
    """Return the page after ``cursor``, or before it if ``backwards`` is set, using keyset pagination.

    Each row includes its own cursor. An empty cursor returns the first page, or the last if ``backwards`` is set.
    Any page, however deep, takes a single scan in which each task keeps only its top ``page_size`` rows. Reviews
    added between requests do not shift the pages.
    """
    sort_key = F.struct(*review_sort_order(), "id").cast(_CURSOR_SCHEMA)
    if cursor:
        try:
            cursor_fields = json.loads(bytes.fromhex(cursor))
            cursor_date = F.date_from_unix_date(
                F.lit(
                    None
                    if cursor_fields["age"] == NULL_DATE_SORT_KEY
                    else -cursor_fields["age"]
                )
            )
        except (ValueError, KeyError, TypeError) as error:
            raise ValueError(f"{cursor!r} is no cursor of the review list") from error
        cursor_key = F.from_json(F.lit(json.dumps(cursor_fields)), _CURSOR_SCHEMA)
        review_date = F.col("review_date")
        # The date predicate is logically redundant, but it can be pushed down to Parquet.
        predicate = (
            sort_key < cursor_key
            if backwards
            else (sort_key > cursor_key)
            & ((review_date <= cursor_date) | review_date.isNull())
        )
        reviews = reviews.filter(predicate)
    keyed_df = reviews.withColumn("place", sort_key)
    page_df = (
        keyed_df.orderBy(F.desc("place") if backwards else "place")
        .limit(page_size)
        .orderBy("place")
    )
    return page_df.select(
        *_DISPLAY_COLUMNS,
        _preview_column(PREVIEW_LENGTH),
        F.hex(F.to_json("place")).alias("cursor"),
    )


def _preview_column(length: int) -> Column:
    return preview("review_text", length).alias("preview")


def _hits(
    reviews: DataFrame, lowercase_text: Column, terms: Sequence[str]
) -> DataFrame:
    match_exprs = [
        f"if(contains(_searched, {sql_string(term.lower())}), {sql_string(term)}, NULL)"
        for term in dict.fromkeys(terms)
    ]
    matched_terms_sql = f"explode(array_compact(array({', '.join([*match_exprs, 'string(NULL)'])}))) AS term"
    return reviews.withColumn("_searched", lowercase_text).selectExpr(
        matched_terms_sql, *reviews.columns
    )
