"""Aspect-based sentiment analysis of products, with aspects such as sizing or price detected by keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.functions.numbers import mean_score
from earshot.functions.text import sentences
from earshot.functions.valence import Lexicon
from earshot.operators.cleaning import quote_candidate
from earshot.operators.joins import join_lookup
from earshot.operators.keyword_joins import KeywordGroups, match_keyword_groups
from earshot.operators.scoring import score, with_tag_columns
from earshot.operators.tallies import sum_measures, review_aggregates
from earshot.sources.scratch import checkpoint

AspectKeywords = KeywordGroups

# Minimum number of mentions for a product's aspect to be reported.
MIN_MENTIONS = 2
MAX_QUOTE_LENGTH = 200


def extract_aspect_mentions(reviews: DataFrame, aspects: AspectKeywords) -> DataFrame:
    """Return one row per review and mentioned ``aspect``."""
    matched_df, matched_aspects = match_keyword_groups(reviews, aspects)
    return matched_df.select(
        *reviews.columns, F.explode(matched_aspects).alias("aspect")
    )


def aspect_sentiment(
    reviews: DataFrame,
    aspects: AspectKeywords,
    min_mentions: int = MIN_MENTIONS,
    quote_length: int = MAX_QUOTE_LENGTH,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Compute mention counts by polarity and mean sentiment per product and aspect.

    Includes the latest positive and negative quotes. ``lexicon`` is required if the reviews are not yet scored.
    """

    def latest_quote(label: str) -> Column:
        return F.expr(f"min(quotable) FILTER (WHERE sentiment_label = '{label}')")[
            "quote"
        ]

    reviews, matched_aspects = match_keyword_groups(reviews, aspects)
    aggregates_df = (
        with_tag_columns(reviews, {"aspects": matched_aspects}, lexicon)
        .withColumn("quotable", quote_candidate(reviews, quote_length))
        .withColumn("aspect", F.explode("aspects"))
        .groupBy("product_name", "aspect")
        .agg(
            *review_aggregates(),
            latest_quote("Positive").alias("sample_positive"),
            latest_quote("Negative").alias("sample_negative"),
        )
    )
    return build_aspects_from_aggregates(aggregates_df, min_mentions)


def build_aspects_from_aggregates(
    aggregates_df: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Build the aspect table from aggregates by product and ``aspect`` that include both sample quote columns."""
    return aggregates_df.filter(F.col("reviews") >= min_mentions).select(
        "product_name",
        "aspect",
        *_polarity_count_columns("mentions"),
        mean_score(digits=4).alias("avg_compound"),
        "sample_positive",
        "sample_negative",
    )


def sentence_aspect_sentiment(
    reviews: DataFrame,
    lexicon: Lexicon,
    aspects: AspectKeywords,
    min_sentences: int = 2,
) -> DataFrame:
    """Compute sentence-level aspect sentiment, so that a mixed review counts as both positive and negative.

    Only sentences that mention an aspect are scored.
    """
    sentences_df = reviews.select(
        "id", "product_name", F.explode(sentences()).alias("sentence")
    )
    sentences_df, matched_aspects = match_keyword_groups(
        sentences_df, aspects, "sentence"
    )
    matched_df = sentences_df.withColumn(
        "aspects", evaluate_once(matched_aspects)
    ).filter("size(aspects) > 0")
    return (
        score(matched_df, lexicon, "sentence")
        .withColumn("aspect", F.explode("aspects"))
        .groupBy("product_name", "aspect")
        .agg(*review_aggregates(), F.count_distinct("id").alias("review_count"))
        .filter(F.col("reviews") >= min_sentences)
        .select(
            "product_name",
            "aspect",
            *_polarity_count_columns("sentences"),
            "review_count",
            mean_score().alias("avg_compound"),
        )
    )


def aspect_benchmark(
    reviews: DataFrame, products: DataFrame, aspects: AspectKeywords
) -> DataFrame:
    """Compare each catalogue product with the rest of its category on the aspects listed in the catalogue.

    Peer metrics are the category totals minus the product's own, which avoids a self-join on products.
    """
    measures = ["reviews", "units"]
    peer_keys = ["product_category", "aspect"]
    product_totals_df = checkpoint(
        extract_aspect_mentions(reviews, aspects)
        .groupBy("product_name", "aspect")
        .agg(*review_aggregates())
    )
    category_totals_df = checkpoint(
        product_totals_df.join(products, "product_name")
        .groupBy(*peer_keys)
        .agg(*sum_measures(measures))
        .withColumnsRenamed({name: f"category_{name}" for name in measures})
    )
    catalogue_aspects_df = products.select(
        "product_name",
        "product_category",
        F.expr("explode(array_distinct(array_compact(aspects))) AS aspect"),
    )
    peer_reviews = F.expr("category_reviews - reviews")
    peer_units = F.expr("category_units - units")
    return (
        join_lookup(
            catalogue_aspects_df,
            category_totals_df,
            peer_keys,
            spread_by=["product_name"],
        )
        .join(product_totals_df, ["product_name", "aspect"], "left")
        .fillna(0)
        .select(
            "product_name",
            "aspect",
            "product_category",
            F.col("reviews").alias("mentions"),
            mean_score().alias("avg_compound"),
            peer_reviews.alias("peer_mentions"),
            mean_score(peer_units, peer_reviews).alias("peer_avg_compound"),
        )
    )


def _polarity_count_columns(suffix: str) -> list[Column]:
    count_exprs = {
        "positive": "positives",
        "negative": "negatives",
        "neutral": "reviews - positives - negatives",
    }
    return [
        F.expr(f"{expr} AS {polarity}_{suffix}")
        for polarity, expr in count_exprs.items()
    ]
