"""Detect review themes using a curated list of keywords."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_total
from earshot.functions.dates import format_month, month_number
from earshot.functions.literals import create_small_df
from earshot.functions.numbers import mean_score, percent
from earshot.functions.valence import Lexicon
from earshot.operators.joins import join_lookup
from earshot.operators.keyword_joins import (
    KeywordGroups,
    match_keyword_groups,
    match_keywords,
)
from earshot.operators.scoring import with_tag_columns
from earshot.operators.tallies import sum_measures, review_aggregates
from earshot.operators.word_joins import WordList
from earshot.sources.scratch import checkpoint

# An in-memory mapping of keyword to category, or a two-column DataFrame of keywords and their categories.
ThemeKeywords = Mapping[str, str] | DataFrame

# Minimum number of mentions for a keyword to count as a theme.
MIN_MENTIONS = 3

TALLY_KEY = ("theme", "product_name")


def most_reviewed_product() -> Column:
    """Select the most reviewed product from per-product aggregates, breaking ties by ascending name."""
    return F.expr(
        "min_by(product_name, struct(-reviews, product_name)) AS product_name"
    )


def theme_tallies(
    reviews: DataFrame, keywords: WordList, lexicon: Lexicon | None = None
) -> DataFrame:
    """Aggregate reviews by product and matched keyword (``theme``). A null theme marks the product's total row."""
    reviews, matched_themes = match_keywords(reviews, keywords)
    tagged = with_tag_columns(reviews, {"themes": matched_themes}, lexicon)
    return (
        tagged.withColumn("theme", explode_with_total(F.col("themes")))
        .groupBy(*TALLY_KEY)
        .agg(*review_aggregates())
    )


def build_themes_from_aggregates(
    aggregates: DataFrame, keywords: ThemeKeywords, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Build the theme table from the per-product output of ``theme_tallies``."""
    if not isinstance(keywords, DataFrame):
        keywords = create_small_df(
            aggregates.sparkSession,
            keywords.items(),
            "keyword string, theme_category string",
        )
    return (
        aggregates.filter("theme IS NOT NULL")
        .groupBy("theme")
        .agg(*sum_measures(), most_reviewed_product())
        .filter(F.col("reviews") >= min_mentions)
        .join(keywords.toDF("theme", "theme_category"), "theme", "left")
        .select(
            "theme",
            "theme_category",
            F.col("reviews").alias("mention_count"),
            mean_score(digits=4).alias("avg_sentiment"),
            "product_name",
        )
    )


def review_themes(
    reviews: DataFrame,
    keywords: ThemeKeywords,
    min_mentions: int = MIN_MENTIONS,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Return each keyword's mention count, mean sentiment and top product. A review counts once per keyword.

    Unscored reviews require a ``lexicon``.
    """
    return build_themes_from_aggregates(
        theme_tallies(reviews, keywords, lexicon), keywords, min_mentions
    )


def theme_category_trend(reviews: DataFrame, keywords: ThemeKeywords) -> DataFrame:
    """Compute each theme category's monthly share of reviews and mean sentiment."""
    dated_reviews, categories = match_keyword_groups(
        reviews.filter("review_date IS NOT NULL"), _group_keywords_by_category(keywords)
    )
    return (
        dated_reviews.withColumn("theme_category", explode_with_total(categories))
        .groupBy(month_number().alias("month"), "theme_category")
        .agg(*review_aggregates())
        .withColumn("month_reviews", F.max("reviews").over(Window.partitionBy("month")))
        .filter("theme_category IS NOT NULL")
        .select(
            format_month().alias("review_month"),
            "theme_category",
            F.col("reviews").alias("review_count"),
            mean_score().alias("avg_sentiment"),
            percent("reviews", "month_reviews").alias("share_pct"),
        )
    )


def frequent_theme_sets(
    reviews: DataFrame,
    keywords: WordList,
    min_support: float = 0.005,
    min_reviews: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of two or more keywords, with their review count and mean sentiment.

    FP-growth mines the itemsets. Sentiment is then summed over the distinct keyword combinations in the
    reviews, and each itemset is tested only against combinations that contain its least frequent keyword.
    """
    reviews, matched_themes = match_keywords(reviews, keywords)
    baskets = checkpoint(
        reviews.select(
            matched_themes.alias("items"), "sentiment_compound", "sentiment_label"
        )
    )
    total_count, multi_item_count = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(min_reviews, math.ceil(Fraction(str(min_support)) * total_count), 1)
    if multi_item_count < min_count:
        return create_small_df(
            reviews.sparkSession,
            [],
            "themes array<string>, review_count bigint, avg_sentiment double",
        )

    baskets = baskets.filter("size(items) > 1")
    frequent_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / multi_item_count)
        .fit(baskets)
        .freqItemsets.filter("size(items) > 1")
    )
    # FP-growth lists the least frequent item of an itemset first.
    theme_sets = checkpoint(
        frequent_itemsets.selectExpr(
            "sort_array(items) AS themes", "items[0] AS keyword"
        )
    )
    combinations = (
        baskets.groupBy("items")
        .agg(*review_aggregates())
        .withColumn("keyword", F.explode("items"))
    )
    return (
        join_lookup(combinations, theme_sets, ["keyword"], ["items"], "inner")
        .filter("forall(themes, theme -> array_contains(items, theme))")
        .groupBy("themes")
        .agg(*sum_measures())
        .select(
            "themes",
            F.col("reviews").alias("review_count"),
            mean_score().alias("avg_sentiment"),
        )
    )


def _group_keywords_by_category(keywords: ThemeKeywords) -> KeywordGroups:
    if isinstance(keywords, DataFrame):
        return keywords.select(keywords[1], keywords[0])
    categories: dict[str, list[str]] = {}
    for keyword, category in keywords.items():
        categories.setdefault(category, []).append(keyword)
    return categories
