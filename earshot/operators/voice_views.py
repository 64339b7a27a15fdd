"""Panels for the dashboard's voice tab, built from the theme, aspect, pain point and segment tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.labels import SEGMENTS, score_band, customer_segment
from earshot.functions.literals import format_sql_strings
from earshot.functions.numbers import percent
from earshot.functions.text import capitalise_first
from earshot.operators.keyword_joins import match_keywords
from earshot.operators.ordering import top
from earshot.operators.pains import MIN_REPORTS, match_pain_points
from earshot.operators.pattern_joins import Patterns
from earshot.operators.tallies import combine_single_rows, aggregate_by_tag
from earshot.operators.themes import MIN_MENTIONS
from earshot.operators.word_joins import WordList
from earshot.sources.scratch import checkpoint

# Thresholds that the absolute mean sentiment must exceed to be displayed as good or bad.
THEME_MARGIN = 0.1
ASPECT_MARGIN = 0.15


def theme_order() -> list[Column]:
    return [F.desc("mention_count"), F.asc("theme")]


def pain_order() -> list[Column]:
    return [F.desc("frequency"), F.asc("pain_point")]


def segment_order() -> Column:
    return F.expr(
        f"array_position(array({format_sql_strings(SEGMENTS)}), segment_name)"
    )


def build_segment_panel(segments: DataFrame) -> DataFrame:
    """Build one card per segment with its display position and its start and end offsets in the stacked bar."""
    window = Window.orderBy(segment_order())
    share = F.col("pct_of_total").cast("decimal(4,1)")
    return segments.select(
        "segment_name",
        F.row_number().over(window).alias("position"),
        F.expr("segment_name || 's' AS card_title"),
        *segments.drop("segment_name").columns,
        F.expr("double(round(cast(avg_rating AS decimal(12,2)), 1)) AS card_rating"),
        (F.sum(share).over(window) - share).cast("double").alias("bar_start"),
        F.sum(share).over(window).cast("double").alias("bar_end"),
    )


def build_theme_cloud(themes: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most mentioned themes, each with its weight relative to the top theme and a sentiment band."""
    return top(themes, limit, theme_order()).select(
        "theme",
        "position",
        "theme_category",
        "mention_count",
        "avg_sentiment",
        F.expr("mention_count / max(mention_count) OVER () AS relative_weight"),
        _sentiment_band("avg_sentiment", THEME_MARGIN),
    )


def build_aspect_matrix(aspects: DataFrame, max_aspects: int = 7) -> DataFrame:
    """Build heat map cells for every product and the first ``max_aspects`` aspects that appear in product order.

    ``aspects`` is read twice, so it should be stored or checkpointed.
    """
    first_seen = aspects.groupBy("aspect").agg(
        F.min("product_name").alias("first_product")
    )
    aspect_names = [
        row.aspect
        for row in first_seen.orderBy("first_product", "aspect").take(max_aspects)
    ]
    score_map = F.expr(
        "map_from_entries(collect_list(struct(aspect, avg_compound))) AS cells"
    )
    explode_expr = f"posexplode(cast(array({format_sql_strings(aspect_names)}) AS array<string>)) AS (place, aspect)"
    return (
        aspects.groupBy("product_name")
        .agg(score_map)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "product_name",
            "aspect",
            "place + 1 AS column_no",
            "cells[aspect] AS avg_compound",
        )
        .select("*", _sentiment_band("avg_compound", ASPECT_MARGIN))
    )


def get_best_and_worst_aspects(
    aspects: DataFrame, limit: int = 5, quote_length: int = 180
) -> DataFrame:
    """Return the best and worst product aspects that have a quote. The worst sort in reverse, including tie-breaks."""
    is_positive = F.col("avg_compound") > 0
    sample = F.when(is_positive, F.col("sample_positive")).otherwise(
        F.col("sample_negative")
    )
    candidates = aspects.filter("avg_compound != 0").select(
        F.when(is_positive, "love").otherwise("hate").alias("list_name"),
        "product_name",
        "aspect",
        "avg_compound",
        F.substring(sample, 1, quote_length).alias("quote"),
    )
    tie_breaker = F.struct("product_name", "aspect")
    order = [
        F.abs("avg_compound").desc(),
        F.when(is_positive, tie_breaker),
        tie_breaker.desc(),
    ]
    ranked = top(
        candidates.filter("quote IS NOT NULL"), limit, order, within=["list_name"]
    )
    return ranked.select(
        "list_name", "position", "product_name", "aspect", "avg_compound", "quote"
    )


def build_pain_insights(pain_points: DataFrame, max_cards: int = 6) -> DataFrame:
    """Rank all pain points by frequency, adding bar lengths and an action card title for the top ``max_cards``.

    The table has only one row per pain pattern, so its windows need no partitioning.
    """
    ranked = pain_points.selectExpr(
        "*", "row_number() OVER (ORDER BY frequency DESC, pain_point) AS position"
    )
    return ranked.select(
        "pain_point",
        "position",
        "product_name",
        "frequency",
        "severity_score",
        "recommended_action",
        percent("frequency", F.expr("max(frequency) OVER ()")).alias("bar_pct"),
        F.when(F.col("position") <= max_cards, capitalise_first("pain_point")).alias(
            "card_title"
        ),
    )


def compute_voice_kpis(
    themes: DataFrame, pain_points: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return one row with the top theme and pain point ('-' if there is none) and the promoter and detractor shares."""
    shares = [
        segments.filter(F.col("segment_name") == name).selectExpr(
            f"customer_count AS {name.lower()}_count",
            f"pct_of_total AS {name.lower()}_pct",
        )
        for name in ("Promoter", "Detractor")
    ]
    top_theme = themes.orderBy(*theme_order()).limit(1).selectExpr("theme AS top_theme")
    top_pain_point = (
        pain_points.orderBy(*pain_order())
        .limit(1)
        .selectExpr("pain_point AS top_pain_point")
    )
    return combine_single_rows(top_theme, top_pain_point, *shares).fillna("-").fillna(0)


def compute_voice_kpis_from_reviews(
    reviews: DataFrame, keywords: WordList, patterns: Patterns
) -> DataFrame:
    """Run ``compute_voice_kpis`` without stored voice tables, counting only the required tags in a single pass."""
    reviews, matched_themes = match_keywords(reviews, keywords)
    reviews, matched_pain_points = match_pain_points(reviews, patterns)
    tags = {
        "theme": matched_themes,
        "pain": matched_pain_points,
        "segment": F.array(customer_segment()),
    }
    counts = checkpoint(
        aggregate_by_tag(reviews, tags).select("kind", "tag", "reviews")
    )

    def get_tag_counts(kind: str, min_reviews: int, *columns: str) -> DataFrame:
        return (
            counts.filter((F.col("kind") == kind) & (F.col("reviews") >= min_reviews))
            .drop("kind")
            .toDF(*columns)
        )

    share = percent("customer_count", F.expr("sum(customer_count) OVER ()"), 1)
    return compute_voice_kpis(
        get_tag_counts("theme", MIN_MENTIONS, "theme", "mention_count"),
        get_tag_counts("pain", MIN_REPORTS, "pain_point", "frequency"),
        get_tag_counts("segment", 1, "segment_name", "customer_count").withColumn(
            "pct_of_total", share
        ),
    )


def _sentiment_band(score_col: str, threshold: float) -> Column:
    return score_band(
        F.col(score_col) > threshold, F.col(score_col) < -threshold
    ).alias("band")
