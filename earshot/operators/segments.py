"""Promoter, passive and detractor segments. Segments are assigned per review, not per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_total
from earshot.functions.dates import format_month, month_number
from earshot.functions.labels import customer_segment
from earshot.functions.numbers import mean_score, percent, ratio
from earshot.functions.valence import Lexicon
from earshot.operators.aspects import AspectKeywords
from earshot.operators.cleaning import has_known_customer
from earshot.operators.joins import join_lookup
from earshot.operators.keyword_joins import match_keyword_groups, match_keywords
from earshot.operators.ordering import top, with_lag
from earshot.operators.pains import (
    PainActions,
    match_pain_points,
    with_recommended_action,
)
from earshot.operators.pattern_joins import Patterns
from earshot.operators.scoring import with_tag_columns
from earshot.operators.tallies import sum_measures, union_all, review_aggregates
from earshot.operators.word_joins import WordList
from earshot.sources.scratch import checkpoint
from earshot.sources.staging import StagingArea, is_hot_key

TALLY_KEY = ("product_name", "segment_name", "theme")


def with_segment(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("segment_name", customer_segment())


def segment_tallies(
    reviews: DataFrame, keywords: WordList, staging: StagingArea | None = None
) -> DataFrame:
    """Aggregate reviews and sum ``ratings`` by segment, product and theme. A null theme marks the total row.

    With ``staging``, reviews are first bucketed by product, so each aggregate is shuffled once, not once per task.
    """
    prepared, matched_themes = match_keywords(reviews, keywords)
    if staging:
        review_cols = [
            "product_name",
            "rating",
            "sentiment_compound",
            "sentiment_label",
            matched_themes.alias("themes"),
        ]
        prepared = staging.by(
            prepared.select(*review_cols),
            "product_name",
            split=is_hot_key(reviews, "product_name"),
        )
        matched_themes = F.col("themes")
    return (
        with_segment(prepared)
        .withColumn("theme", explode_with_total(matched_themes))
        .groupBy(*TALLY_KEY)
        .agg(*review_aggregates(), F.sum("rating").alias("ratings"))
    )


def build_segments_from_aggregates(
    aggregates: DataFrame, top_themes: int = 5, top_products: int = 3
) -> DataFrame:
    """Build the segment table from the stored or checkpointed output of ``segment_tallies``."""
    measures = ["reviews", "units", "ratings"]
    totals = aggregates.filter("theme IS NULL").select("segment_name", *measures)
    mention_counts = aggregates.groupBy(
        "segment_name",
        F.expr("theme IS NOT NULL AS is_theme"),
        F.expr("coalesce(theme, product_name) AS name"),
    ).agg(F.sum("reviews").alias("mentions"))
    top_ranked = top(
        mention_counts,
        max(top_themes, top_products),
        [F.desc("mentions"), "name"],
        ["segment_name", "is_theme"],
    )

    def collect_ranked_names(condition: str) -> Column:
        return F.expr(
            f"sort_array(collect_list(struct(position, name)) FILTER (WHERE {condition})).name"
        )

    return (
        union_all([totals, top_ranked])
        .groupBy("segment_name")
        .agg(
            *sum_measures(measures),
            collect_ranked_names(f"is_theme AND position <= {top_themes}").alias(
                "top_themes"
            ),
            collect_ranked_names(f"NOT is_theme AND position <= {top_products}").alias(
                "top_products"
            ),
        )
        .select(
            "segment_name",
            F.col("reviews").alias("customer_count"),
            ratio("ratings", "reviews", 2).alias("avg_rating"),
            mean_score(digits=4).alias("avg_sentiment"),
            "top_themes",
            "top_products",
            percent("reviews", F.expr("sum(reviews) OVER ()"), 1).alias("pct_of_total"),
        )
    )


def customer_segments(reviews: DataFrame, keywords: WordList) -> DataFrame:
    """Return each segment's size, mean rating, mean sentiment, and top themes and products."""
    return build_segments_from_aggregates(
        checkpoint(segment_tallies(reviews, keywords))
    )


def tag_reviews(
    reviews: DataFrame,
    keywords: WordList,
    aspects: AspectKeywords,
    patterns: Patterns,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Tag each review with its segment, themes, aspects and pain points, so metrics can be traced back to reviews.

    Unscored reviews require a ``lexicon``.
    """
    reviews, matched_themes = match_keywords(reviews, keywords)
    reviews, matched_aspects = match_keyword_groups(reviews, aspects)
    tagged = with_tag_columns(
        reviews, {"themes": matched_themes, "aspects": matched_aspects}, lexicon
    )
    tagged, matched_pain_points = match_pain_points(tagged, patterns)
    return with_segment(tagged).select(
        "id",
        "product_name",
        "segment_name",
        "themes",
        "aspects",
        matched_pain_points.alias("pain_points"),
    )


def compute_net_promoter_trend(reviews: DataFrame) -> DataFrame:
    """Compute each product's monthly and cumulative net promoter score."""
    monthly_counts = (
        with_segment(reviews.filter("review_date IS NOT NULL"))
        .groupBy("product_name", month_number().alias("month"))
        .agg(
            F.expr("count_if(segment_name = 'Promoter') AS promoters"),
            F.expr("count_if(segment_name = 'Passive') AS passives"),
            F.expr("count_if(segment_name = 'Detractor') AS detractors"),
        )
    )
    net_promoters = F.expr("promoters - detractors")
    total = F.expr("promoters + passives + detractors")
    cumulative_window = Window.partitionBy("product_name").orderBy("month")
    return monthly_counts.select(
        "product_name",
        format_month().alias("review_month"),
        "promoters",
        "passives",
        "detractors",
        percent(net_promoters, total).alias("net_promoter"),
        percent(
            F.sum(net_promoters).over(cumulative_window),
            F.sum(total).over(cumulative_window),
        ).alias("net_promoter_to_date"),
    )


def compute_segment_migration(reviews: DataFrame) -> DataFrame:
    """Aggregate segment transitions between each known customer's consecutive dated reviews."""
    history = checkpoint(
        reviews.filter(has_known_customer() & F.isnotnull("review_date")).select(
            "customer_name",
            F.unix_date("review_date").alias("day"),
            "id",
            customer_segment().alias("to_segment"),
        )
    )
    return (
        with_lag(
            history, ["to_segment", "day"], ["day", "id"], within=["customer_name"]
        )
        .filter("previous IS NOT NULL")
        .groupBy(F.col("previous.to_segment").alias("from_segment"), "to_segment")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_name").alias("customers"),
            F.expr("sum(day - previous.day) / count(*) AS avg_days"),
        )
        .withColumn(
            "share_pct",
            percent("moves", F.sum("moves").over(Window.partitionBy("from_segment"))),
        )
    )


def winback_audience(
    reviews: DataFrame, patterns: Patterns, actions: PainActions
) -> DataFrame:
    """Return known customers whose latest dated review is a detractor review, with their history and top pain point.

    ``detractor_streak`` counts the reviews since their last non-detractor review, and ``top_pain_point`` is the most
    frequent pain point in that streak. Both use aggregations to avoid sorting a customer's reviews in one partition.
    """
    dated_reviews, matched_pain_points = match_pain_points(
        reviews.filter(has_known_customer() & F.isnotnull("review_date")), patterns
    )
    history = checkpoint(
        dated_reviews.select(
            "customer_name",
            F.struct("review_date", "id", "product_name").alias("review"),
            customer_segment().alias("segment_name"),
            matched_pain_points.alias("pains"),
        )
    )
    audience = checkpoint(
        history.groupBy("customer_name")
        .agg(
            F.max("review").alias("latest"),
            F.expr(
                "max(review) FILTER (WHERE segment_name != 'Detractor') AS last_content"
            ),
            F.count("*").alias("review_count"),
            F.expr("bool_or(segment_name = 'Promoter') AS was_promoter"),
        )
        .filter("NOT latest <=> last_content")
    )
    streaks = (
        join_lookup(
            history.filter("segment_name = 'Detractor'"),
            audience,
            ["customer_name"],
            ["review"],
            "inner",
        )
        .filter("last_content IS NULL OR review > last_content")
        .select("customer_name", explode_with_total(F.col("pains")).alias("pain"))
        .groupBy("customer_name", "pain")
        .count()
        .groupBy("customer_name")
        .agg(
            F.max("count").alias("detractor_streak"),
            F.expr(
                "min_by(pain, struct(-count, pain)) FILTER (WHERE pain IS NOT NULL) AS top_pain_point"
            ),
        )
    )
    customers = audience.join(streaks, "customer_name").select(
        "customer_name",
        "latest.id",
        "latest.product_name",
        "latest.review_date",
        "review_count",
        "was_promoter",
        "detractor_streak",
        "top_pain_point",
    )
    return with_recommended_action(customers, actions, "top_pain_point")
