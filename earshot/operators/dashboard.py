"""Metrics for the dashboard's sentiment tab. Each accepts all scored reviews or a filtered subset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_total
from earshot.functions.dates import SEASONS, format_month, month_number, season
from earshot.functions.labels import LABELS, score_band
from earshot.functions.numbers import mean_score, percent
from earshot.operators.browsing import Filters, with_season
from earshot.operators.campaigns import click_through_rate, conversion_rate
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import with_row_number
from earshot.operators.tallies import (
    sum_measures,
    combine_single_rows,
    union_all,
    review_aggregates,
    aggregate_by_condition,
)
from earshot.sources.scratch import checkpoint, written

# A season is good above this mean sentiment, and bad at or below zero.
GOOD_SEASON_THRESHOLD = 0.3

# Target number of pre-aggregated rows that each facet cube task expands.
AGGREGATE_ROWS_PER_TASK = 25_000


def compute_kpis(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row with the review count, mean sentiment (unscored reviews count as 0) and best campaign rates."""
    review_kpis = reviews.agg(*review_aggregates()).select(
        F.col("reviews").alias("total_reviews"),
        F.zeroifnull(mean_score(digits=4)).alias("avg_sentiment"),
    )
    campaign_kpis = campaigns.select(
        click_through_rate(), conversion_rate()
    ).selectExpr(
        "if(count(*) = 0, 0, max(ctr)) AS best_ctr",
        "if(count(*) = 0, 0, max(conversion_rate)) AS best_conversion",
    )
    return combine_single_rows(review_kpis, campaign_kpis)


def compute_label_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the review count and percentage for each of the three sentiment labels."""
    conditions = {label: F.col("sentiment_label") == label for label in LABELS}
    return aggregate_by_condition(reviews, "sentiment_label", conditions).select(
        "sentiment_label",
        F.col("reviews").alias("review_count"),
        F.zeroifnull(percent("reviews", "all_reviews", 1)).alias("pct"),
    )


def compute_filtered_kpis(
    reviews: DataFrame, selections: Mapping[str, Filters]
) -> DataFrame:
    """Compute counts, mean sentiment and percentages for each named filter selection in a single pass."""
    conditions = {name: filters.condition() for name, filters in selections.items()}
    kpis = aggregate_by_condition(reviews, "selection", conditions).select(
        "selection",
        F.col("reviews").alias("matched"),
        F.col("all_reviews").alias("total_reviews"),
        F.col("positives").alias("positive_count"),
        F.col("negatives").alias("negative_count"),
        F.expr("reviews - positives - negatives AS neutral_count"),
        mean_score(digits=3).alias("avg_sentiment"),
        percent("positives", "reviews", 1).alias("positive_pct"),
        percent("negatives", "reviews", 1).alias("negative_pct"),
    )
    return kpis.fillna(0)


def build_chart_series(
    reviews: DataFrame, products: DataFrame, focal: str
) -> DataFrame:
    """Union the product sentiment, monthly volume and seasonal sentiment series, to refresh charts on a filter change.

    ``chart`` is 'product', 'month' or 'season'; columns that do not apply to a chart are null in its rows.
    """
    chart_input = checkpoint(
        reviews.select(
            "product_name", "review_date", "sentiment_compound", "sentiment_label"
        )
    )
    charts = {
        "product": rank_products_by_sentiment(chart_input, products),
        "month": compute_monthly_volume(chart_input, focal),
        "season": compute_seasonal_sentiment(chart_input),
    }
    return union_all(
        [
            series.select(F.lit(name).alias("chart"), "*")
            for name, series in charts.items()
        ]
    )


def build_facet_cube(reviews: DataFrame) -> DataFrame:
    """Compute metrics for every combination of the five filters, where null means any value.

    Reviews are pre-aggregated per product and across all products. The aggregates are partitioned by product
    before expanding into the 16 grouping sets of the other filters, so the expanded rows are never shuffled.
    """
    facets = [field.name for field in fields(Filters)]
    other_facets = [name for name in facets if name != "product_name"]
    base_aggregates = written(
        with_season(reviews)
        .withColumn("product_name", explode_with_total(F.array("product_name")))
        .groupBy(*facets)
        .agg(*review_aggregates())
    )
    return (
        base_aggregates.repartition(
            base_aggregates.count() // AGGREGATE_ROWS_PER_TASK + 1, "product_name"
        )
        .withColumn(
            "subset", F.expr(f"explode(sequence(0, {2 ** len(other_facets) - 1}))")
        )
        .withColumns(
            {
                name: F.expr(f"if(bit_get(subset, {bit}) = 1, {name}, NULL)")
                for bit, name in enumerate(other_facets)
            }
        )
        .groupBy(*facets, "subset")
        .agg(*sum_measures())
        .select(
            *facets,
            F.col("reviews").alias("review_count"),
            F.col("positives").alias("positive_count"),
            F.col("negatives").alias("negative_count"),
            mean_score().alias("avg_sentiment"),
        )
    )


def rank_products_by_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all reviewed products by their share of positive reviews; ``short_name`` omits the brand prefix."""
    aggregates = checkpoint(reviews.groupBy("product_name").agg(*review_aggregates()))
    ranked = with_row_number(
        aggregates,
        "position",
        [F.expr("(reviews - positives) / reviews"), "product_name"],
    )
    return ranked.join(
        _get_brand_prefix_lengths(aggregates, products), "product_name", "left"
    ).select(
        "product_name",
        F.expr("substring(product_name, coalesce(brand_length + 2, 1)) AS short_name"),
        F.col("reviews").alias("total_reviews"),
        percent("positives", "reviews", 1).alias("positive_pct"),
        percent("negatives", "reviews", 1).alias("negative_pct"),
        "position",
    )


def compute_monthly_volume(
    reviews: DataFrame, focal: str, num_other_products: int = 5
) -> DataFrame:
    """Count reviews per month for products whose name contains ``focal``, and for all other products."""
    is_focal = F.col("product_name").contains(focal)
    return (
        reviews.groupBy(month_number().alias("month"))
        .agg(
            F.count_if(is_focal).alias("focal_reviews"),
            F.count_if(~is_focal).alias("other_reviews"),
        )
        .select(
            format_month().alias("review_month"),
            "focal_reviews",
            "other_reviews",
            (F.col("other_reviews") / num_other_products).alias("other_avg"),
        )
    )


def compute_seasonal_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute the mean sentiment and band for each of the four seasons, across all years."""
    avg_sentiment = F.zeroifnull(mean_score())
    return aggregate_by_condition(
        reviews, "season", {name: season() == name for name in SEASONS}
    ).select(
        "season",
        "position",
        F.col("reviews").alias("review_count"),
        F.zeroifnull(mean_score(digits=3)).alias("avg_sentiment"),
        score_band(avg_sentiment > GOOD_SEASON_THRESHOLD, avg_sentiment <= 0).alias(
            "band"
        ),
    )


def _get_brand_prefix_lengths(
    product_names: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the length of the longest catalogue brand that is a whole-word prefix of each product name."""
    prefixes = product_names.selectExpr(
        "product_name",
        """explode(transform(regexp_extract_all(product_name, ' ', 0),
                             (space, i) -> substring_index(product_name, ' ', i + 1))) AS brand""",
    )
    brands = checkpoint(products.select("brand").distinct())
    brand_prefixes = join_lookup(prefixes, brands, ["brand"], ["product_name"], "semi")
    return brand_prefixes.groupBy("product_name").agg(
        F.max(F.length("brand")).alias("brand_length")
    )
