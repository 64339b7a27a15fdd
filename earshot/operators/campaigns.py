"""Marketing campaign metrics, computed from campaign counters and attributed reviews."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.dates import season, parse_strict_date
from earshot.functions.labels import customer_segment
from earshot.functions.numbers import mean_score, percent
from earshot.functions.text import remove_years
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import with_row_number, top, with_lag
from earshot.operators.pains import (
    PainActions,
    aggregate_pain_points,
    with_recommended_action,
)
from earshot.operators.pattern_joins import Patterns
from earshot.operators.tallies import sum_measures, union_all, review_aggregates
from earshot.sources.scratch import checkpoint


def click_through_rate() -> Column:
    """Return clicks as a percentage of impressions, rounded to one decimal; null if there are no impressions."""
    return percent("clicks", "impressions", 1).alias("ctr")


def conversion_rate() -> Column:
    """Return conversions as a percentage of clicks, rounded to one decimal; null if there are no clicks."""
    return percent("conversions", "clicks", 1).alias("conversion_rate")


def get_active_periods(campaigns: DataFrame) -> DataFrame:
    """Return campaigns with a valid date range, with ``first_day`` and ``last_day`` as days since the Unix epoch."""
    return campaigns.select(
        "campaign_id",
        "product_category",
        F.unix_date(parse_strict_date("start_date")).alias("first_day"),
        F.unix_date(parse_strict_date("end_date")).alias("last_day"),
    ).filter("first_day <= last_day")


def campaign_tallies(reviews: DataFrame) -> DataFrame:
    """Aggregate attributed reviews by campaign and product. Unscored reviews count as a score of 0."""
    return (
        reviews.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id", "product_name")
        .agg(*review_aggregates())
    )


def build_metrics_with_reviews(
    aggregates_df: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build metric rows from stored or checkpointed ``campaign_tallies`` output.

    The input must contain all rows for each product it includes. Volume change is relative to the product's
    previous campaign by id, even if that campaign is missing from ``campaigns``.
    """
    volume_change = percent(F.expr("reviews - previous.reviews"), "previous.reviews", 1)
    metrics_df = with_lag(
        aggregates_df, ["reviews"], ["campaign_id"], within=["product_name"]
    ).select(
        "campaign_id",
        "product_name",
        F.col("reviews").alias("total_reviews"),
        mean_score().alias("avg_sentiment"),
        percent("positives", "reviews", 1).alias("positive_pct"),
        percent("negatives", "reviews", 1).alias("negative_pct"),
        F.zeroifnull(volume_change).alias("review_volume_change_pct"),
    )
    joined_df = join_lookup(
        metrics_df,
        _select_campaign_details(campaigns),
        ["campaign_id"],
        ["product_name"],
        "inner",
    )
    return joined_df.selectExpr(*schemas.CAMPAIGN_METRICS.names)


def build_metrics_without_reviews(
    aggregates_df: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build a row with zero review metrics and a null product for each campaign missing from ``aggregates_df``."""
    unmatched_df = _select_campaign_details(campaigns).join(
        aggregates_df.select("campaign_id").distinct(), "campaign_id", "anti"
    )
    unmatched_df = unmatched_df.withColumn("product_name", F.lit(None).cast("string"))
    existing_columns = set(unmatched_df.columns)
    return unmatched_df.selectExpr(
        *[
            (
                field.name
                if field.name in existing_columns
                else f"{field.dataType.simpleString()}(0) AS {field.name}"
            )
            for field in schemas.CAMPAIGN_METRICS
        ]
    )


def build_metrics_from_aggregates(
    aggregates_df: DataFrame, campaigns: DataFrame
) -> DataFrame:
    return build_metrics_with_reviews(aggregates_df, campaigns).unionByName(
        build_metrics_without_reviews(aggregates_df, campaigns)
    )


def campaign_metrics(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute review volume, volume change, sentiment, CTR and conversion rate per campaign and product."""
    return build_metrics_from_aggregates(
        checkpoint(campaign_tallies(reviews)), campaigns
    )


def get_top_campaigns(metrics_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the metric rows with the highest click-through rate. A campaign may appear more than once."""
    top_df = top(
        metrics_df, limit, [F.desc_nulls_last("ctr"), "campaign_id", "product_name"]
    )
    return top_df.select(
        "position",
        "campaign_id",
        "product_name",
        "campaign_name",
        "ctr",
        "conversion_rate",
    )


def compute_campaign_performance(
    campaigns: DataFrame, label_years: Collection[int] = (2024, 2025)
) -> DataFrame:
    """Return each campaign's counters, rates and spend, numbered by start date, with a short chart label."""
    return with_row_number(campaigns, "position", ["start_date", "campaign_id"]).select(
        "campaign_id",
        "position",
        "campaign_name",
        remove_years("campaign_name", label_years).alias("axis_label"),
        "season",
        "impressions",
        "clicks",
        click_through_rate(),
        "conversions",
        conversion_rate(),
        "spend",
    )


def compute_conversion_trend(campaigns: DataFrame) -> DataFrame:
    """Compare each campaign's conversion rate with that of the previous campaign by id."""
    rates_df = campaigns.select(
        "campaign_id", "campaign_name", "season", conversion_rate()
    )
    return with_lag(rates_df, ["conversion_rate"], ["campaign_id"]).selectExpr(
        *rates_df.columns,
        "previous.conversion_rate AS prev_conversion_rate",
        "round(conversion_rate - coalesce(previous.conversion_rate, 0), 1) AS conversion_change",
    )


def campaign_scorecard(
    reviews: DataFrame, campaigns: DataFrame, patterns: Patterns, actions: PainActions
) -> DataFrame:
    """Build one row per campaign with cost per conversion, sentiment, net promoter score and the top pain point."""
    attributed_df = reviews.filter("campaign_id IS NOT NULL")
    net_promoters_sql = "CASE segment WHEN 'Promoter' THEN reviews WHEN 'Detractor' THEN -reviews ELSE 0 END"
    feedback_df = (
        aggregate_pain_points(
            attributed_df,
            patterns,
            ["campaign_id", customer_segment().alias("segment")],
        )
        .repartition("campaign_id")
        .groupBy("campaign_id", "pain_point")
        .agg(*sum_measures(), F.expr(f"sum({net_promoters_sql}) AS lead"))
        .groupBy("campaign_id")
        .agg(
            *[
                F.expr(f"sum({name}) FILTER (WHERE pain_point IS NULL) AS {name}")
                for name in ("reviews", "units", "lead")
            ],
            F.expr(
                "min_by(pain_point, struct(pain_point IS NULL, -reviews, pain_point)) AS top_pain_point"
            ),
        )
    )
    scorecard_df = campaigns.join(feedback_df, "campaign_id", "left").select(
        "campaign_id",
        F.try_divide("spend", "conversions").alias("cost_per_conversion"),
        F.zeroifnull("reviews").alias("total_reviews"),
        mean_score().alias("avg_sentiment"),
        percent("lead", "reviews").alias("net_promoter"),
        "top_pain_point",
    )
    return with_recommended_action(scorecard_df, actions, "top_pain_point")


def compute_campaign_lift(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare category review volume and sentiment during each campaign with the preceding period of equal length.

    To avoid a range join between reviews and campaigns, each period is computed as the difference between the
    category's running totals at its two boundaries. The running totals need only one row per category and day.
    """
    join_keys = ["product_category", "day"]
    measures = ["reviews", "units"]
    boundaries_df = get_active_periods(campaigns).selectExpr(
        "campaign_id",
        "product_category",
        "posexplode(array(2 * first_day - last_day - 2, first_day - 1, last_day)) AS (mark, day)",
    )
    daily_df = (
        reviews.filter("review_date IS NOT NULL")
        .groupBy("product_category", F.unix_date("review_date").alias("day"))
        .agg(*review_aggregates())
    )
    cumulative_window = Window.partitionBy("product_category").orderBy("day")
    running_totals_df = checkpoint(
        union_all(
            [
                daily_df,
                boundaries_df.select(*join_keys)
                .distinct()
                .withColumn("wanted", F.lit(True)),
            ]
        )
        .select(
            *join_keys,
            "wanted",
            *[F.sum(name).over(cumulative_window).alias(name) for name in measures],
        )
        .filter("wanted")
    )
    period_totals = [
        F.expr(
            f"sum(CASE mark WHEN {end} THEN {name} WHEN {end - 1} THEN -{name} END) AS {name}_{period}"
        )
        for name in measures
        for end, period in ((1, "before"), (2, "during"))
    ]
    return (
        join_lookup(
            boundaries_df, running_totals_df, join_keys, spread_by=["campaign_id"]
        )
        .fillna(0, measures)
        .groupBy("campaign_id")
        .agg(*period_totals)
        .select(
            "campaign_id",
            "reviews_before",
            "reviews_during",
            mean_score("units_before", "reviews_before").alias("sentiment_before"),
            mean_score("units_during", "reviews_during").alias("sentiment_during"),
            percent(F.expr("reviews_during - reviews_before"), "reviews_before").alias(
                "volume_lift_pct"
            ),
        )
    )


def compute_seasonal_spend_fit(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each season's share of ad spend with its share of reviews, per category.

    Rates are pooled over campaigns that report both the numerator and the denominator. Refunds, recorded as negative
    spend, are excluded. Campaigns without a category or season, and undated reviews, are grouped under a null key.
    """
    group_keys = ["product_category", "season"]
    rate_columns = {
        "ctr": ("clicks", "impressions"),
        "conversion_rate": ("conversions", "clicks"),
    }
    rates = [
        percent(
            F.sum(F.when(F.isnotnull(denom), F.col(num))),
            F.sum(F.when(F.isnotnull(num), F.col(denom))),
            1,
        ).alias(name)
        for name, (num, denom) in rate_columns.items()
    ]
    review_season = F.when(F.isnotnull("review_date"), season()).alias("season")
    review_counts_df = reviews.groupBy("product_category", review_season).count()
    totals_df = (
        union_all([campaigns, review_counts_df])
        .groupBy(*group_keys)
        .agg(
            F.count("campaign_id").alias("campaigns"),
            F.expr("sum(greatest(spend, 0)) AS spend"),
            *rates,
            F.expr("coalesce(sum(count), 0) AS reviews"),
        )
    )
    category_window = Window.partitionBy("product_category")
    share_columns = {
        f"{name}_share_pct": F.try_divide(
            100 * F.col(name), F.sum(name).over(category_window)
        )
        for name in ("spend", "reviews")
    }
    return totals_df.withColumns(share_columns)


def _select_campaign_details(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id",
        "campaign_name",
        "product_category",
        "season",
        click_through_rate(),
        conversion_rate(),
    )
