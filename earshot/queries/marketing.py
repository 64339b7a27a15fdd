"""Campaign performance queries, based on funnel metrics and related reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import attribution, campaigns
from earshot.operators.scoring import with_null_sentiment
from earshot.plans import stages
from earshot.queries.common import (
    get_cleaned_reviews,
    get_scored_reviews,
    create_scored_store,
)
from earshot.sources.inputs import Inputs


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store review volume, volume change, sentiment and funnel rates per campaign and product."""
    store = create_scored_store(Inputs(spark, data_dir), with_campaigns=True)
    stages.run_analytics_stage(store)
    return store.read("campaign_metrics")


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three metric rows by click-through rate. Sentiment scoring is not needed."""
    inputs = Inputs(spark, data_dir)
    return campaigns.get_top_campaigns(
        campaigns.campaign_metrics(
            with_null_sentiment(get_cleaned_reviews(inputs)), inputs.campaigns
        )
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's funnel counts, rates and spend, numbered by start date."""
    return campaigns.compute_campaign_performance(Inputs(spark, data_dir).campaigns)


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in conversion rate between consecutive campaigns."""
    return campaigns.compute_conversion_trend(Inputs(spark, data_dir).campaigns)


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per campaign with its cost, sentiment and the pain point to address."""
    inputs = Inputs(spark, data_dir)
    return campaigns.campaign_scorecard(
        get_scored_reviews(inputs),
        inputs.campaigns,
        inputs.pain_patterns,
        inputs.pain_actions,
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a category's review volume and sentiment during each campaign with the preceding period."""
    inputs = Inputs(spark, data_dir)
    return campaigns.compute_campaign_lift(get_scored_reviews(inputs), inputs.campaigns)


def attribute_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each review to the first campaign in its category that was active on the review date."""
    inputs = Inputs(spark, data_dir)
    return attribution.attribute_campaigns(
        get_cleaned_reviews(inputs), inputs.campaigns
    )


def attribute_campaigns_spill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute reviews to campaigns with a reproducible 30% chance of cross-category spillover."""
    inputs = Inputs(spark, data_dir)
    return attribution.attribute_campaigns_with_spillover(
        get_cleaned_reviews(inputs), inputs.campaigns
    )


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews per channel whose referenced campaign exists, was active and matches their category."""
    inputs = Inputs(spark, data_dir)
    return attribution.audit_attribution(get_cleaned_reviews(inputs), inputs.campaigns)


def seasonal_spend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's campaign spend and rates per season with that season's share of its reviews."""
    inputs = Inputs(spark, data_dir)
    return campaigns.compute_seasonal_spend_fit(
        get_cleaned_reviews(inputs), inputs.campaigns
    )
