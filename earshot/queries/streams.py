"""Streaming jobs. Each function processes all available input and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.queries.common import RUN_DATE, create_store
from earshot.sources.inputs import Inputs
from earshot.sources.store import Store
from earshot.streaming.directory import ARRIVAL_DAY_COLUMN
from earshot.streaming.jobs import start_job


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Incrementally update the cleaned and scored reviews from a stream of raw rows."""
    return _run_stream_to_completion("live_reviews", spark, data_dir, store)


def stream_score_feed(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate and score review messages as they arrive, appending each exactly once."""
    return _run_stream_to_completion("scored_messages", spark, data_dir, store)


def stream_review_upserts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert the latest version of each review, replacing earlier text and scores."""
    return _run_stream_to_completion("latest_reviews", spark, data_dir, store)


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain review message counts and sentiment per day and channel."""
    return _run_stream_to_completion(
        "daily_sentiment", spark, data_dir, store
    ).selectExpr(
        "received_day",
        "source",
        "reviews AS messages",
        "positives AS positive_count",
        "negatives AS negative_count",
        "avg_sentiment",
        "late_count",
    )


def stream_campaign_metrics(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain review metrics per campaign, correcting them when a review is edited."""
    return _run_stream_to_completion(
        "live_campaigns", spark, data_dir, store
    ).selectExpr(
        "campaign_id",
        "campaign_name",
        "reviews AS total_reviews",
        "avg_sentiment",
        "positive_pct",
        "negative_pct",
    )


def stream_pain_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Raise an alert when a product receives the same complaint repeatedly within a day."""
    return _run_stream_to_completion("pain_alerts", spark, data_dir, store)


def stream_negative_bursts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Detect bursts of negative messages about the same product."""
    return _run_stream_to_completion("negative_bursts", spark, data_dir, store)


def stream_funnel_rates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain weekly click-through and conversion rates from view, click and purchase events."""
    return _run_stream_to_completion("weekly_funnel", spark, data_dir, store)


def _run_stream_to_completion(
    job: str, spark: SparkSession, data_dir: str, store: Store | None
) -> DataFrame:
    """Run the job on all available input and return its table. Pass the ``store`` of an earlier call to resume."""
    store = store or create_store(spark)
    start_job(job, Inputs(spark, data_dir), store, RUN_DATE).awaitTermination()
    return store.read(job).drop(ARRIVAL_DAY_COLUMN)
