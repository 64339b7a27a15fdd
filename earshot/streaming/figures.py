"""Micro-batch handlers that update dashboard metrics. Each table also stores the underlying aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import to_utc_date
from earshot.functions.numbers import mean_score, percent
from earshot.functions.valence import Lexicon
from earshot.operators.campaigns import click_through_rate, conversion_rate
from earshot.operators.tallies import MEASURES, subtract_aggregates, review_aggregates
from earshot.plans.intake import filter_unseen_rows
from earshot.plans.totals import add_delta_to_totals, upsert_aggregates
from earshot.sources.scratch import checkpoint
from earshot.sources.store import Store
from earshot.streaming.reviews import fold_latest_versions, score_new_messages

# Maps each event type to the counter it increments.
FUNNEL_STEPS = {"view": "impressions", "click": "clicks", "purchase": "conversions"}


def fold_daily_sentiment(
    store: Store, batch: DataFrame, lexicon: Lexicon, late_after_days: int = 7
) -> None:
    """Update ``daily_sentiment`` with message counts and sentiment per UTC received date and channel."""
    key = ["received_day", "source"]
    late_count = F.count_if(
        F.datediff("received_day", "review_date") > late_after_days
    ).alias("late_count")
    messages = score_new_messages(store, batch, lexicon).withColumn(
        "received_day", to_utc_date("received_at")
    )
    delta = checkpoint(messages.groupBy(*key).agg(*review_aggregates(), late_count))
    totals = add_delta_to_totals(
        store, "daily_sentiment", delta, key, [*MEASURES, "late_count"]
    )
    store.merge(
        "daily_sentiment", totals.withColumn("avg_sentiment", mean_score()), key
    )


def fold_campaign_figures(
    store: Store, batch: DataFrame, lexicon: Lexicon, campaigns: DataFrame
) -> None:
    """Update per-campaign review metrics in ``live_campaigns``. An edit retracts the version it replaces."""
    key = ["campaign_id"]
    additions, retractions = (
        reviews.filter("campaign_id IS NOT NULL")
        .groupBy(*key)
        .agg(*review_aggregates())
        for reviews in fold_latest_versions(store, batch, lexicon)
    )
    metrics = (
        add_delta_to_totals(
            store,
            "live_campaigns",
            checkpoint(subtract_aggregates(additions, retractions, key)),
            key,
        )
        .join(campaigns.select("campaign_id", "campaign_name"), key)
        .withColumns(
            {
                "avg_sentiment": mean_score(),
                "positive_pct": percent("positives", "reviews", 1),
                "negative_pct": percent("negatives", "reviews", 1),
            }
        )
    )
    upsert_aggregates(store, "live_campaigns", metrics, key)


def fold_funnel_rates(store: Store, batch: DataFrame) -> None:
    """Update weekly click-through and conversion rates in ``weekly_funnel``, deduplicating identical events."""
    valid_events = batch.filter(
        F.isnotnull("ts") & F.col("event_type").isin(*FUNNEL_STEPS)
    )
    event_json = F.to_json(
        F.struct(*[F.col(name).cast("string").alias(name) for name in batch.columns])
    )
    hashed_events = valid_events.select(
        "ts", "event_type", F.unhex(F.sha2(event_json, 256)).alias("digest")
    )
    hashed_events = hashed_events.withColumn(
        "day", F.unix_date(F.col("ts").cast("date"))
    )
    new_events = checkpoint(
        filter_unseen_rows(store, "funnel_events", hashed_events, ["digest"])
    )
    store.append("funnel_events", new_events.select("digest", "day"), "day")

    key = ["week_start"]
    counters = [
        F.count_if(F.col("event_type") == step).alias(name)
        for step, name in FUNNEL_STEPS.items()
    ]
    delta = new_events.groupBy(
        F.trunc(F.col("ts").cast("date"), "week").alias("week_start")
    ).agg(*counters)
    totals = add_delta_to_totals(
        store, "weekly_funnel", delta, key, list(FUNNEL_STEPS.values())
    )
    store.merge(
        "weekly_funnel",
        totals.select("*", click_through_rate(), conversion_rate()),
        key,
    )
