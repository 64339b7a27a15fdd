"""Streaming job definitions: the input source and micro-batch handler for each job name."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from earshot import schemas
from earshot.plans.intake import claim_store
from earshot.sources.inputs import Inputs
from earshot.sources.store import Store
from earshot.streaming import alerts, figures, reviews
from earshot.streaming.runner import start

# Each job is named after its output table.
JOBS = (
    "live_reviews",
    "scored_messages",
    "latest_reviews",
    "daily_sentiment",
    "live_campaigns",
    "pain_alerts",
    "negative_bursts",
    "weekly_funnel",
)

# Maps each job that replaces stored reviews to the function that adds review directory entries to its input.
_WITH_DIRECTORY = {
    "live_reviews": reviews.raw_reviews_with_directory,
    "latest_reviews": reviews.feed_with_directory,
    "live_campaigns": reviews.feed_with_directory,
}


def start_job(
    job: str,
    inputs: Inputs,
    store: Store,
    run_date: date,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Start one of ``JOBS``. Without a trigger ``interval``, it processes all available input and stops."""
    table, schema = "review_feed", schemas.REVIEW_FEED
    match job:
        case "live_reviews":
            table, schema = "raw_reviews", schemas.RAW_REVIEWS
            handler = partial(
                reviews.fold_raw_reviews, lexicon=inputs.lexicon, run_date=run_date
            )
        case "scored_messages":
            handler = partial(reviews.fold_scored_messages, lexicon=inputs.lexicon)
        case "latest_reviews":
            handler = partial(reviews.fold_latest_versions, lexicon=inputs.lexicon)
        case "daily_sentiment":
            handler = partial(figures.fold_daily_sentiment, lexicon=inputs.lexicon)
        case "live_campaigns":
            handler = partial(
                figures.fold_campaign_figures,
                lexicon=inputs.lexicon,
                campaigns=inputs.campaigns,
            )
        case "pain_alerts":
            word_lists = {
                "patterns": inputs.pain_patterns,
                "actions": inputs.pain_actions,
            }
            handler = partial(
                alerts.fold_pain_alerts, lexicon=inputs.lexicon, **word_lists
            )
        case "negative_bursts":
            handler = partial(alerts.fold_negative_bursts, lexicon=inputs.lexicon)
        case "weekly_funnel":
            table, schema = "events", schemas.EVENTS
            handler = figures.fold_funnel_rates
        case _:
            raise ValueError(f"unknown streaming job {job!r}; choose from {JOBS}")
    claim_store(store, job)
    source = inputs.stream(table, schema, files_per_batch)
    return start(
        _WITH_DIRECTORY[job](source) if job in _WITH_DIRECTORY else source,
        store,
        handler,
        interval,
    )
