"""The five pipeline stages from raw input to stored tables: load, clean, score, voice, analytics.

Each stage returns its counts, most of which are collected while its tables are written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from earshot import schemas
from earshot.concurrency import run_concurrently
from earshot.functions.valence import Lexicon
from earshot.operators import (
    campaigns,
    cleaning,
    keywords,
    quotes,
    scoring,
    segments,
    themes,
)
from earshot.operators.phrase_joins import PhraseList, collect_if_small, to_phrase_table
from earshot.operators.quality import load_report
from earshot.operators.tallies import sum_measures
from earshot.operators.word_joins import fingerprint
from earshot.plans.totals import is_current, mark_current
from earshot.sources.buckets import get_shuffle_partitions
from earshot.sources.inputs import Inputs, check_key
from earshot.sources.staging import staging_for
from earshot.sources.store import Store

Counts = dict[str, Any]

_SCORE_COUNT_EXPRESSIONS = (
    "count_if(sentiment_label = 'Positive') AS positive",
    "count_if(sentiment_label = 'Negative') AS negative",
    "count_if(sentiment_label = 'Neutral') AS neutral",
    "round(avg(sentiment_compound), 4) AS avg_sentiment",
)


def validate_raw_tables(raw_reviews: DataFrame, campaigns_df: DataFrame) -> None:
    """Fail unless both raw tables have their declared columns, and keys that are unique and never null."""
    tables = [
        ("raw_reviews", raw_reviews, "id"),
        ("campaigns", campaigns_df, "campaign_id"),
    ]
    for name, df, _ in tables:
        schemas.validate_schema(name, df.schema, schemas.STORED_TABLES[name])
    run_concurrently(
        raw_reviews.sparkSession, [partial(check_key, *table) for table in tables]
    )


def run_load_stage(
    store: Store,
    raw_reviews: DataFrame,
    campaigns_df: DataFrame,
    validated: bool = False,
) -> Counts:
    """Reset the store and load both raw tables, validating them first unless ``validated`` is set."""
    if not validated:
        validate_raw_tables(raw_reviews, campaigns_df)
    with store.transaction():
        store.clear()
        writes = [
            partial(store.write, "raw_reviews", raw_reviews),
            partial(store.write, "campaigns", campaigns_df),
        ]
        return run_concurrently(
            store.spark, [load_report(raw_reviews, campaigns_df).first, *writes]
        )[0].asDict()


def run_clean_stage(store: Store, raw_reviews: DataFrame, run_date: date) -> Counts:
    """Overwrite ``cleaned_reviews``, leaving its sentiment columns null. Previously merged deliveries are dropped."""

    def write_reviews() -> Counts:
        with staging_for(raw_reviews) as staging:
            reviews = scoring.with_null_sentiment(
                cleaning.clean_reviews(raw_reviews, run_date, staging)
            )
            store.write(
                "cleaned_reviews",
                reviews,
                get_review_merge_key(reviews),
                hashed_into=staging.buckets,
            )
        return {"cleaned_count": store.read("cleaned_reviews").count()}

    raw_counts_df = raw_reviews.selectExpr(
        "count(*) AS raw_count", "count_if(customer_name IS NULL) AS null_names"
    )
    with store.transaction():
        raw, cleaned = run_concurrently(
            store.spark, [raw_counts_df.first, write_reviews]
        )
        store.record("deliveries", [])
        store.record("scored_with_phrases", False)
    return {
        **raw.asDict(),
        **cleaned,
        "duplicates_removed": raw.raw_count - cleaned["cleaned_count"],
    }


def score(store: Store, lexicon: Lexicon, phrases: PhraseList | None = None) -> Counts:
    """Score all stored reviews, overwriting existing scores, and bucket them for incremental merges.

    Any ``phrases`` are persisted so that later reviews are scored with the same phrase list.
    """
    reviews = store.read("cleaned_reviews")
    with store.transaction():
        scored = scoring.score(reviews, lexicon, phrases=phrases)
        store.write(
            "cleaned_reviews",
            scored,
            get_review_merge_key(reviews),
            hashed_into=store.buckets("cleaned_reviews"),
        )
        store.record("scored_with_phrases", bool(phrases))
        if phrases:
            store.write("scoring_phrases", to_phrase_table(store.spark, phrases))
    return (
        store.read("cleaned_reviews")
        .selectExpr(*_SCORE_COUNT_EXPRESSIONS)
        .first()
        .asDict()
    )


def read_stored_phrases(store: Store) -> PhraseList | None:
    """Return the phrase list used to score the stored reviews, or None if they were scored word by word."""
    return (
        collect_if_small(store.read("scoring_phrases"))
        if store.note("scored_with_phrases")
        else None
    )


def get_review_merge_key(reviews: DataFrame) -> list[str]:
    """Return the merge key. Null IDs never match, so a null-ID review (at most one per delivery) is keyed by delivery."""
    return [
        "review_id",
        (
            "if(review_id IS NULL, delivery, NULL)"
            if "delivery" in reviews.columns
            else "string(NULL)"
        ),
    ]


def run_voice_stage(store: Store, inputs: Inputs) -> Counts:
    """Rebuild the theme, aspect, pain point, keyword and segment tables from the stored scored reviews."""
    reviews = store.read("cleaned_reviews").filter(cleaning.has_text())

    def write_themes_and_segments() -> Counts:
        theme_keywords = inputs.theme_keywords
        with staging_for(reviews) as staging:
            by_segment = segments.segment_tallies(reviews, theme_keywords, staging)
            _write_bucketed_aggregates(
                store, "segment_tallies", by_segment, segments.TALLY_KEY
            )
        mark_current(store, "segment_tallies", theme_keywords)
        aggregates = store.read("segment_tallies")
        by_product = aggregates.groupBy(*themes.TALLY_KEY).agg(*sum_measures())
        return _run_writes_concurrently(
            store,
            lambda: write_themes(store, by_product, theme_keywords),
            lambda: _write_and_count(
                store,
                "customer_segments",
                segments.build_segments_from_aggregates(aggregates),
            ),
        )

    def write_quote_tables() -> Counts:
        with staging_for(reviews) as staging:
            mentions = quotes.mentions(
                reviews, inputs.aspect_keywords, inputs.pain_patterns, staging=staging
            )
            store.write("quote_tallies", quotes.quote_tallies(mentions))
        return write_aspects_and_pain_points(store, inputs)

    def write_keywords() -> Counts:
        aggregates = keywords.keyword_tallies(reviews, inputs.stop_words)
        _write_bucketed_aggregates(
            store, "keyword_tallies", aggregates, keywords.AGGREGATE_KEY
        )
        mark_current(store, "keyword_tallies", inputs.stop_words)
        return _write_and_count(
            store,
            "keyword_frequency",
            keywords.build_keywords_from_aggregates(store.read("keyword_tallies")),
        )

    with store.transaction():
        mark_current(store, "voice_tables")
        return _run_writes_concurrently(
            store, write_themes_and_segments, write_quote_tables, write_keywords
        )


def write_themes(
    store: Store, aggregates: DataFrame, theme_keywords: themes.ThemeKeywords
) -> Counts:
    """Write ``review_themes`` and the aggregates needed to update it incrementally."""
    with store.transaction():
        _write_bucketed_aggregates(store, "theme_tallies", aggregates, themes.TALLY_KEY)
        mark_current(store, "theme_tallies", theme_keywords)
        return _write_and_count(
            store,
            "review_themes",
            themes.build_themes_from_aggregates(
                store.read("theme_tallies"), theme_keywords
            ),
        )


def write_aspects_and_pain_points(store: Store, inputs: Inputs) -> Counts:
    """Write ``aspect_sentiment`` and ``pain_points`` from ``quote_tallies``, which must already be up to date."""
    aggregates = store.read("quote_tallies")
    with store.transaction():
        mark_current(store, "quote_tallies", get_quote_word_lists(inputs))
        return _run_writes_concurrently(
            store,
            lambda: _write_and_count(
                store, "aspect_sentiment", quotes.aspect_sentiment(aggregates)
            ),
            lambda: _write_and_count(
                store,
                "pain_points",
                quotes.pain_points(aggregates, inputs.pain_actions),
            ),
        )


def get_quote_word_lists(inputs: Inputs) -> list[str]:
    """Serialize the word lists that ``quote_tallies`` depends on, for staleness checks."""
    return [
        json.dumps(
            [inputs.aspect_keywords, inputs.pain_patterns],
            sort_keys=True,
            default=fingerprint,
        )
    ]


def write_campaign_aggregates(store: Store) -> None:
    """Write ``campaign_tallies`` unless it is up to date. This is the analytics stage's only scan of the reviews."""
    with store.transaction():
        if not is_current(store, "campaign_tallies"):
            aggregates = campaigns.campaign_tallies(store.read("cleaned_reviews"))
            _write_bucketed_aggregates(
                store, "campaign_tallies", aggregates, ["campaign_id", "product_name"]
            )
            mark_current(store, "campaign_tallies")


def run_analytics_stage(store: Store) -> Counts:
    """Write ``campaign_metrics`` and the aggregates needed to update it incrementally."""
    with store.transaction():
        write_campaign_aggregates(store)
        mark_current(store, "campaign_metrics")
        metrics = campaigns.build_metrics_from_aggregates(
            store.read("campaign_tallies"), store.read("campaigns")
        )
        return _write_and_count(store, "campaign_metrics", metrics)


def _write_and_count(store: Store, table: str, df: DataFrame) -> Counts:
    """Write a table and return its row count, keyed by table name."""
    observation = Observation()
    store.write(table, df.observe(observation, F.count("*").alias(table)))
    return observation.get


def _write_bucketed_aggregates(
    store: Store, table: str, aggregates: DataFrame, key: Sequence[str]
) -> None:
    """Bucket aggregates by ``key``, reusing the groupBy partitioning, so later merges need not shuffle them."""
    store.write(table, aggregates, key, hashed_into=get_shuffle_partitions(store.spark))


def _run_writes_concurrently(store: Store, *writes: Callable[[], Counts]) -> Counts:
    return {
        name: count
        for counts in run_concurrently(store.spark, writes)
        for name, count in counts.items()
    }
