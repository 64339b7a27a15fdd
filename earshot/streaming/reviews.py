"""Micro-batch handlers that update the review tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.dates import utc_epoch_day_sql
from earshot.functions.valence import Lexicon
from earshot.operators.cleaning import has_text, normalize_reviews
from earshot.operators.feed import parse_messages, score_valid_messages
from earshot.operators.scoring import score
from earshot.plans.intake import register_new_messages
from earshot.sources.scratch import written
from earshot.sources.store import Store
from earshot.streaming.directory import (
    ARRIVAL_DAY_COLUMN,
    replace_versions,
    split_rows_and_entries,
    read_stored_versions,
    with_directory_entries,
)

MESSAGE_COLUMNS = (
    "message_id",
    "received_at",
    "review_id",
    "product_name",
    "review_text",
    "rating",
    "review_date",
    "source",
    "campaign_id",
    "sentiment_compound",
    "sentiment_label",
)
VERSION_COLUMNS = tuple(
    name
    for name in MESSAGE_COLUMNS
    if name not in ("review_id", "review_date", "source")
)


def raw_reviews_with_directory(raw: DataFrame) -> DataFrame:
    """Build the input stream for ``fold_raw_reviews``, using the file modification date as the arrival day.

    The directory tracks each review's lowest ``id``, even if that record was empty, so later duplicates are dropped.
    """
    with_arrival_day = raw.withColumn(
        ARRIVAL_DAY_COLUMN,
        F.expr(utc_epoch_day_sql("_metadata.file_modification_time")),
    )
    return with_directory_entries(
        with_arrival_day, with_arrival_day, F.min("id").alias("first_id")
    )


def fold_raw_reviews(
    store: Store, batch: DataFrame, lexicon: Lexicon, run_date: date
) -> None:
    """Update ``live_reviews`` to match the result of cleaning and scoring all raw rows received so far."""
    rows, entries = split_rows_and_entries(store, batch)
    deduplicated = rows.join(entries, F.expr("id = first_id"), "semi").dropDuplicates(
        ["id"]
    )
    scored = score(
        normalize_reviews(deduplicated, run_date).select(
            *schemas.UNSCORED_REVIEWS.names, ARRIVAL_DAY_COLUMN
        ),
        lexicon,
    )

    batch_counts = rows.groupBy("review_id").agg(
        F.min("id").alias("id"), F.count("*").alias("count")
    )
    changed_reviews = batch_counts.join(
        entries.select("first_id"), F.expr("id = first_id"), "semi"
    )
    replace_versions(
        store,
        "live_reviews",
        scored,
        read_stored_versions(store, "live_reviews", entries, changed_reviews),
    )


def score_new_messages(store: Store, batch: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Clean and score a feed batch's valid, non-empty messages that the store has not seen before."""
    return score_valid_messages(register_new_messages(store, batch), lexicon).select(
        *MESSAGE_COLUMNS
    )


def fold_scored_messages(store: Store, batch: DataFrame, lexicon: Lexicon) -> None:
    """Append each valid, non-empty message to ``scored_messages`` exactly once."""
    store.append("scored_messages", score_new_messages(store, batch, lexicon))


def feed_with_directory(feed: DataFrame) -> DataFrame:
    """Build the input stream for ``fold_latest_versions``, using the date first received as the arrival day."""
    versions = parse_messages(feed).filter(F.isnotnull("review_id") & has_text())
    return with_directory_entries(
        feed,
        versions.withColumn(
            ARRIVAL_DAY_COLUMN, F.expr(utc_epoch_day_sql("received_at"))
        ),
    )


def fold_latest_versions(
    store: Store, batch: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, DataFrame]:
    """Upsert each review's latest message and version count into ``latest_reviews``.

    Returns the current and previous rows of the reviews affected by the batch.
    """
    feed, entries = split_rows_and_entries(store, batch)
    messages = score_new_messages(store, feed, lexicon).filter("review_id IS NOT NULL")
    current = written(
        _get_latest_versions(
            messages.selectExpr("review_id", *VERSION_COLUMNS, "1L AS versions")
        )
    )
    previous = read_stored_versions(
        store,
        "latest_reviews",
        entries,
        current.selectExpr("review_id", "versions AS count"),
    )
    if previous is not None:
        current = written(_get_latest_versions(current.unionByName(previous)))
    replace_versions(store, "latest_reviews", current, previous)
    return current, current.limit(0) if previous is None else previous


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct(*VERSION_COLUMNS), F.struct("received_at", "message_id")
    ).alias("newest")
    reviews = versions.groupBy("review_id").agg(
        latest_version, F.sum("versions").alias("versions")
    )
    return reviews.selectExpr(
        "review_id",
        "newest.*",
        "versions",
        f"{utc_epoch_day_sql('newest.received_at')} AS {ARRIVAL_DAY_COLUMN}",
    )
