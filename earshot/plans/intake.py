"""Ingest raw rows and feed messages into a store, quarantining those that fail validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot import schemas
from earshot.concurrency import run_concurrently
from earshot.functions.dates import utc_epoch_day_sql
from earshot.operators.feed import parse_messages, rejected_messages
from earshot.operators.quality import violation_counts, with_violations
from earshot.sources.scratch import checkpoint
from earshot.sources.store import Store

log = logging.getLogger(__name__)


def validate(
    store: Store, raw_reviews: DataFrame, campaigns: DataFrame
) -> dict[str, int]:
    """Split raw rows into ``accepted_reviews`` and ``quarantined_reviews``; return the violation count per rule."""
    validated = with_violations(raw_reviews, campaigns)
    with store.transaction():
        run_concurrently(
            store.spark,
            [
                lambda: store.write(
                    "accepted_reviews",
                    validated.filter("size(violations) = 0").drop("violations"),
                ),
                lambda: store.write(
                    "quarantined_reviews", validated.filter("size(violations) > 0")
                ),
            ],
        )
    counts = dict(violation_counts(store.read("quarantined_reviews")).collect())
    log.info("violations: %s", counts)
    return counts


def ingest_feed(store: Store, feed: DataFrame) -> None:
    """Append previously unseen messages to ``feed_reviews`` if valid, or to ``rejected_messages`` otherwise.

    ``feed_reviews`` has the raw review columns, with the message ID as ``id``, plus ``received_at``.
    """
    with store.transaction():
        claim_store(store, "feed_reviews")
        parsed = register_new_messages(store, feed)
        accepted = parsed.filter("status = 'ok'").selectExpr(
            "message_id AS id", *schemas.REVIEW_MESSAGE.names, "received_at"
        )
        store.append("feed_reviews", accepted)


def claim_store(store: Store, job: str) -> None:
    """Reserve the store's deduplication state for one job. A second job would skip every row the first has seen."""
    owner = store.note("fed_by")
    if owner is None:
        store.record("fed_by", job)
    elif owner != job:
        raise ValueError(
            f"the store at {store.root} is fed by {owner}; give {job} a store of its own"
        )


def register_new_messages(store: Store, feed: DataFrame) -> DataFrame:
    """Parse and return previously unseen messages. Call this inside the transaction that consumes them.

    All are recorded in ``seen_messages``; those that fail schema validation also go to ``rejected_messages``.
    """
    feed_with_day = feed.selectExpr("*", f"{utc_epoch_day_sql('received_at')} AS day")
    parsed = checkpoint(
        parse_messages(
            filter_unseen_rows(store, "seen_messages", feed_with_day, ["message_id"])
        )
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.append(
                "seen_messages", parsed.select("message_id", "day"), "day"
            ),
            lambda: store.append("rejected_messages", rejected_messages(parsed)),
        ],
    )
    return parsed


def filter_unseen_rows(
    store: Store, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate ``df`` on ``key_cols`` and drop rows whose key already exists in ``table``.

    Duplicates share the same ``day``, so the table scan is pruned to the partitions for the days in ``df``.
    """
    deduplicated = df.dropDuplicates(list(key_cols))
    if not store.has(table):
        return deduplicated
    seen = store.read(table, near=df)
    return deduplicated.join(
        seen, [deduplicated[name].eqNullSafe(seen[name]) for name in key_cols], "anti"
    )
