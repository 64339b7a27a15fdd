"""Test the stored output, idempotency and failure recovery of pipeline runs, incremental loads and ingestion."""

import json
import re

import pytest

from earshot import schemas
from earshot.operators.campaigns import campaign_metrics
from earshot.operators.scoring import score
from earshot.operators.themes import review_themes
from earshot.plans import intake, stages
from earshot.queries.runs import full_run_phrases, starter_pack_run
from earshot.schemas import SchemaError
from earshot.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_as_map,
    create_df,
    collect_rows,
    write_table,
)


@pytest.mark.parametrize(
    ("ids", "campaign_ids"),
    [([1, 1], ["a"]), ([None], ["a"]), ([1], ["a", "a"]), ([1], [None])],
)
def test_load_rejects_null_and_duplicate_keys(spark, store, ids, campaign_ids):
    raw_reviews = create_df(
        spark, [{"id": value} for value in ids], schemas.RAW_REVIEWS
    )
    campaigns = create_df(
        spark, [{"campaign_id": value} for value in campaign_ids], schemas.CAMPAIGNS
    )
    with pytest.raises(SchemaError, match="must be unique and never null"):
        stages.run_load_stage(store, raw_reviews, campaigns)
    assert store.tables() == []


def test_starter_pack_populates_all_nine_tables(spark, sample_dir):
    totals = collect_as_map(
        starter_pack_run(spark, sample_dir), "table_name", "control_total"
    )
    assert totals.keys() == schemas.STORED_TABLES.keys() and min(totals.values()) > 100


def assert_refreshed(store: Store, word_lists) -> None:
    reviews = store.read("cleaned_reviews").checkpoint()
    assert reviews.filter("sentiment_label IS NULL").isEmpty()
    assert_same_rows(
        store.read("campaign_metrics"),
        campaign_metrics(reviews, store.read("campaigns")),
    )
    assert_same_rows(
        store.read("review_themes"), review_themes(reviews, word_lists.theme_keywords)
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(store, odd_inputs, odd):
    violation_counts = intake.validate(
        store, odd_inputs.raw_reviews, odd_inputs.campaigns
    )
    combined_df = store.read("accepted_reviews").unionByName(
        store.read("quarantined_reviews").drop("violations")
    )
    assert_same_rows(combined_df, odd_inputs.raw_reviews)
    assert violation_counts == {
        rule: sum(rule in row["violations"] for row in odd.rows("validate_reviews"))
        for rule in violation_counts
    }
    assert len(violation_counts) == 7 and all(violation_counts.values())


def test_deduplication_reads_only_day_partitions_in_the_batch(spark, store):
    seen = spark.range(5).selectExpr("id AS message_id", "int(id) AS day")
    store.append("seen_messages", seen, "day")
    unseen = intake.filter_unseen_rows(
        store, "seen_messages", seen.filter("day IN (0, 4)"), ["message_id"]
    )
    assert (
        set(re.findall(r"=(\d+)/", " ".join(unseen.inputFiles()))) == {"0", "4"}
        and unseen.isEmpty()
    )


def test_feed_ingestion_is_idempotent(store, odd_inputs, odd):
    feed = odd_inputs.review_feed
    intake.ingest_feed(store, feed.filter("message_id < 200"))
    intake.ingest_feed(store, feed)
    statuses = {
        row["message_id"]: row["status"] for row in odd.rows("ingest_review_feed")
    }
    payloads = {row["message_id"]: row["payload"] for row in collect_rows(feed)}
    accepted = sorted(row.id for row in store.read("feed_reviews").collect())
    rejected = (
        store.read("rejected_messages")
        .select("message_id", "status", "payload")
        .collect()
    )
    assert accepted == sorted(id_ for id_, status in statuses.items() if status == "ok")
    assert sorted(map(tuple, rejected)) == sorted(
        (id_, status, payloads[id_])
        for id_, status in statuses.items()
        if status != "ok"
    )
