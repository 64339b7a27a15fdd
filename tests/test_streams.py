"""Tests that streaming results match batch results regardless of ordering, batching, restarts and replays."""

import json
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from earshot.queries import streams
from earshot.sources.store import Store
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows, write_table

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]
STREAMED_TABLES = ("raw_reviews", "review_feed", "events")
DAY = timedelta(days=1)
MONDAY = datetime(2026, 1, 5, 12, tzinfo=timezone.utc)


class CrashAfterCommit(Store):
    """Store that fails between its own commit and Spark's, forcing a replay of an already committed batch."""

    @contextmanager
    def transaction(self):
        is_outermost = self._draft is None
        with super().transaction():
            yield
        if is_outermost:
            raise ConnectionError("lost before the batch was acknowledged")


def in_three_batches(spark, name, folder):
    query = getattr(streams, name)
    tables = odd_tables.build()
    data_dir = odd_tables.write(
        folder / "input", {k: v for k, v in tables.items() if k not in STREAMED_TABLES}
    )
    store = Store(spark, str(folder / "store"))

    def write_batch(batch_index):
        for table in STREAMED_TABLES:
            path = folder / "input" / f"{table}.parquet" / f"part-{batch_index}.parquet"
            write_table(path, tables[table][batch_index::3], odd_tables.SCHEMAS[table])

    write_batch(0)
    first_batch_rows = collect_rows(query(spark, data_dir, store))
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="acknowledged"):
        query(spark, data_dir, CrashAfterCommit(spark, store.root))
    write_batch(2)
    return first_batch_rows, collect_rows(query(spark, data_dir, store))


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                in_three_batches, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_double_counting(outcomes, odd, name):
    first_batch_rows, final_rows = outcomes[name].result()
    assert final_rows and first_batch_rows != final_rows
    assert_same_rows(final_rows, odd.rows(name))


class FakeReviewSource:
    """Feeds synthetic reviews to a streaming query as both raw rows and feed messages."""

    def __init__(self, spark, query, folder):
        self.store = Store(spark, str(folder / "store"))
        self._numbers = count(10**6, -1)
        self._input = folder / "input"
        self._catch_up = partial(query, spark, str(self._input), self.store)
        odd_tables.write(self._input, {"lexicon": odd_tables.build()["lexicon"]})

    def deliver(self, timestamped_ids, text):
        """Process one batch, with raw row IDs lower than all earlier ones, and return the table's rows."""
        records = [
            (
                next(self._numbers),
                received_at,
                {"review_id": review_id, "review_text": text},
            )
            for received_at, review_id in timestamped_ids
        ]
        tables = {
            "raw_reviews": [{"id": row_id, **review} for row_id, _, review in records],
            "review_feed": [
                {
                    "message_id": row_id,
                    "received_at": received_at,
                    "payload": json.dumps(review),
                }
                for row_id, received_at, review in records
            ],
        }
        for table, rows in tables.items():
            path = self._input / f"{table}.parquet" / f"part-{records[0][0]}.parquet"
            write_table(path, rows, odd_tables.SCHEMAS[table])
            os.utime(path, (records[0][1].timestamp(),) * 2)
        return collect_rows(self._catch_up())


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_clean_reviews, "live_reviews"),
        (streams.stream_review_upserts, "latest_reviews"),
    ],
)
def test_inserts_skip_existing_rows_and_updates_rewrite_only_affected_folder(
    spark, tmp_path, monkeypatch, query, table
):
    source = FakeReviewSource(spark, query, tmp_path)
    scanned_parts = set()
    original_keyed = Store._keyed
    monkeypatch.setattr(
        Store,
        "_keyed",
        lambda *args: scanned_parts.update(args[3]) or original_keyed(*args),
    )

    def process_batch(received_at, id_prefix, text):
        parts_before = (
            set(source.store.parts(table)) if source.store.has(table) else set()
        )
        rows = source.deliver(
            [(received_at, f"{id_prefix}{number}") for number in range(1_000)], text
        )
        parts_after = set(source.store.parts(table))
        return (
            parts_after - parts_before,
            parts_before - parts_after,
            Counter(row["review_text"] for row in rows),
        )

    first_parts, _, _ = process_batch(MONDAY, "A", "good")
    second_parts, rewritten_parts, _ = process_batch(MONDAY, "B", "good")
    assert not rewritten_parts and not scanned_parts
    _, rewritten_parts, text_counts = process_batch(MONDAY - 30 * DAY, "C", "good")
    assert not rewritten_parts and not scanned_parts and text_counts == {"good": 3_000}

    _, rewritten_parts, text_counts = process_batch(MONDAY + DAY, "A", "bad")
    assert (
        rewritten_parts == first_parts
        and scanned_parts == first_parts | second_parts
        and text_counts == {"good": 2_000, "bad": 1_000}
    )


def test_bursts_are_extended_and_merged_across_day_boundaries(spark, tmp_path):
    source = FakeReviewSource(spark, streams.stream_negative_bursts, tmp_path)
    interval = timedelta(minutes=30)

    def process_batch(*time_offsets):
        bursts = source.deliver(
            [(MONDAY + offset * interval, None) for offset in time_offsets], "awful"
        )
        return sorted(
            ((row["first_at"] - MONDAY) // interval, row["messages"]) for row in bursts
        )

    assert process_batch(-999, -998, -997, *range(60), *range(61, 250)) == [
        (-999, 3),
        (0, 60),
        (61, 189),
    ]
    old_burst_part = min(
        part for part in source.store.parts("negative_runs") if not part.endswith("=0")
    )
    assert process_batch(250, 252) == [(-999, 3), (0, 60), (61, 190)]
    assert process_batch(60, 251) == [(-999, 3), (0, 253)]
    assert old_burst_part in source.store.parts("negative_runs")


def test_stream_refuses_to_reprocess_when_checkpoint_is_missing(spark, store, odd_dir):
    store.record("last_batch", 0)
    with pytest.raises(ValueError, match="_stream is gone"):
        streams.stream_clean_reviews(spark, odd_dir, store)
