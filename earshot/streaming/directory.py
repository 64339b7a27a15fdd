"""Maintain one row per review in a table partitioned by arrival day.

Spark's state store holds the directory, an index of a few bytes per review with its arrival days and record count.
It is a streaming aggregate, so records of the same review are combined before the shuffle. Each micro-batch uses it
to identify new reviews and locate the partitions of existing ones. New reviews are appended without reading or
rewriting any stored row, and an edit rewrites only the folder containing the version it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.sources.scratch import written
from earshot.sources.store import Store

ARRIVAL_DAY_COLUMN = "arrival_day"


def with_directory_entries(
    stream: DataFrame, review_records: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Union ``stream`` with the directory ``entry`` of every review in each micro-batch of ``review_records``.

    ``review_records`` is derived from ``stream`` and has ``review_id`` and ``ARRIVAL_DAY_COLUMN``.
    Any ``extra_aggregates`` are included in each entry.
    """
    entries = review_records.groupBy("review_id").agg(
        F.collect_set(ARRIVAL_DAY_COLUMN).alias("days"),
        F.count("*").alias("copies"),
        *extra_aggregates,
    )
    return stream.unionByName(
        entries.select(F.struct("*").alias("entry")), allowMissingColumns=True
    )


def split_rows_and_entries(
    store: Store, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``with_directory_entries`` into data rows and directory entries.

    The batch is materialized once because evaluating it updates the streaming state.
    """
    materialized = written(batch, store.spark)
    return materialized.filter("entry IS NULL").drop("entry"), materialized.filter(
        "entry IS NOT NULL"
    ).select("entry.*")


def read_stored_versions(
    store: Store, table: str, entries: DataFrame, batch_counts: DataFrame
) -> DataFrame | None:
    """Return the stored rows for the reviews in ``batch_counts``, or None if all of them are new.

    ``batch_counts`` holds each review's record ``count`` in the current micro-batch.
    """
    if not store.has(table):
        return None
    batch_counts = batch_counts.selectExpr("review_id AS arrived_id", "count")
    existing_entries = entries.join(
        batch_counts, F.expr("review_id <=> arrived_id AND copies > count"), "semi"
    )
    lookup_keys = written(
        existing_entries.select(
            "review_id", F.explode("days").alias(ARRIVAL_DAY_COLUMN)
        )
    )
    return (
        None
        if lookup_keys.isEmpty()
        else written(store.lookup(table, lookup_keys, ["review_id"]))
    )


def replace_versions(
    store: Store, table: str, current: DataFrame, previous: DataFrame | None
) -> None:
    """Delete the ``previous`` rows from their day partitions and append the ``current`` rows."""
    if previous is not None:
        store.merge(
            table,
            current.limit(0),
            ["review_id"],
            gone=previous.select("review_id", ARRIVAL_DAY_COLUMN),
        )
    store.append(table, current, ARRIVAL_DAY_COLUMN)
