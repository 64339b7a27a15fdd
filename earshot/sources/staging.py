"""Temporary bucketed tables that co-locate rows by key without a shuffle.

Shuffle files are row-oriented and lightly compressed. The same reviews take about a third of that space in Parquet,
and a window, join or aggregation on the bucket key needs no further data movement.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.tallies import union_all
from earshot.sources.buckets import (
    BUCKET_KEY,
    bucket_id,
    repartition_by_bucket,
    read_buckets,
    get_shuffle_partitions,
    write_buckets,
)
from earshot.sources.files import HadoopFolder, estimate_input_bytes
from earshot.sources.scratch import get_scratch_root
from earshot.sources.store import estimate_bucket_count

# Each task writes one file per bucket. Above this many buckets, fall back to a shuffle to avoid tiny files.
MAX_FILES_PER_TASK = 1_024

# Tasks sort by bucket before writing. SORTED_BYTES of Parquet fits in memory once decompressed, whereas a full input
# split spills at three times the table size. Each task sharing a split rereads it, so MAX_SHARES caps their number.
SORTED_BYTES, MAX_SHARES = 64 << 20, 4

# A key with more than CROWDED_ROWS rows is hot and would skew its bucket. Only the top MAX_CROWDED hot keys are
# tracked, since any beyond those each account for a tiny fraction of the rows.
CROWDED_ROWS, MAX_CROWDED = 50_000, 10_000
SAMPLES_PER_HOT_KEY = 32


@dataclass(frozen=True)
class StagingArea:
    """A temporary folder for tables with a fixed number of ``buckets``."""

    path: str
    buckets: int

    def by(
        self, rows: DataFrame, column: str, split: Column | None = None
    ) -> DataFrame:
        """Stage ``rows`` and return them bucketed by a ``BUCKET_KEY`` derived from ``column``.

        Keys of rows matching the ``split`` condition are salted with the source partition ID; see ``is_salted``.
        """
        salt_columns = (
            []
            if split is None
            else [F.when(split, F.spark_partition_id()).alias("task")]
        )
        keyed = rows.withColumn(BUCKET_KEY, F.struct(column, *salt_columns)).drop(
            column
        )
        path = f"{self.path}/{uuid.uuid4().hex}"
        to_write = (
            keyed
            if self.buckets <= MAX_FILES_PER_TASK
            else repartition_by_bucket(keyed, self.buckets)
        )
        write_buckets(to_write, path, self.buckets, sort=False)
        staged = read_buckets(rows.sparkSession, keyed.schema, path, None, self.buckets)
        return staged.withColumn(column, F.col(BUCKET_KEY)[column]).select(
            *rows.columns, BUCKET_KEY
        )

    def in_shares(self, scan: DataFrame, column: str) -> DataFrame:
        """Divide a plain ``scan`` into tasks small enough for ``by`` to sort without spilling.

        Several tasks read each large input split, and each filters it to its own buckets. Unlike reducing the split
        size, this adds no output files and also works within a single row group.
        """
        split_bytes = estimate_input_bytes(scan) / max(scan.rdd.getNumPartitions(), 1)
        tasks_per_split = min(math.ceil(split_bytes / SORTED_BYTES), MAX_SHARES)
        if tasks_per_split <= 1 or self.buckets > MAX_FILES_PER_TASK:
            return scan
        keyed = scan.withColumn(BUCKET_KEY, F.struct(column))
        task_index = bucket_id(self.buckets) % tasks_per_split
        return union_all(
            [keyed.filter(task_index == i) for i in range(tasks_per_split)]
        ).drop(BUCKET_KEY)


@contextmanager
def staging_for(rows: DataFrame) -> Iterator[StagingArea]:
    """Yield a staging area sized for the input files of ``rows``, if any, and remove it on exit."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    scratch_root = HadoopFolder(spark, get_scratch_root(spark))
    name = f"staging-{uuid.uuid4().hex}"
    try:
        yield StagingArea(
            scratch_root.url(name),
            (
                estimate_bucket_count(input_bytes)
                if input_bytes
                else get_shuffle_partitions(spark)
            ),
        )
    finally:
        scratch_root.remove(name)


def is_salted() -> Column:
    """Return whether a staged row is salted, so that rows with the same value may have a different ``BUCKET_KEY``."""
    return F.isnotnull(F.col(BUCKET_KEY)["task"])


def is_hot_key(rows: DataFrame, column: str) -> Column:
    """Return whether ``column`` holds a hot key in ``rows``. Estimated from a sample, so use only to mitigate skew."""
    fraction = min(SAMPLES_PER_HOT_KEY / CROWDED_ROWS, 1.0)
    sample_counts = (
        rows.select(F.xxhash64(column).alias("value"))
        .sample(fraction, seed=1)
        .groupBy("value")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > CROWDED_ROWS * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_CROWDED)
    )
    hash_literals = ", ".join(f"{row.value}L" for row in hot_keys)
    return (
        F.expr(f"xxhash64({column}) IN ({hash_literals})") if hot_keys else F.lit(False)
    )
