"""A transactional store for the Parquet tables that jobs read and write. A failed job leaves it unchanged.

Reads are plain scans. Mutable tables are bucketed or partitioned by day, so updates rewrite only the affected parts.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.operators.joins import broadcast_if_small
from earshot.sources.buckets import (
    BUCKET_KEY,
    bucket_id,
    repartition_by_bucket,
    get_aligned_bucket_count,
    read_buckets,
    with_bucket_key,
    write_buckets,
)
from earshot.sources.files import HadoopFolder, estimate_input_bytes
from earshot.sources.manifests import Manifest, ManifestLog, TableMetadata
from earshot.sources.scratch import COMPRESSION, written

# Approximate maximum bucket size, subject to the limit on bucket count. One task sorts a whole bucket, so this is
# the in-memory size, which is several times the size in Parquet.
BUCKET_BYTES = 128 << 20
PARQUET_EXPANSION_FACTOR = 6
MIN_BUCKETS, MAX_BUCKETS = 8, 16_384

# An append compacts a day partition's folders smaller than BUCKET_BYTES once there are this many.
MAX_FOLDERS = 16


class Store:
    """Tables and job metadata (notes) under one root folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, root)
        self.root, self._manifests = self._folder.path, ManifestLog(self._folder)
        self.own_folders: set[str] = set()
        self._draft: Manifest | None = None

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes inside the block atomically, or none of them if it raises."""
        if self._draft is not None:
            yield
            return
        self._draft = self._manifest()
        try:
            yield
            self._manifests.publish(self._draft)
        finally:
            self._draft = None

    def snapshot(self) -> Store:
        """Return a point-in-time view of the store that is safe to read while another job is writing."""
        frozen = copy(self)
        frozen._draft = self._manifest()
        return frozen

    def tables(self) -> list[str]:
        return sorted(self._manifest().tables)

    def has(self, name: str) -> bool:
        return name in self._manifest().tables

    def parts(self, name: str) -> list[str]:
        """Return a table's current folders or bucket files, relative to the root."""
        return list(self._manifest().table(name).parts)

    def buckets(self, name: str) -> int:
        """Return a table's bucket count, or 0 if it is not bucketed."""
        return self._manifest().table(name).buckets

    def revision(self, name: str) -> str:
        """Return a token that changes with every write, append and merge."""
        return self._manifest().table(name).revision

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally pruned to the day partitions of the rows in ``near``."""
        table = self._manifest().table(name)
        return self._scan(
            table,
            (
                _get_affected_parts(table, near)
                if table.day and near is not None
                else table.parts
            ),
        ).drop(BUCKET_KEY)

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables from the same snapshot."""
        return dict(zip(names, map(self.snapshot().read, names)))

    def lookup(
        self, name: str, lookup_rows: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return stored rows matching ``lookup_rows`` on ``key`` (null-safe), scanning only their buckets or days."""
        table = self._manifest().table(name)
        lookup_rows = with_bucket_key(lookup_rows, key)
        stored = self._keyed(name, table, _get_affected_parts(table, lookup_rows), key)
        keys = lookup_rows.select(BUCKET_KEY).distinct()
        return stored.join(
            keys if table.buckets else broadcast_if_small(keys), BUCKET_KEY, "semi"
        ).drop(BUCKET_KEY)

    def patched(
        self, name: str, updates: DataFrame, key: Sequence[str], column: str
    ) -> DataFrame:
        """Return stored rows matching ``updates`` on ``key``, with ``column`` updated. Bucketing is preserved."""
        table = self._manifest().table(name)
        stored = self._keyed(name, table, list(table.parts), key)
        new_values = with_bucket_key(updates, key).select(BUCKET_KEY, column)
        return (
            stored.drop(column)
            .join(new_values.hint("merge"), BUCKET_KEY)
            .select(stored.drop(BUCKET_KEY).columns)
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        hashed_into: int = 0,
        **parquet_options: object,
    ) -> None:
        """Create or replace a table. Pass ``key`` to bucket it for later merges on that key.

        The bucket count is based on the existing table's size, or on the input size for a new table. If the rows are
        already hash-partitioned by that key, pass the partition count as ``hashed_into``; the shuffle is skipped when
        there are enough partitions. An incorrect value produces more files but never puts a row in the wrong bucket.
        """
        with self.transaction():
            if not key:
                return self._save(name, TableMetadata({}), rows, **parquet_options)
            size = (
                sum(self._draft.table(name).parts.values())
                if self.has(name)
                else estimate_input_bytes(rows)
            )
            num_buckets = estimate_bucket_count(size)
            if (
                aligned_buckets := get_aligned_bucket_count(num_buckets, hashed_into)
            ) and aligned_buckets <= MAX_BUCKETS:
                return self._save(
                    name,
                    TableMetadata({}, buckets=aligned_buckets),
                    with_bucket_key(rows, key),
                    **parquet_options,
                )
            self._save(
                name,
                TableMetadata({}, buckets=num_buckets),
                repartition_by_bucket(with_bucket_key(rows, key), num_buckets),
                **parquet_options,
            )

    def append(
        self,
        name: str,
        rows: DataFrame,
        day: str | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append rows to a table. Only small folders are compacted, so the cost does not grow with the table.

        To partition by day, pass ``day``, a SQL expression for a day number. Otherwise nothing is shuffled. Any parts
        listed in ``replacing`` are replaced by the new rows.
        """
        with self.transaction():
            table = self._draft.tables.get(name) or TableMetadata(
                rows.schema.jsonValue(), day and f"nvl({day}, 0)"
            )
            small_parts = [
                part
                for part, size in table.parts.items()
                if size < BUCKET_BYTES and part not in replacing
            ]
            counts = Counter(map(_parse_partition_id, small_parts))
            parts_to_compact = [
                part
                for part in small_parts
                if counts[_parse_partition_id(part)] >= MAX_FOLDERS
            ]
            rows = rows.unionByName(
                self._scan(table, parts_to_compact), allowMissingColumns=True
            )
            self._save(name, table, rows, replaced=[*replacing, *parts_to_compact])

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        gone: DataFrame | None = None,
        day: str | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the stored rows whose key is in ``gone``.

        ``key`` holds column names or SQL expressions, and matching is null-safe. Keys must be unique in ``rows``.
        Columns missing from either side are filled with null. Affected buckets are rewritten without a shuffle;
        an unbucketed table, or one that has outgrown its buckets, is fully rewritten. In a table partitioned by
        ``day``, only the partitions of ``rows`` and ``gone`` are searched, and only folders with a match are rewritten.
        """
        with self.transaction():
            if not self.has(name):
                return (
                    self.append(name, rows, day) if day else self.write(name, rows, key)
                )
            table, changes = self._draft.table(name), rows.withColumn(
                "_stays", F.lit(True)
            )
            changes = written(
                with_bucket_key(
                    changes if gone is None else changes.unionByName(gone, True), key
                )
            )
            upserts = changes.filter("_stays").select(*rows.columns, BUCKET_KEY)
            keys = (
                changes.select(BUCKET_KEY).hint("merge")
                if table.buckets
                else broadcast_if_small(changes.select(BUCKET_KEY))
            )

            in_memory_bytes = PARQUET_EXPANSION_FACTOR * sum(table.parts.values())
            keep_bucketing = (
                table.buckets == MAX_BUCKETS
                or in_memory_bytes < table.buckets * BUCKET_BYTES
            )
            affected_parts = (
                _get_affected_parts(table, changes)
                if keep_bucketing or table.day
                else list(table.parts)
            )
            if table.day:
                part_expr = (
                    "regexp_extract(_metadata.file_path, '([^/]+/[^/]+/[^/]+)/[^/]+$')"
                )
                matches = (
                    self._keyed(name, table, affected_parts, key)
                    .selectExpr(BUCKET_KEY, part_expr)
                    .join(keys, BUCKET_KEY, "semi")
                )
                affected_parts = [
                    part for (part,) in matches.drop(BUCKET_KEY).distinct().collect()
                ]
            stored = self._keyed(name, table, affected_parts, key, rows.schema)
            unchanged = stored.join(keys, BUCKET_KEY, "anti").select(stored.columns)
            if keep_bucketing:
                return self._save(
                    name,
                    table,
                    unchanged.unionByName(
                        repartition_by_bucket(upserts, table.buckets), True
                    ),
                    affected_parts,
                )
            merged = unchanged.unionByName(upserts, allowMissingColumns=True).drop(
                BUCKET_KEY
            )
            return (
                self.append(name, merged, replacing=affected_parts)
                if table.day
                else self.write(name, merged, key)
            )

    def clear(self) -> None:
        """Drop all tables and notes from the manifest."""
        with self.transaction():
            self._draft.tables, self._draft.notes = {}, {}

    def note(self, name: str, default: Any = None) -> Any:
        """Return a JSON metadata value recorded by a job, such as its progress."""
        return self._manifest().notes.get(name, default)

    def record(self, name: str, value: Any) -> None:
        with self.transaction():
            self._draft.notes[name] = value

    def _manifest(self) -> Manifest:
        return self._draft or self._manifests.newest()

    def _scan(
        self,
        table: TableMetadata,
        parts: Collection[str],
        extra_schema: StructType = StructType(),
    ) -> DataFrame:
        stored_schema = StructType.fromJson(table.schema)
        schema = StructType(
            [
                *stored_schema,
                *[
                    field
                    for field in extra_schema
                    if field.name not in stored_schema.names
                ],
            ]
        )
        return self.spark.read.schema(schema).parquet(*map(self._folder.child, parts))

    def _keyed(
        self,
        name: str,
        table: TableMetadata,
        parts: list[str],
        key: Sequence[str],
        *extra_schemas: StructType,
    ) -> DataFrame:
        if not table.buckets:
            return with_bucket_key(self._scan(table, parts, *extra_schemas), key)
        return read_buckets(
            self.spark,
            StructType.fromJson(table.schema),
            self._folder.url(name),
            parts,
            table.buckets,
        )

    def _save(
        self,
        name: str,
        table: TableMetadata,
        rows: DataFrame,
        replaced: Collection[str] = (),
        **options: Any,
    ) -> None:
        self.own_folders.add(folder := f"{name}/{uuid.uuid4().hex}")
        if table.buckets:
            write_buckets(rows, self._folder.url(folder), table.buckets)
        elif table.day:
            rebalanced = rows.withColumn("stored_day", F.expr(table.day)).hint(
                "rebalance", "stored_day"
            )
            rebalanced.write.partitionBy("stored_day").parquet(
                self._folder.child(folder), compression=COMPRESSION
            )
        else:
            rows.write.options(**options).parquet(
                self._folder.child(folder), compression=COMPRESSION
            )
        new_parts = (
            self._folder.matching(f"{folder}/[!_.]*")
            if table.buckets or table.day
            else [folder]
        )
        parts = {
            part: table.parts[part] for part in sorted(table.parts.keys() - replaced)
        }
        parts |= {part: self._folder.size(part) for part in new_parts}
        self._draft.tables[name] = TableMetadata(
            rows.schema.jsonValue(), table.day, table.buckets, parts, folder
        )


def estimate_bucket_count(size: int) -> int:
    """Estimate the bucket count for ``size`` bytes of Parquet, with headroom for the data to double."""
    return min(
        max(MIN_BUCKETS, 2 * PARQUET_EXPANSION_FACTOR * size // BUCKET_BYTES),
        MAX_BUCKETS,
    )


def _get_affected_parts(table: TableMetadata, rows: DataFrame) -> list[str]:
    """Return the parts in the buckets or day partitions of ``rows``. Collects at most one row per bucket or day."""
    if not table.parts or not (table.buckets or table.day):
        return list(table.parts)
    partition_rows = (
        rows.select(bucket_id(table.buckets) if table.buckets else F.expr(table.day))
        .distinct()
        .collect()
    )
    partition_ids = {partition_id for (partition_id,) in partition_rows}
    return [part for part in table.parts if _parse_partition_id(part) in partition_ids]


def _parse_partition_id(part: str) -> int | None:
    """Parse the day number from a folder name, or the bucket ID from a file name."""
    match = re.search(r"(?:=|_(?=\d+\.c))(-?\d+)[^/]*$", part)
    return match and int(match[1])
