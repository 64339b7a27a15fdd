"""Read and write Spark bucketed tables stored in plain folders.

The planner only gets bucketing metadata from a catalog, so a table is registered temporarily while it is written or
opened. It is registered as an external table, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.literals import sql_string
from earshot.sources.scratch import COMPRESSION

# The composite key as a single struct column. Struct equality treats null fields as equal and, unlike a null-safe
# join, a join on a struct can take advantage of bucketing.
BUCKET_KEY = "_key"


def with_bucket_key(rows: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
    """Add the ``BUCKET_KEY`` column, built from the column names or SQL expressions in ``key_exprs``."""
    return rows.withColumn(
        BUCKET_KEY,
        F.expr(
            f"struct({', '.join(f'{expr} AS k{i}' for i, expr in enumerate(key_exprs))})"
        ),
    )


def bucket_id(buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to each row."""
    return F.pmod(F.hash(BUCKET_KEY), F.lit(buckets))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Joins, windows and aggregations use the same hash function as bucketing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_aligned_bucket_count(min_buckets: int, num_partitions: int) -> int | None:
    """Return the smallest count >= ``min_buckets`` that divides ``num_partitions`` or is twice it, or None."""
    return next(
        (
            count
            for count in range(min_buckets, 2 * num_partitions + 1)
            if num_partitions % count == 0 or count == 2 * num_partitions
        ),
        None,
    )


def repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Rebalance rows by bucket ID, letting Spark choose the partition count from the data size."""
    return (
        rows.withColumn("_bucket", bucket_id(buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )


def write_buckets(rows: DataFrame, path: str, buckets: int, sort: bool = True) -> None:
    """Write bucketed files to a new folder without a shuffle. Each task writes one file per bucket it has rows for."""
    writer = rows.write.bucketBy(buckets, BUCKET_KEY)
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        (writer.sortBy(BUCKET_KEY) if sort else writer).saveAsTable(
            table_name, "parquet", path=path, compression=COMPRESSION
        )


def read_buckets(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files: Collection[str] | None,
    buckets: int,
) -> DataFrame:
    """Read the ``write_buckets`` output under ``path``, optionally restricted to ``files``.

    A join on ``BUCKET_KEY`` does not shuffle these rows.
    """
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION {sql_string(path)}"""
        )
        if files is None:
            return spark.table(table_name)
        return spark.table(table_name).filter(
            F.col("_metadata.file_name").isin(
                [file.rpartition("/")[2] for file in files]
            )
        )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.earshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
