"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so they outlive executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Codec for every Parquet file the library writes. It compresses text much better than Spark's default.
COMPRESSION = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="earshot-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``. Use for results that are read several times or built iteratively."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet, which unlike ``checkpoint`` allows column pruning and accurate size statistics.

    The result is read back with the ``reader`` session, which defaults to the DataFrame's own.
    """
    spark = reader or frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_iteration(frame: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the result of one loop iteration.

    A checkpoint inherits its plan's size estimate, which joins multiply on every iteration until query planning
    itself becomes slow. Periodically writing to Parquet resets the estimate to the actual size.
    """
    return written(frame) if iteration % 6 == 5 else checkpoint(frame)
