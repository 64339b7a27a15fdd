"""Ranking, lag and sort operations that handle skewed groups.

A plain window sorts each group in one task. ``with_row_number`` and ``with_lag`` range-partition large groups
into slices at sampled boundaries, run the window per slice, and join in a single carryover value from the
preceding slices. Sampling only balances the load; it never affects the result.

Both scan a few columns of their input up to four times, so pass a stored or checkpointed DataFrame if it is
expensive to recompute. Their ``order`` must be a total order within each group and is ascending, nulls first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Slice a group if it exceeds the average shuffle partition (assuming at least this many partitions) or this row count.
MIN_PARALLELISM = 8
MAX_UNSLICED_ROWS = 1_000_000

# Slice size grows with the data to cap the sample size and the number of boundaries.
MIN_SLICE_ROWS = 25_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

# Approximate rows per sort task, and bytes buffered per map task, for ``in_order``.
SORTED_ROWS = 300_000
PACKED_BYTES = 64 << 20
# With more slices, each would get too few of the buffered rows to compress well.
MAX_PACKED_SLICES = 1_024

SortOrder = Sequence[Column | str]


def top(
    rows: DataFrame, count: int, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered as ``position``; ``order`` may be descending.

    Spark pushes small limits down to each task before the shuffle, so group size does not matter. Larger
    limits are first applied per salted subgroup, using as many salts as there are shuffle partitions.
    """
    conf = rows.sparkSession.conf
    if not within:
        rows = rows.orderBy(*order).limit(count)
    elif count > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*rows.columns),
            F.lit(int(conf.get("spark.sql.shuffle.partitions"))),
        )
        local_position = F.row_number().over(
            Window.partitionBy(*within, salt).orderBy(*order)
        )
        rows = rows.withColumn("position", local_position).filter(
            f"position <= {count}"
        )
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {count}")


def with_row_number(
    rows: DataFrame,
    name: str,
    order: SortOrder,
    within: Sequence[str] = (),
    like: DataFrame | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``.

    ``like`` is a cheaper DataFrame with similar keys to sample instead. ``slice_rows`` overrides ``MIN_SLICE_ROWS``.
    """
    sliced = _slice_large_groups(
        rows, order, within, rows if like is None else like, slice_rows
    )
    if sliced is None:
        return rows.withColumn(
            name, F.row_number().over(_window_spec(order, within)).cast("long")
        )
    return (
        _with_slice_carryover(sliced, within, F.count("*"), _sum_preceding_slices)
        .withColumn(
            name,
            F.row_number().over(_window_spec(order, [*within, "_slice"]))
            + F.zeroifnull("_carry"),
        )
        .drop("_slice", "_carry")
    )


def with_lag(
    rows: DataFrame,
    columns: Sequence[str],
    order: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group; null for the first row."""
    values = F.struct(*columns)
    sliced = _slice_large_groups(rows, order, within, rows)
    if sliced is None:
        return rows.withColumn(
            "previous", F.lag(values).over(_window_spec(order, within))
        )
    lag_in_slice = F.lag(values).over(_window_spec(order, [*within, "_slice"]))
    return (
        _with_slice_carryover(
            sliced, within, F.max_by(values, _key(order)), F.lag("_summary").over
        )
        .withColumn("previous", F.coalesce(lag_in_slice, "_carry"))
        .drop("_slice", "_carry")
    )


def in_order(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally like ``orderBy``, optimized for text-heavy rows.

    Rows in the same slice are shuffled together as compressed Parquet blocks, which are much smaller than
    individually serialized rows.
    """
    key = _key(order)
    keys = rows.select(key.alias("_key"))
    boundaries = _compute_slice_boundaries(keys, (), SORTED_ROWS)
    if not 0 < len(boundaries) < MAX_PACKED_SLICES:
        return rows.orderBy(*order)
    return _repartition_by_slice(
        _with_slice_id(rows, key, keys, boundaries), len(boundaries) + 1
    ).sortWithinPartitions(*order)


def _repartition_by_slice(sliced: DataFrame, slices: int) -> DataFrame:
    """Repartition rows using ``_slice`` as the partition ID, and drop that column."""

    def serialize_slices(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by("_slice")
        blocks = []
        slice_ids, offsets, counts = np.unique(
            table["_slice"].to_numpy(), return_index=True, return_counts=True
        )
        for offset, count in zip(offsets, counts):
            slice_table = table.slice(offset, count).drop_columns("_slice")
            sink = pa.BufferOutputStream()
            pq.write_table(
                slice_table,
                sink,
                compression="zstd",
                compression_level=3,
                write_statistics=False,
            )
            blocks.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {
                "_slice": pa.array(slice_ids, pa.int32()),
                "pack": pa.array(blocks, pa.binary()),
            }
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= PACKED_BYTES:
                yield serialize_slices(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield serialize_slices(buffer)

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["pack"]:
                yield from pq.ParquetFile(pa.BufferReader(block.as_py())).iter_batches(
                    use_threads=False
                )

    shuffled = sliced.mapInArrow(
        serialize_batches, "_slice int, pack binary"
    ).repartitionById(slices, "_slice")
    return shuffled.mapInArrow(deserialize_batches, sliced.drop("_slice").schema)


def _window_spec(order: SortOrder, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(*order)


def _sum_preceding_slices(slices: WindowSpec) -> Column:
    return F.sum("_summary").over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _key(sort_exprs: SortOrder) -> Column:
    columns = [F.col(expr) if isinstance(expr, str) else expr for expr in sort_exprs]
    return F.struct(*[column.alias(f"k{i}") for i, column in enumerate(columns)])


def _slice_large_groups(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str],
    like: DataFrame,
    slice_rows: int | None = None,
) -> DataFrame | None:
    """Add ``_slice``, the number of boundaries at or below the row's key; return None if no group needs slicing."""
    key = _key([*within, *order])
    keys = like.select(*within, key.alias("_key"))
    boundaries = _compute_slice_boundaries(keys, within, slice_rows or MIN_SLICE_ROWS)
    return _with_slice_id(rows, key, keys, boundaries) if boundaries else None


def _with_slice_id(
    rows: DataFrame, key: Column, keys: DataFrame, boundaries: list[dict]
) -> DataFrame:
    # Unroll the binary search into one projection per step so that it compiles to straight-line code.
    boundaries_type = ArrayType(keys.schema["_key"].dataType)
    rows = rows.withColumns({"_key": key, "_slice": F.lit(0)})
    for stride in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots = F.from_json(
            F.lit(json.dumps(boundaries[stride - 1 :: 2 * stride])), boundaries_type
        )
        next_bit = F.when(F.get(pivots, F.col("_slice")) <= F.col("_key"), 1).otherwise(
            0
        )
        rows = rows.withColumn("_slice", F.col("_slice") * 2 + next_bit)
    return rows.drop("_key")


def _compute_slice_boundaries(
    keys: DataFrame, within: Sequence[str], min_slice_rows: int
) -> list[dict]:
    """Return up to roughly ``MAX_SLICES`` sorted boundary keys, sampled from groups too large for a shuffle partition."""
    total_rows = keys.count()
    slice_rows = max(min_slice_rows, total_rows // MAX_SLICES)
    if total_rows <= slice_rows:
        return []

    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(
        total_rows / max(num_partitions, MIN_PARALLELISM), MAX_UNSLICED_ROWS
    )
    step = min(SAMPLES_PER_SLICE, slice_rows)
    fraction = step / slice_rows
    boundaries = (
        keys.sample(fraction, seed=1)
        .withColumn("_nth", F.row_number().over(_window_spec(["_key"], within)))
        .withColumn(
            "_group_rows", F.count("*").over(Window.partitionBy(*within)) / fraction
        )
        .filter(f"_nth % {step} = 0 AND _group_rows > {skew_threshold}")
        .agg(F.to_json(F.sort_array(F.collect_list("_key"))))
    )
    return json.loads(boundaries.first()[0])


def _with_slice_carryover(
    sliced: DataFrame,
    within: Sequence[str],
    summary: Column,
    carryover_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``_carry``, computed from the ``_summary`` of the group's preceding slices; null for its first slice.

    Only slices that start at a boundary have predecessors, so at most about ``MAX_SLICES`` rows are broadcast.
    """
    join_key = _key([*within, "_slice"])
    carryovers = (
        sliced.groupBy(*within, "_slice")
        .agg(summary.alias("_summary"))
        .select(
            join_key.alias("_place"),
            carryover_fn(_window_spec(["_slice"], within)).alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    return sliced.join(
        F.broadcast(carryovers), join_key == F.col("_place"), "left"
    ).drop("_place")
