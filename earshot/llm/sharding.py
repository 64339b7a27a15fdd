"""Shards along a Hilbert curve through several metadata columns, with built-in functions only.

Rows that are close on the curve are close in every dimension, so a run of the curve covers a small box, and a
reader that filters on any of the columns can skip most files by their minima and maxima.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from earshot.concurrency import run_concurrently
from earshot.functions.arrays import evaluate_once
from earshot.llm.columns import unwrap_rows, wrap_rows
from earshot.operators.ordering import with_row_number
from earshot.sources.scratch import written

DIMENSIONS = ("lang", "source", "n_chars")
SLICE_ROWS = 1_000


def assign_hilbert_shards(
    rows: DataFrame,
    shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Every row with its ``curve_index``, its ``shard`` from 0 and its ``slot`` there, gapless from 0.

    Each dimension is quantised to ``bits`` by its exact quantiles, nulls first. The rows are sorted by curve index
    and then by ``tie_breakers``, and cut into runs whose counts are at most one apart. A cell may span shards, so
    no value can overfill one. Repeated rows get a slot each, and with fewer rows than shards some stay empty.
    An empty table gives no rows. Texts are carried unread, and the added columns replace any of the same name.
    """
    if shards < 1 or not dimensions or not 1 <= bits <= min(12, 62 // len(dimensions)):
        raise ValueError(
            "There must be a shard, a dimension, and 1 to 12 bits for each, 62 in all."
        )
    stored = written(rows)
    total = stored.count()
    cells = run_concurrently(
        rows.sparkSession,
        [partial(_quantised, stored, name, bits) for name in dimensions],
    )
    axes = [f"x{at}" for at in range(len(cells))]
    work = wrap_rows(
        stored,
        F.struct(*tie_breakers).alias("tie"),
        *[x.alias(axis) for x, axis in zip(cells, axes)],
    )
    work = with_hilbert_index(work, axes, bits)
    work = with_row_number(work, "place", ["curve_index", "tie"], slice_rows=SLICE_ROWS)
    work = work.withColumn(
        "shard", F.expr(f"int((place - 1) * {shards} div {max(total, 1)})")
    )
    work = work.withColumn(
        "slot", F.expr(f"place - 1 - (shard * {total}L + {shards - 1}) div {shards}")
    )
    return unwrap_rows(work, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write a new Parquet folder with a subfolder per shard, in which each file is one run of the curve."""
    run = F.expr(f"slot div {rows_per_file}")
    files = sharded.withColumn("shard_run", run).repartition("shard", "shard_run")
    files.sortWithinPartitions("shard", "shard_run", "slot").write.partitionBy(
        "shard", "shard_run"
    ).parquet(path)


def compute_shard_bounds(
    sharded: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """The manifest to prune by: each shard's ``n_rows``, and ``min_`` and ``max_`` of every dimension."""
    bounds = [
        edge(name).alias(f"{edge.__name__}_{name}")
        for name in dimensions
        for edge in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def with_hilbert_index(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the columns ``axes``, whole numbers of ``bits`` bits, by their ``curve_index``.

    This is the transform of Skilling, "Programming the Hilbert curve" (2004), as one projection per bit and axis.
    """
    first = axes[0]
    # Between two generators, the optimiser cannot copy the steps into one another, which takes exponential time.
    point = F.struct(*[F.col(axis).cast("long").alias(axis) for axis in axes])
    rows = rows.select(*rows.drop(*axes).columns, F.inline(F.array(point)))
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for axis in axes:
            is_set = f"({axis} & {1 << bit}) != 0"
            swap = f"(({first} ^ {axis}) & {lower})"
            turned = {
                axis: f"{axis} ^ if({is_set}, 0, {swap})",
                first: f"{first} ^ if({is_set}, {lower}, {swap})",
            }
            rows = rows.withColumns(
                {name: F.expr(value) for name, value in turned.items()}
            )

    interleaved = " | ".join(
        f"shiftleft(shiftright({axis}, {bit}) & 1, {bit * len(axes) + place})"
        for bit in range(bits)
        for place, axis in enumerate(reversed(axes))
    )
    rows = rows.withColumn("curve_index", F.expr(interleaved)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        rows = rows.withColumn(
            "curve_index", F.expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return rows.withColumn("curve_index", evaluate_once(F.col("curve_index")))


def _quantised(rows: DataFrame, name: str, bits: int) -> Column:
    """The quantile of column ``name`` among 2**bits; a value that fills several takes the middle one."""
    draw = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("draw")
    values = rows.select(F.col(name).alias("value"), draw).filter("value IS NOT NULL")
    cells = 1 << bits
    total = values.count()
    if not total:
        return F.lit(0)
    places = [max(1, -(-step * total // cells)) for step in range(1, cells)]
    ranked = with_row_number(values, "place", ["value", "draw"], slice_rows=SLICE_ROWS)
    found = ranked.filter(f"place IN ({', '.join(map(str, places))})").selectExpr(
        "place", "to_json(struct(value))"
    )
    at = dict(found.collect())
    listed = ",".join(at[place] for place in places)
    cuts = F.from_json(
        F.lit(f"[{listed}]"), ArrayType(values.drop("draw").schema)
    ).value
    strides = F.lit([1 << bit for bit in reversed(range(bits))])

    def cuts_passed(passes: Callable[[Column, Column], Column]) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return F.when(
                passes(F.col(name), F.get(cuts, count + stride - 1)), count + stride
            ).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance)

    return F.shiftright(cuts_passed(operator.gt) + cuts_passed(operator.ge), 1)
