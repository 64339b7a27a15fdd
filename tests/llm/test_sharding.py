"""Tests for Hilbert curve indexing, shard balance, contiguous slots and data skipping."""

import math
import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df
from earshot.llm import queries, sharding
from tests.llm.corpus import (
    assert_no_python_udfs,
    in_order,
    table,
    collect_sorted_tuples,
)

DOCUMENTS_SCHEMA = "doc_id long, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("axes", "bits"), [("a", 4), ("ab", 4), ("abc", 3), ("abcd", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    grid = create_small_df(
        spark, cells, ", ".join(f"{axis} int" for axis in axes)
    ).withColumn("cell", F.array(*axes))
    path = sorted(
        collect_sorted_tuples(
            sharding.with_hilbert_index(grid, list(axes), bits), "curve_index", "cell"
        )
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in pairwise(path)
    )


def assert_balanced_shards(assignments, num_shards):
    """Assert that ``(shard, slot, curve_index)`` assignments are balanced, contiguous and in curve order."""
    counts = Counter(shard for shard, _, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in sorted(assignments)] == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]
    assert [row[2] for row in sorted(assignments)] == sorted(
        row[2] for row in assignments
    )


def test_shards_are_balanced_with_skew_nulls_and_duplicates(spark, monkeypatch, capsys):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 40)
    rng = random.Random(1)
    rows = [
        (i, rng.choice([None, "en", "é"]), None, rng.choice([None, i]))
        for i in range(400)
    ]
    rows += [(7, "en", None, 5)] * 200 + [(None,) * 4]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    sharded = sharding.assign_hilbert_shards(docs, 7)
    actual = sharded.collect()
    assert sorted(sharded.columns) == sorted([*docs.columns, "curve_index"])
    assert in_order(row[:4] for row in actual) == in_order(rows)
    assert_balanced_shards(
        [(row.shard, row.slot, row.curve_index) for row in actual], 7
    )
    assert_no_python_udfs(sharded, capsys)


def test_shards_and_slots_match_reference_sort(spark):
    rng, bits = random.Random(2), 3
    rows = [
        (i, rng.choice([None, "de", "en", "en", "fr"]), None, rng.randrange(50) ** 2)
        for i in range(300)
    ]

    def quantile_bucket(row, column):
        values = sorted(other[column] for other in rows if other[column] is not None)
        boundaries = [
            values[math.ceil(step * len(values) / 2**bits) - 1]
            for step in range(1, 2**bits)
        ]
        return (
            0
            if row[column] is None
            else (
                bisect_left(boundaries, row[column])
                + bisect_right(boundaries, row[column])
            )
            // 2
        )

    curve = [(0, 0)]
    for side in (2**level for level in range(bits)):
        upper = [(x + shift, y + side) for shift in (0, side) for x, y in curve]
        curve = (
            [(y, x) for x, y in curve]
            + upper
            + [(2 * side - 1 - y, side - 1 - x) for x, y in curve]
        )
    ordered = sorted(
        rows,
        key=lambda row: (
            curve.index((quantile_bucket(row, 1), quantile_bucket(row, 3))),
            row[0],
        ),
    )
    sharded = sharding.assign_hilbert_shards(
        table(spark, rows, DOCUMENTS_SCHEMA), 6, ["lang", "n_chars"], bits=bits
    )
    expected = [(row[0], *divmod(rank, 50)) for rank, row in enumerate(ordered)]
    assert collect_sorted_tuples(sharded, "doc_id", "shard", "slot") == in_order(
        expected
    )


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS skewed", "lpad(id div 32, 2, '0') AS name"
    )
    sharded = sharding.assign_hilbert_shards(grid, 16, ["skewed", "name"], bits=5)
    sharding.write_shards(sharded, str(tmp_path / "shards"), rows_per_file=32)
    assert len(list(tmp_path.glob("shards/shard=*/*/*.parquet"))) == 32

    bounds = sharding.compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["skewed", "name"]
    ).collect()
    assert sum(row.min_skewed <= 2**11 <= row.max_skewed for row in bounds) == 4
    assert sum(row.min_name <= "20" <= row.max_name for row in bounds) == 4


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    docs = table(spark, [(i, "en", "web", i) for i in range(count)], DOCUMENTS_SCHEMA)
    assignments = collect_sorted_tuples(
        sharding.assign_hilbert_shards(docs, 8), "shard", "slot", "curve_index"
    )
    assert len(assignments) == count
    assert_balanced_shards(assignments, 8)


def test_document_shards_query_assigns_every_document(spark, sample_dir, sample):
    actual = queries.document_shards(spark, sample_dir).collect()
    expected = sample.sql(
        "SELECT doc_id, strlen(text) + 1 AS size, encode(text) AS utf8 FROM documents"
    )
    assert {row.doc_id: row.text_crc32 for row in actual} == {
        row["doc_id"]: zlib.crc32(row["utf8"]) for row in expected
    }
    assert {row.doc_id: row.size for row in actual} == {
        row["doc_id"]: row["size"] for row in expected
    }
    assert_balanced_shards(
        [(row.shard, row.slot, row.curve_index) for row in actual], 8
    )
