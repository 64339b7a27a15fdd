"""Helpers for building small test corpora. All texts, addresses and credentials in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Éa éa\u00a0b \U0001f600 İ",
    "nul\x00 nul nul\x00\x00",
    "\ufeff$1 \\ %s <|endoftext|>",
    "x" * 40_000,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row key n high low tokens spans score kept shard slot x0 tie place _key _slice toxic start length words
    n_words turns capture digest id value"""


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b"]
    }
    return create_small_df(spark, rows, schema).coalesce(3).withColumns(extra_columns)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows for the texts, followed by the edge cases, a duplicate row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1])]


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary)}" + "long" * rng.choice([0, 0, 0, 1, 4])
        for _ in range(count)
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, for comparison with the output of ``in_order``."""
    return in_order(map(tuple, df.select(*columns or ["*"]).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
