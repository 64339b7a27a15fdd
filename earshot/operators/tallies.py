"""Additive aggregates from which all sentiment metrics are derived.

The measures are ``reviews``, ``units`` (the summed score), ``positives`` and ``negatives``. Aggregates of
any two sets of reviews can be added or subtracted exactly, so partial aggregation, incremental
refreshes and streaming all produce the same results as a full recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_index
from earshot.functions.literals import sql_string
from earshot.functions.numbers import UNITS_PER_POINT

_MEASURE_EXPRESSIONS = {
    "reviews": "1",
    "units": f"bigint(rint(sentiment_compound * {UNITS_PER_POINT}))",
    "positives": "int(sentiment_label = 'Positive')",
    "negatives": "int(sentiment_label = 'Negative')",
}
MEASURES = tuple(_MEASURE_EXPRESSIONS)


def review_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute each measure from scored reviews."""
    return [
        F.expr(f"coalesce(sum({expression}), 0) AS {name}")
        for name, expression in _MEASURE_EXPRESSIONS.items()
    ]


def sum_measures(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return the sum expressions that merge partial aggregates."""
    return [F.expr(f"sum({name}) AS {name}") for name in measures]


def subtract_aggregates(
    added: DataFrame,
    removed: DataFrame,
    key: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Subtract ``removed`` from ``added`` by key, dropping keys whose net measures are all zero."""
    negated = removed.withColumns({name: -F.col(name) for name in measures})
    deltas = added.unionByName(negated).groupBy(*key).agg(*sum_measures(measures))
    return deltas.filter(" OR ".join(f"{name} != 0" for name in measures))


def aggregate_by_condition(
    reviews: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute one aggregate row per named condition in a single pass, including conditions with no matches.

    ``label_col`` holds the condition's name, ``position`` is its 1-based index, and ``all_reviews``
    is the total review count regardless of the condition.
    """
    struct_exprs = []
    for position, label in enumerate(conditions, 1):
        sums = [
            f"coalesce(sum(if(_met{position}, {v}, 0)), 0) AS {k}"
            for k, v in _MEASURE_EXPRESSIONS.items()
        ]
        base_fields_sql = f"{sql_string(label)} AS {label_col}, {position} AS position, count(*) AS all_reviews"
        struct_exprs.append(f"struct({base_fields_sql}, {', '.join(sums)})")
    flags = {
        f"_met{position}": condition
        for position, condition in enumerate(conditions.values(), 1)
    }
    totals = reviews.withColumns(flags).selectExpr(
        f"array({', '.join(struct_exprs)}) AS tallies"
    )
    return totals.select(F.inline_outer("tallies"))


def aggregate_by_tag(reviews: DataFrame, tags: Mapping[str, Column]) -> DataFrame:
    """Aggregate reviews by ``kind`` and ``tag`` in a single pass. ``tags`` maps each kind to an array column."""
    unpivoted = reviews.withColumns(tags).unpivot(
        ["sentiment_compound", "sentiment_label"], list(tags), "kind", "tags"
    )
    return (
        explode_with_index(unpivoted, "tags", "tag")
        .groupBy("kind", "tag")
        .agg(*review_aggregates())
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have at most one row each into exactly one row."""
    combined = union_all(dfs)
    return combined.selectExpr(*[f"max({name}) AS {name}" for name in combined.columns])
