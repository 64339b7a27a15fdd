"""Generator expressions that avoid re-evaluating expensive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that it is evaluated only once per row.

    The optimiser inlines a regular column's expression into every filter on it, but does not inline a generator.
    """
    return F.explode(F.array(expr))


def explode_with_total(tags: Column) -> Column:
    """Explode ``tags`` with an extra null row, so that one aggregation gives both per-tag counts and the total."""
    return F.explode(F.array_prepend(tags, F.lit(None).cast("string")))


def explode_with_index(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per element, with the value in ``output_col`` and its index in ``at``.

    Uses an outer explode because the optimiser adds an empty-array filter before an inner one, which would
    evaluate the array twice.
    """
    return df.selectExpr(
        "*", f"posexplode_outer({array_col}) AS (at, {output_col})"
    ).filter("at IS NOT NULL")
