"""Ratios and means that are deterministic regardless of partitioning.

Scores have four decimal places, so they are summed as fixed-point integers in ten-thousandths ("units"). These
sums are exact in any order, and a review's contribution can be subtracted when the review is updated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_POINT = 10_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_score_units(score_col: str = "sentiment_compound") -> Column:
    """Convert a score to fixed-point integer units."""
    return F.expr(f"bigint(rint({score_col} * {UNITS_PER_POINT}))")


def to_decimal(count: Column | str) -> Column:
    """Cast an integer to decimal so that multiplying two of them cannot overflow."""
    return _to_column(count).cast("decimal(19,0)")


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int | None = None
) -> Column:
    """Divide two integer columns; return null if either is null or the denominator is 0.

    If ``digits`` is given, use decimal arithmetic and round half away from zero.
    """
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    if digits is None:
        return F.try_divide(numerator.cast("double"), denominator)
    return F.round(
        F.try_divide(numerator.cast("decimal(21,0)"), to_decimal(denominator)), digits
    ).cast("double")


def percent(
    part: Column | str, total: Column | str, digits: int | None = None
) -> Column:
    """Return ``ratio`` as a percentage, without capping it at 100."""
    return ratio(to_decimal(part) * 100, total, digits)


def mean_score(
    total_units: Column | str = "units",
    count: Column | str = "reviews",
    digits: int | None = None,
) -> Column:
    """Return the mean of ``count`` scores that sum to ``total_units``, or null if ``count`` is 0."""
    return ratio(total_units, _to_column(count) * UNITS_PER_POINT, digits)
