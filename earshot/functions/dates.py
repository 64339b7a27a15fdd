"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ("Winter", "Spring", "Summer", "Fall")

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
NULL_DATE_SORT_KEY = 2**31 - 1


def date_literal(value: datetime.date) -> Column:
    """Convert a Python date to a literal, passing it as a string to avoid JVM calendar and time zone conversion."""
    return F.expr(f"DATE '{value.isoformat()}'")


def parse_strict_date(text_col: str) -> Column:
    """Parse a string column as a date; return null unless it is a valid date formatted exactly as ``yyyy-MM-dd``."""
    return F.when(F.col(text_col).rlike(_ISO_DATE), F.col(text_col).try_cast("date"))


def season(date_col: str = "review_date") -> Column:
    """Return the meteorological season. Null dates map to Fall."""
    return F.expr(f"""CASE WHEN month({date_col}) IN (12, 1, 2) THEN 'Winter'
                 WHEN month({date_col}) IN (3, 4, 5) THEN 'Spring'
                 WHEN month({date_col}) IN (6, 7, 8) THEN 'Summer'
                 ELSE 'Fall' END""")


def recency_sort_key(date_col: str = "review_date") -> Column:
    """Return an ascending sort key that orders dates from newest to oldest, with nulls last."""
    return F.expr(f"coalesce(-unix_date({date_col}), {NULL_DATE_SORT_KEY})")


def month_number(date_col: str = "review_date") -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def format_month(month_col: str = "month") -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return F.expr(
        f"lpad(string({month_col} div 12), 4, '0') || '-' || lpad(string({month_col} % 12 + 1), 2, '0')"
    )


def utc_epoch_day_sql(timestamp_col: str) -> str:
    """Return a SQL expression for a timestamp's UTC date as days since the Unix epoch."""
    return f"int(floor(unix_seconds({timestamp_col}) / 86400))"


def to_utc_date(timestamp_col: str) -> Column:
    return F.expr(f"date_from_unix_date({utc_epoch_day_sql(timestamp_col)})")
