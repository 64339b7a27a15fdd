"""Forecast seasonal review volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import format_month, month_number


def forecast_review_volume(
    reviews: DataFrame,
    first_month: date,
    last_month: date,
    horizon: int = 3,
    smoothing: int = 20,
) -> DataFrame:
    """Forecast each category's review count for the ``horizon`` months after a history of complete months.

    The forecast is the historical mean count for that calendar month, times the year-over-year growth of the
    history's last year. ``smoothing`` reviews are added to the numerator and denominator of the growth ratio,
    so that a few reviews cannot inflate the growth of a small category. A calendar month missing from the
    history falls back to the overall mean. ``actual`` and the ``naive`` baseline, the count for the history's
    last month, are included for evaluation.
    """
    first, last = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    history = range(first, last + 1)
    yoy_months = range(max(first + 12, last - 11), last + 1)

    def sum_reviews(months: range | list[int]) -> str:
        return f"coalesce(sum(reviews) FILTER (WHERE month IN ({', '.join(map(str, [*months, 'NULL']))})), 0)"

    growth = f"({sum_reviews(yoy_months)} + {smoothing}) / ({sum_reviews([month - 12 for month in yoy_months])} + {smoothing})"
    forecast_structs = []
    for month in range(last + 1, last + horizon + 1):
        seasonal_months = [
            past for past in history if (month - past) % 12 == 0
        ] or history
        forecast = f"{sum_reviews(seasonal_months)} / {len(seasonal_months)} * {growth}"
        forecast_structs.append(
            f"struct({month} AS month, {forecast} AS forecast, {sum_reviews([month])} AS actual)"
        )
    return (
        reviews.groupBy("product_category", month_number().alias("month"))
        .agg(F.count("*").alias("reviews"))
        .groupBy("product_category")
        .agg(
            F.expr(f"{sum_reviews(history)} AS known"),
            F.expr(f"{sum_reviews([last])} AS naive"),
            F.expr(f"array({', '.join(forecast_structs)}) AS outlook"),
        )
        .filter("known > 0")
        .selectExpr("product_category", "naive", "inline(outlook)")
        .select(
            "product_category",
            format_month().alias("review_month"),
            "forecast",
            "actual",
            "naive",
        )
    )
