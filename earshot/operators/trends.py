"""Sentiment and review volume trends per product.

Date windows run on daily or monthly aggregates, so their partition size is bounded by the date range rather than by
a product's review count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.dates import format_month, month_number
from earshot.functions.numbers import mean_score, percent, to_score_units
from earshot.operators.tallies import review_aggregates


def compute_trailing_sentiment(
    reviews: DataFrame, window_size: int = 7, block_size: int = 4096
) -> DataFrame:
    """Compute the trailing mean sentiment over the ``window_size`` reviews ending at each ranked review.

    Each product's reviews are partitioned into blocks of consecutive ranks. The first ``window_size - 1`` rows of a
    block are replicated into the previous block, so windows that cross the boundary are complete.
    """
    block_size = max(block_size, window_size)
    block_id = f"(row_rank - 1) div {block_size}"
    offset = f"(row_rank - 1) % {block_size}"
    output_cols = ["id", "product_name", "review_date", "sentiment_compound"]
    blocks = reviews.selectExpr(
        *output_cols,
        "row_rank",
        f"explode(sequence({block_id} - int({block_id} > 0 AND {offset} < {window_size - 1}), {block_id})) AS block",
    )
    window = (
        Window.partitionBy("product_name", "block")
        .orderBy("row_rank")
        .rowsBetween(0, window_size - 1)
    )
    trailing_avg = mean_score(
        F.sum(to_score_units()).over(window), F.count("sentiment_compound").over(window)
    )
    return (
        blocks.withColumn("trailing_avg", trailing_avg)
        .filter(f"block = {block_id}")
        .selectExpr(*output_cols, "trailing_avg", "row_rank AS recency_rank")
    )


def compute_rolling_week_sentiment(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Compute each product's daily sentiment and its rolling mean over the last ``days`` calendar days, inclusive."""
    daily = (
        reviews.filter("review_date IS NOT NULL")
        .groupBy("product_name", "review_date")
        .agg(*review_aggregates())
    )
    window = (
        Window.partitionBy("product_name")
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "product_name",
        "review_date",
        F.col("reviews").alias("day_reviews"),
        mean_score().alias("day_sentiment"),
        F.sum("reviews").over(window).alias("week_reviews"),
        mean_score(F.sum("units").over(window), F.sum("reviews").over(window)).alias(
            "week_sentiment"
        ),
    )


def detect_volume_spikes(
    reviews: DataFrame, min_growth_pct: int = 150, min_reviews: int = 10
) -> DataFrame:
    """Return the months in which a product's review count spiked relative to the previous calendar month."""
    prev_month_window = (
        Window.partitionBy("product_name").orderBy("month").rangeBetween(-1, -1)
    )
    growth = F.expr("review_count - previous_count")
    return (
        reviews.filter("review_date IS NOT NULL")
        .groupBy("product_name", month_number().alias("month"))
        .agg(F.count("*").alias("review_count"))
        .withColumn(
            "previous_count",
            F.zeroifnull(F.sum("review_count").over(prev_month_window)),
        )
        .filter(
            (F.col("review_count") >= min_reviews)
            & (growth * 100 >= F.col("previous_count") * min_growth_pct)
        )
        .select(
            "product_name",
            format_month().alias("review_month"),
            "review_count",
            "previous_count",
            percent(growth, "previous_count").alias("change_pct"),
        )
    )
