"""Sentiment score distributions and their agreement with customer star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_rating_sentiment_agreement(reviews: DataFrame) -> DataFrame:
    """Compute mismatch counts and correlation between ``stars`` and sentiment, by source and verified purchase."""
    has_variance_sql = (
        "min(stars) < max(stars) AND min(sentiment_compound) < max(sentiment_compound)"
    )
    stddev_product_sql = "stddev_pop(stars) * stddev_pop(sentiment_compound)"
    return (
        reviews.filter("stars IS NOT NULL")
        .groupBy("source", "is_verified_purchase")
        .agg(
            F.count("*").alias("review_count"),
            F.expr(
                "count_if(stars >= 4 AND sentiment_label = 'Negative') AS high_but_negative"
            ),
            F.expr(
                "count_if(stars <= 2 AND sentiment_label = 'Positive') AS low_but_positive"
            ),
            F.expr(
                f"if({has_variance_sql}, try_divide(covar_pop(stars, sentiment_compound), {stddev_product_sql}), NULL) AS correlation"
            ),
        )
    )


def estimate_sentiment_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each product's 10th, 50th and 90th percentile score, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx("sentiment_compound", [0.1, 0.5, 0.9], accuracy)
    return (
        reviews.groupBy("product_name")
        .agg(F.count("*").alias("review_count"), quantiles.alias("q"))
        .selectExpr(
            "product_name", "review_count", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
