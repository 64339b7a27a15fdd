"""Threshold rules that map scores to sentiment labels, customer segments and display bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("Positive", "Negative", "Neutral")
SEGMENTS = ("Promoter", "Passive", "Detractor")

# Minimum absolute compound score to count as positive or negative.
POLARITY_THRESHOLD = 0.05


def sentiment_label(score_col: str = "sentiment_compound") -> Column:
    """Label a score as Positive, Negative or Neutral; return null if the score is null."""
    return F.expr(f"""CASE WHEN {score_col} >= {POLARITY_THRESHOLD} THEN 'Positive'
                 WHEN {score_col} <= -{POLARITY_THRESHOLD} THEN 'Negative'
                 WHEN {score_col} IS NOT NULL THEN 'Neutral' END""")


def customer_segment(
    rating_col: str = "rating", score_col: str = "sentiment_compound"
) -> Column:
    """Classify as Promoter (high rating and positive score), Detractor (low rating or negative score) or Passive."""
    return F.expr(
        f"""CASE WHEN {rating_col} >= 4 AND {score_col} >= {POLARITY_THRESHOLD} THEN 'Promoter'
                 WHEN {rating_col} <= 2 OR {score_col} <= -{POLARITY_THRESHOLD} THEN 'Detractor'
                 ELSE 'Passive' END"""
    )


def score_band(is_good: Column, is_bad: Column) -> Column:
    """Bucket a score as 'good', 'bad' or 'neutral' using two conditions; return null if the score is null."""
    return F.when(is_good, "good").when(is_bad, "bad").when(~is_good, "neutral")
