"""Attribute reviews to the campaigns that were active on the review date.

A range join would pair every review with every active campaign. Instead, campaigns are first reduced to
a calendar with one row per day, which reviews look up with an equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.dates import parse_strict_date
from earshot.functions.numbers import percent
from earshot.operators.campaigns import get_active_periods
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import top
from earshot.sources.scratch import checkpoint

_RANDOM_BITS = 53


def attribute_campaigns(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attribute each review to the active campaign with the smallest id in its category."""
    reviews_df = _with_epoch_day(
        reviews.select("id", "review_date", "product_category", "campaign_id")
    )
    return _with_category_match(
        reviews_df, _get_clipped_periods(campaigns, reviews_df)
    ).selectExpr(
        "id",
        "review_date",
        "product_category",
        "campaign_id AS recorded_campaign_id",
        "category_match_id AS attributed_campaign_id",
    )


def attribute_campaigns_with_spillover(
    reviews: DataFrame, campaigns: DataFrame, spill: float = 0.3, seed: int = 0
) -> DataFrame:
    """Attribute each review to the first active campaign, by id, that matches its category or is randomly selected.

    Each campaign is selected independently with probability ``spill``, so the position of the first selected
    campaign in the day's list is geometrically distributed. That position is sampled directly from a hash of the
    review id, which makes the result deterministic and avoids iterating over campaigns.
    """
    if not 0 < spill <= 1:
        raise ValueError(
            "spill must be above 0 and at most 1; without spill, use attribute_campaigns"
        )
    geometric_scale = 1 / math.log1p(-spill) if spill < 1 else 0.0
    uniform = (
        F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 64 - _RANDOM_BITS) + 1
    ) / 2**_RANDOM_BITS
    sampled_position = (F.floor(F.log(uniform) * geometric_scale) + 1).cast("int")
    max_position = math.ceil(math.log(2**-_RANDOM_BITS) * geometric_scale) + 1

    reviews_df = _with_epoch_day(
        reviews.select("id", "review_date", "product_category")
    )
    periods_df = _get_clipped_periods(campaigns, reviews_df)
    ranked_df = checkpoint(_get_first_active_campaigns(periods_df, max_position, by=[]))
    first_active_df = ranked_df.filter("position = 1").selectExpr(
        "day", "campaign_id AS first_running_id"
    )
    spillover_df = ranked_df.withColumnRenamed("campaign_id", "winner_id")

    joined_df = _with_category_match(reviews_df, periods_df).withColumn(
        "position", sampled_position
    )
    joined_df = join_lookup(joined_df, first_active_df, ["day"], spread_by=["id"])
    joined_df = join_lookup(
        joined_df, spillover_df, ["day", "position"], spread_by=["id"]
    )
    return joined_df.selectExpr(
        "id",
        "first_running_id",
        "category_match_id",
        "least(category_match_id, winner_id) AS attributed_campaign_id",
    )


def audit_attribution(reviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Validate the campaign ids recorded on reviews, returning review counts per source and finding."""
    lookup_df = campaigns.select(
        "campaign_id",
        F.lit(True).alias("known"),
        F.col("product_category").alias("advertised"),
        parse_strict_date("start_date").alias("starts"),
        parse_strict_date("end_date").alias("ends"),
    )
    finding_sql = """
        CASE WHEN campaign_id IS NULL THEN 'uncredited'
             WHEN known IS NULL THEN 'unknown_campaign'
             WHEN review_date IS NULL THEN 'undated'
             WHEN (review_date BETWEEN starts AND ends) IS NOT TRUE THEN 'not_running'
             WHEN product_category = advertised THEN 'consistent'
             ELSE 'other_category' END AS finding"""
    source_total = F.sum("review_count").over(Window.partitionBy("source"))
    return (
        join_lookup(reviews, lookup_df, ["campaign_id"], spread_by=["id"])
        .groupBy("source", F.expr(finding_sql))
        .agg(F.count("*").alias("review_count"))
        .withColumn("share_pct", percent("review_count", source_total))
    )


def _with_epoch_day(reviews: DataFrame) -> DataFrame:
    return checkpoint(reviews.withColumn("day", F.unix_date("review_date")))


def _get_clipped_periods(campaigns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clip active periods to the date range of the reviews, so that open-ended campaigns are cheap to explode."""
    min_day, max_day = reviews.selectExpr(
        "coalesce(min(day), 1)", "coalesce(max(day), 0)"
    ).first()
    bounds = {
        "first_day": F.greatest("first_day", F.lit(min_day)),
        "last_day": F.least("last_day", F.lit(max_day)),
    }
    return (
        get_active_periods(campaigns)
        .withColumns(bounds)
        .filter("first_day <= last_day")
    )


def _get_first_active_campaigns(
    periods_df: DataFrame, limit: int, by: Sequence[str]
) -> DataFrame:
    """Return the ``limit`` active campaigns with the smallest ids per ``day`` and ``by``, ranked in ``position``."""
    candidates_df = top(
        periods_df, limit, ["campaign_id"], within=[*by, "first_day", "last_day"]
    )
    daily_df = candidates_df.selectExpr(
        *by, "campaign_id", "explode(sequence(first_day, last_day)) AS day"
    )
    return top(daily_df, limit, ["campaign_id"], within=[*by, "day"])


def _with_category_match(reviews: DataFrame, periods_df: DataFrame) -> DataFrame:
    join_keys = ["product_category", "day"]
    calendar_df = _get_first_active_campaigns(periods_df, 1, by=["product_category"])
    lookup_df = checkpoint(
        calendar_df.selectExpr(*join_keys, "campaign_id AS category_match_id")
    )
    return join_lookup(reviews, lookup_df, join_keys, spread_by=["id"])
