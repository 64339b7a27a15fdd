"""Shared helpers that prepare reviews and stores for the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.concurrency import run_concurrently
from earshot.operators.cleaning import clean_reviews, deduplicate_and_normalize
from earshot.operators.scoring import score, with_null_sentiment
from earshot.plans.stages import get_review_merge_key
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import new_scratch_path
from earshot.sources.staging import StagingArea, staging_for
from earshot.sources.store import Store

# Default for missing review dates, fixed so that results are reproducible.
RUN_DATE = date(2026, 1, 31)


def get_cleaned_reviews(inputs: Inputs) -> DataFrame:
    """Return cleaned reviews, omitting ``row_rank`` to avoid a second shuffle."""
    return deduplicate_and_normalize(inputs.raw_reviews, RUN_DATE)


def get_scored_reviews(inputs: Inputs) -> DataFrame:
    """Return cleaned and scored reviews without ``row_rank``."""
    return score(get_cleaned_reviews(inputs), inputs.lexicon)


def get_ranked_scored_reviews(
    inputs: Inputs, staging: StagingArea | None = None
) -> DataFrame:
    """Return cleaned and scored reviews with the stored table's full schema, including ``row_rank``."""
    return score(
        with_null_sentiment(clean_reviews(inputs.raw_reviews, RUN_DATE, staging)),
        inputs.lexicon,
    )


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_scored_store(
    inputs: Inputs, with_campaigns: bool = False, bucketed: bool = False
) -> Store:
    """Create a store with reviews cleaned and scored in one write. Set ``bucketed`` if a delivery will be merged."""
    store = create_store(inputs.spark)

    def write_reviews() -> None:
        with staging_for(inputs.raw_reviews) as staging:
            reviews = get_ranked_scored_reviews(inputs, staging)
            key = get_review_merge_key(reviews) if bucketed else ()
            store.write("cleaned_reviews", reviews, key, hashed_into=staging.buckets)

    def write_campaigns() -> None:
        store.write("campaigns", inputs.campaigns)

    with store.transaction():
        run_concurrently(
            inputs.spark,
            [write_reviews, write_campaigns] if with_campaigns else [write_reviews],
        )
    return store
