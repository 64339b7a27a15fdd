"""Ingestion, validation, deduplication and cleaning of raw input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.operators import catalogue, duplicates, quality
from earshot.operators.tallies import union_all
from earshot.plans import intake, stages
from earshot.queries.common import RUN_DATE, get_cleaned_reviews, create_store
from earshot.sources.inputs import Inputs


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the raw reviews and campaigns, then return the load counts."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    stages.run_load_stage(store, inputs.raw_reviews, inputs.campaigns)
    return quality.load_report(store.read("raw_reviews"), store.read("campaigns"))


def approx_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quick load report with approximate review, customer and product counts per channel."""
    return quality.estimated_load_report(Inputs(spark, data_dir).raw_reviews)


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store feed messages as typed raw reviews or rejected messages, and return each with its status."""
    store = create_store(spark)
    intake.ingest_feed(store, Inputs(spark, data_dir).review_feed)
    accepted = store.read("feed_reviews").selectExpr(
        "id AS message_id",
        "received_at",
        "'ok' AS status",
        *schemas.REVIEW_MESSAGE.names,
    )
    return union_all([accepted, store.read("rejected_messages").drop("payload")])


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that violate a documented constraint and return them with their violations."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    intake.validate(store, inputs.raw_reviews, inputs.campaigns)
    return store.read("quarantined_reviews").select("id", "review_id", "violations")


def clean_reviews(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store deduplicated reviews, with nulls filled, empty texts dropped and a recency rank per product."""
    store = create_store(spark)
    stages.run_clean_stage(store, Inputs(spark, data_dir).raw_reviews, run_date)
    return store.read("cleaned_reviews").drop(*schemas.SENTIMENT.names)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw rows are kept, repaired or removed by cleaning."""
    return quality.cleaning_report(Inputs(spark, data_dir).raw_reviews)


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw reviews by customer, product and text, keeping the latest row."""
    return duplicates.dedup_by_content(Inputs(spark, data_dir).raw_reviews)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map resent, edited and reposted duplicates of a review to its original row."""
    return duplicates.find_duplicate_groups(Inputs(spark, data_dir).raw_reviews)


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each review to its catalogue product, allowing spelling variants, and flag category mismatches."""
    inputs = Inputs(spark, data_dir)
    return catalogue.resolve_products(get_cleaned_reviews(inputs), inputs.products)
