"""Export jobs. Each function writes files and reads them back to build its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.literals import create_small_df, format_sql_strings
from earshot.operators.browsing import Filters
from earshot.operators.tallies import union_all
from earshot.plans import exports, stages
from earshot.plans.reports import VOICE_TABLES, control_totals
from earshot.plans.runs import FULL_RUN, run
from earshot.queries.common import (
    RUN_DATE,
    create_store,
    get_scored_reviews,
    create_scored_store,
)
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import checkpoint, new_scratch_path


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scored reviews as CSV, newest first."""
    reviews = create_scored_store(Inputs(spark, data_dir)).read("cleaned_reviews")
    return exports.write_reviews_csv(reviews, new_scratch_path(spark, "export")).read(
        "reviews"
    )


def export_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's review list as JSON, newest first and with each review's season."""
    reviews = create_scored_store(Inputs(spark, data_dir)).read("cleaned_reviews")
    return exports.write_reviews_json(reviews, new_scratch_path(spark, "export")).read(
        "reviews"
    )


def export_filtered_csv(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(sentiment_label="Negative", season="Winter"),
) -> DataFrame:
    """Export the reviews that match the dashboard's filters as an eight-column CSV."""
    reviews = checkpoint(
        get_scored_reviews(Inputs(spark, data_dir)).filter(filters.condition())
    )
    return exports.write_filtered_reviews_csv(
        reviews, filters, new_scratch_path(spark, "export")
    ).read("reviews")


def export_campaigns_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaigns as CSV, sorted by start date."""
    campaigns = Inputs(spark, data_dir).campaigns
    return exports.write_campaigns_csv(
        campaigns, new_scratch_path(spark, "export")
    ).read("campaigns")


def export_voice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five voice tables as labelled CSV sections and return their row counts and control totals."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs)
    stages.run_voice_stage(store, inputs)
    export = exports.write_voice_csv(store, new_scratch_path(spark, "export"))
    return control_totals(
        {name: export.read(name.upper()) for name in VOICE_TABLES}
    ).selectExpr(
        "upper(table_name) AS section",
        f"int(array_position(array({format_sql_strings(VOICE_TABLES)}), table_name)) AS position",
        "row_count",
        "control_total",
    )


def export_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a store that has no campaign metrics yet and report each table as exported or skipped."""
    store = create_store(spark)
    run(Inputs(spark, data_dir), store, RUN_DATE, FULL_RUN[:-1])
    export = exports.write_tables_csv(store, new_scratch_path(spark, "export"))
    exported = [
        export.read(name).selectExpr(
            f"'{name}' AS table_name", "'exported' AS status", "count(*) AS row_count"
        )
        for name in export.sections
    ]
    skipped = [
        (name, "skipped")
        for name in exports.EXPORTED_TABLES
        if name not in export.sections
    ]
    return union_all(
        [*exported, create_small_df(spark, skipped, "table_name string, status string")]
    )


def dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's seven data sections as JSON and return a summary of each."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs, with_campaigns=True)
    stages.run_voice_stage(store, inputs)
    return exports.summarize_bundle(
        exports.write_dashboard_bundle(store, new_scratch_path(spark, "export"))
    )
