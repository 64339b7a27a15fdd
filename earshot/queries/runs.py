"""End-to-end pipeline runs and incremental updates from later deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.functions.literals import create_small_df
from earshot.operators.tallies import union_all
from earshot.operators.themes import theme_tallies
from earshot.plans import deliveries, erasure, reports, stages
from earshot.plans.runs import ETL_RUN, FINAL_STAGE, run
from earshot.queries.common import RUN_DATE, create_store, create_scored_store
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import written
from earshot.sources.store import Store

UPDATES_TABLE = "review_updates"

# The column that identifies the entries of each voice table.
_TABLE_KEY_COLUMNS = {
    "review_themes": "theme",
    "aspect_sentiment": "aspect",
    "pain_points": "pain_point",
    "keyword_frequency": "keyword",
    "customer_segments": "segment_name",
}


def full_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the load, clean, score, voice and analytics stages, and summarize the nine stored tables."""
    store = create_store(spark)
    run(Inputs(spark, data_dir), store, run_date, allow_repeats=True)
    return reports.store_summary(store)


def full_run_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and ingest a delivery, both with phrase scoring; summarize the derived tables after each."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)

    def summarize_phase(phase: str) -> DataFrame:
        summary = reports.store_summary(
            store, list(reports.SCORES), sentiment_total=reports.SCORES
        )
        return summary.selectExpr(f"'{phase}' AS phase", "*")

    run(inputs, store, RUN_DATE, set_phrases=True, allow_repeats=True)
    run_summary = summarize_phase("run")
    deliveries.take_in_delivery(
        store, inputs.review_updates, UPDATES_TABLE, RUN_DATE, inputs
    )
    return run_summary.union(summarize_phase("delivery"))


def starter_pack_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full pipeline from only reviews and campaigns, using the starter pack for all six word lists."""
    store = create_store(spark)
    run(Inputs(spark, data_dir, starter_lists=schemas.WORD_LISTS), store, run_date)
    return reports.store_summary(store)


def etl_run(spark: SparkSession, data_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Run the ETL stages only: clean the reviews and store campaign metrics without sentiment scoring."""
    store = create_store(spark)
    run(Inputs(spark, data_dir), store, run_date, ETL_RUN)
    return store.read("campaign_metrics")


def voice_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five voice tables from stored scored reviews and summarize them."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs)
    stages.run_voice_stage(store, inputs)
    return reports.store_summary(store, reports.VOICE_TABLES)


class SimulatedOutage(Exception):
    """An injected failure used to test recovery."""


class FaultInjectingStore(Store):
    """A store that raises ``SimulatedOutage`` when ``failing_table`` is written, for recovery testing."""

    def __init__(self, spark: SparkSession, root: str, failing_table: str):
        super().__init__(spark, root)
        self.failing_table = failing_table

    def write(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        **parquet_options: object,
    ) -> None:
        if table == self.failing_table:
            raise SimulatedOutage(table)
        super().write(table, rows, key, **parquet_options)


def resume_full_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Inject a failure in the voice stage, resume the run, and report the stage and attempt that wrote each table."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    with suppress(SimulatedOutage):
        run(
            inputs,
            FaultInjectingStore(spark, store.root, "keyword_frequency"),
            run_date,
            allow_repeats=True,
        )
    stage_results = run(inputs, store, run_date, resume=True, allow_repeats=True)
    lineage_rows = [
        (table, stage, stage_results[stage]["attempt"])
        for table, stage in FINAL_STAGE.items()
    ]
    lineage_df = create_small_df(
        spark, lineage_rows, "table_name string, stage string, attempt int"
    )
    return lineage_df.join(reports.store_summary(store), "table_name")


def upsert_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later delivery into the stored reviews, replacing matched rows and resetting their scores."""
    return deliveries.reviews_with_origin(_create_merged_store(Inputs(spark, data_dir)))


def score_pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a merge, score only the unscored reviews and update them in the stored table."""
    inputs = Inputs(spark, data_dir)
    store = _create_merged_store(inputs)
    deliveries.score_pending(store, inputs.lexicon)
    return deliveries.reviews_with_origin(store).select(
        "origin", "id", "review_id", *schemas.SENTIMENT.names
    )


def refresh_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored campaign metrics after a delivery of new, edited and late-arriving reviews."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs, with_campaigns=True, bucketed=True)
    stages.run_analytics_stage(store)
    deliveries.take_in_delivery(
        store, inputs.review_updates, UPDATES_TABLE, RUN_DATE, inputs
    )
    return store.read("campaign_metrics")


def refresh_review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored themes after a delivery, without reprocessing unchanged reviews."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs, bucketed=True)
    keywords = inputs.theme_keywords
    stages.write_themes(
        store, theme_tallies(store.read("cleaned_reviews"), keywords), keywords
    )
    deliveries.take_in_delivery(
        store, inputs.review_updates, UPDATES_TABLE, RUN_DATE, inputs
    )
    themes = store.read("review_themes").join(
        store.read("previous_mentions"), "theme", "left"
    )
    return themes.fillna({"previous_count": 0})


def refresh_voice_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five stored voice tables together after a delivery and return the union of their rows."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs, bucketed=True)
    stages.run_voice_stage(store, inputs)
    deliveries.take_in_delivery(
        store, inputs.review_updates, UPDATES_TABLE, RUN_DATE, inputs
    )
    combined_df = union_all(
        [
            df.withColumnRenamed(_TABLE_KEY_COLUMNS[name], "entry").selectExpr(
                f"'{name}' AS table_name", "*"
            )
            for name, df in store.read_all(list(_TABLE_KEY_COLUMNS)).items()
        ]
    )
    key_columns = ["table_name", "entry", "product_name"]
    return combined_df.select(*key_columns, *combined_df.drop(*key_columns).columns)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full run, erase customers who gave one star in the later delivery and summarize the remaining data."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    run(inputs, store, RUN_DATE, allow_repeats=True)
    counts_before = written(
        reports.store_summary(store).selectExpr(
            "table_name", "row_count AS rows_before"
        )
    )
    erasure.erase_customers(
        store, inputs.review_updates.filter("rating = 1"), RUN_DATE, inputs
    )
    return counts_before.join(
        reports.store_summary(store, text_length=reports.TEXT_LENGTHS), "table_name"
    )


def _create_merged_store(inputs: Inputs) -> Store:
    store = create_scored_store(inputs, bucketed=True)
    deliveries.merge_delivery(store, inputs.review_updates, UPDATES_TABLE, RUN_DATE)
    return store
