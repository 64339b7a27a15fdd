"""Tests that staging rows in temporary buckets matches a shuffle's results without shuffling text columns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from earshot.operators.cleaning import clean_reviews
from earshot.operators.segments import segment_tallies
from earshot.plans import stages
from earshot.queries.catalog import discover_queries
from earshot.queries.common import RUN_DATE
from earshot.sources import staging
from earshot.sources.files import estimate_input_bytes
from earshot.sources.store import Store
from tests.support import assert_same_rows
from tests.test_footprint import count_shuffles_with_column


@pytest.fixture
def plans(monkeypatch) -> dict[str, str]:
    """Capture the query plan of the first write to each table."""
    plans_by_table, original_write = {}, Store.write

    def capture_plan_and_write(store, name, rows, *args, **kwargs):
        plans_by_table.setdefault(
            name,
            store.spark._jvm.PythonSQLUtils.explainString(
                rows._jdf.queryExecution(), "formatted"
            ),
        )
        original_write(store, name, rows, *args, **kwargs)

    monkeypatch.setattr(Store, "write", capture_plan_and_write)
    return plans_by_table


@pytest.mark.parametrize("files_per_task, files", [(8, 4 * 8), (7, 8)])
def test_staging_limits_file_count_and_cleans_up_on_failure(
    spark, monkeypatch, files_per_task, files
):
    monkeypatch.setattr(staging, "MAX_FILES_PER_TASK", files_per_task)
    df = spark.range(0, 1000, 1, 4).selectExpr("nullif(id % 100, 0) AS code", "id")
    with pytest.raises(InterruptedError), staging.staging_for(df) as staging_area:
        assert_same_rows(staging_area.by(df, "code").select("code", "id"), df)
        staging_dir = Path(staging_area.path.removeprefix("file:"))
        assert len(list(staging_dir.rglob("*.parquet"))) == files
        raise InterruptedError
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(staging, "CROWDED_ROWS", 500)
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS code"
    )
    with staging.staging_for(df) as staging_area:
        staged_df = staging_area.by(df, "code", split=staging.is_hot_key(df, "code"))
        key_counts_df = (
            staged_df.filter(staging.is_salted())
            .groupBy("code")
            .agg(F.count_distinct(staging.BUCKET_KEY))
        )
        assert dict(key_counts_df.collect()) == {"hot": 4, None: 4}


def test_export_all_tables_cleans_without_shuffling_full_reviews(
    spark, odd_dir, odd, plans
):
    assert_same_rows(
        discover_queries()["export_all_tables"](spark, odd_dir),
        odd.rows("export_all_tables"),
    )
    assert count_shuffles_with_column("customer_name", plans["cleaned_reviews"]) == 0


def test_hot_keys_are_partially_deduplicated_before_staging(
    odd_inputs, odd, monkeypatch
):
    monkeypatch.setattr(staging, "CROWDED_ROWS", 2)
    duplicated_df = odd_inputs.raw_reviews.union(odd_inputs.raw_reviews)
    with staging.staging_for(duplicated_df) as staging_area:
        assert_same_rows(
            clean_reviews(duplicated_df, RUN_DATE, staging_area),
            odd.rows("clean_reviews"),
        )
        rows_per_key_df = (
            duplicated_df.sparkSession.read.parquet(f"{staging_area.path}/*")
            .groupBy(staging.BUCKET_KEY)
            .count()
        )
        assert {row["count"] for row in rows_per_key_df.collect()} == {1, 2}


def test_json_export_cleans_without_shuffling_full_reviews(spark, odd_dir, odd, plans):
    assert_same_rows(
        discover_queries()["export_reviews_json"](spark, odd_dir),
        odd.rows("export_reviews_json"),
    )
    assert count_shuffles_with_column("customer_name", plans["cleaned_reviews"]) == 0


def test_starter_pack_run_does_not_shuffle_reviews_or_quotes(spark, odd_dir, plans):
    assert discover_queries()["starter_pack_run"](spark, odd_dir).count() == 9
    assert count_shuffles_with_column("customer_name", plans["cleaned_reviews"]) == 0
    assert count_shuffles_with_column("candidate", plans["quote_tallies"]) == 0


@pytest.mark.parametrize("times_too_large, tasks", [(1, 1), (2, 2), (100, 4)])
def test_large_split_is_sorted_across_tasks_without_extra_files(
    odd_inputs, odd, monkeypatch, times_too_large, tasks
):
    raw_df = odd_inputs.raw_reviews
    monkeypatch.setattr(
        staging,
        "SORTED_BYTES",
        estimate_input_bytes(raw_df) / times_too_large,
        raising=False,
    )
    with staging.staging_for(raw_df) as staging_area:
        assert_same_rows(
            clean_reviews(raw_df, RUN_DATE, staging_area), odd.rows("clean_reviews")
        )
        staged_df = raw_df.sparkSession.read.parquet(f"{staging_area.path}/*")
        rows_per_task = dict(
            staged_df.groupBy(F.split("_metadata.file_name", "-")[1]).count().collect()
        ).values()
        assert (
            len(rows_per_task) == tasks
            and len(staged_df.inputFiles()) == staging_area.buckets
        )
        assert (
            sum(rows_per_task) == raw_df.count()
            and max(rows_per_task) < 1.5 * raw_df.count() / tasks
        )
