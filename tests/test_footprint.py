"""Jobs minimize shuffles and storage, and data volume per task stays bounded as the input grows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from earshot.operators.cleaning import clean_reviews
from earshot.plans import stages
from earshot.plans.erasure import erase_customers
from earshot.queries.common import RUN_DATE, create_scored_store
from earshot.sources import store as store_module
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import written
from tests.support import assert_same_rows
from tests.test_scale import get_query_plan


def test_stored_and_intermediate_tables_use_zstd_compression(spark, store):
    df = spark.range(10).selectExpr("int(id) AS k", "0 AS v")
    store.write("plain", df)
    store.write("bucketed", df, ["k"])
    store.append("daily", df, day="k")
    files = [
        *Path(store.root).rglob("*.parquet"),
        *(file.removeprefix("file:") for file in written(df).inputFiles()),
    ]
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def count_shuffles_with_column(column: str, formatted_plan: str) -> int:
    nodes = [node.partition(") ")[2] for node in formatted_plan.split("\n\n")]
    return sum(node.startswith("Exchange") and column in node for node in nodes)


def test_cleaning_shuffles_full_rows_once_even_with_duplicate_input(
    odd_inputs, odd, capsys
):
    cleaned_df = clean_reviews(
        odd_inputs.raw_reviews.union(odd_inputs.raw_reviews), RUN_DATE
    )
    cleaned_df.explain("formatted")
    assert count_shuffles_with_column("customer_name", capsys.readouterr().out) == 1
    assert_same_rows(cleaned_df, odd.rows("clean_reviews"))


@pytest.fixture
def review_writes(monkeypatch):
    """Capture the query plan of each bucketed write to ``cleaned_reviews``."""
    plans = []
    original_write = store_module.write_buckets

    def record_plan_and_write(df, path, buckets):
        if "/cleaned_reviews/" in path:
            plans.append(get_query_plan(df))
        original_write(df, path, buckets)

    monkeypatch.setattr(store_module, "write_buckets", record_plan_and_write)
    return plans


def test_reviews_are_bucketed_by_cleaning_and_scored_without_shuffle(
    store, odd_inputs, review_writes
):
    stages.run_clean_stage(store, odd_inputs.raw_reviews, RUN_DATE)
    stages.score(store, odd_inputs.lexicon)
    cleaning_plan, scoring_plan = review_writes
    assert "REBALANCE" not in cleaning_plan and "Exchange" not in scoring_plan
    assert len(store.parts("cleaned_reviews")) == store.buckets("cleaned_reviews")


def test_new_table_bucket_count_scales_with_input_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 250_000)
    store = create_scored_store(Inputs(spark, sample_dir), bucketed=True)
    max_bucket_bytes = max(
        pq.ParquetFile(file.removeprefix("file:")).read().nbytes
        for file in list_review_files(store)
    )
    assert max_bucket_bytes < store_module.BUCKET_BYTES


def list_review_files(store) -> list[str]:
    return store.read("cleaned_reviews").inputFiles()
