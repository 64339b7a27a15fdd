"""After customer erasure, the store matches a full run on the remaining rows. All names and texts are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot import schemas
from earshot.plans import stages
from earshot.plans.erasure import erase_customers
from earshot.queries import runs
from tests import odd_tables
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    create_df,
    collect_rows,
    treated_as_huge,
    write_table,
)


def exclude_customers(rows, names):
    names = set(names) - {None, "", "Anonymous"}
    review_ids = {row["review_id"] for row in rows if row["customer_name"] in names} - {
        None,
        "",
    }
    return [
        row
        for row in rows
        if row["customer_name"] not in names and row["review_id"] not in review_ids
    ]


def requests(spark, names):
    return create_df(
        spark, [{"customer_name": name} for name in names], schemas.ERASURE_REQUESTS
    )


def find_files_containing(store, text):
    files = Path(store.root).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_query_reports_remaining_rows(spark, tmp_path, odd):
    tables = odd_tables.build()
    tables["review_updates"] = [
        row
        for row in tables["review_updates"]
        if row["customer_name"] in ("Ann", "", None)
    ]
    names = [
        row["customer_name"] for row in tables["review_updates"] if row["rating"] == 1
    ]
    remaining_rows = exclude_customers(tables["raw_reviews"], names)
    expected = ExpectedResults(
        odd_tables.write(tmp_path / "rest", tables | {"raw_reviews": remaining_rows})
    )
    with treated_as_huge():
        actual = collect_rows(
            runs.erase_customers(spark, odd_tables.write(tmp_path / "all", tables))
        )

    def compute_text_length(table):
        definition = {
            "cleaned_reviews": "score_reviews",
            "campaigns": "campaign_metrics",
        }.get(table, table)
        rows = remaining_rows if table == "raw_reviews" else expected.rows(definition)
        return sum(
            len(row[column] or "")
            for row in rows
            for column in row
            if column.startswith(("review_text", "sample_"))
        )

    counts_before = {
        row["table_name"]: row["row_count"] for row in odd.rows("full_run")
    }
    expected_report = [
        {
            "table_name": name,
            "rows_before": counts_before[name],
            **row,
            "text_length": compute_text_length(name),
        }
        for row in expected.rows("full_run")
        for name in [row["table_name"]]
    ]
    assert 0 < len(remaining_rows) < counts_before["raw_reviews"]
    assert_same_rows(actual, expected_report)
