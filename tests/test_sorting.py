"""Tests that sorting rows in compressed batches gives the same result as a plain sort."""

import pytest

from earshot.operators import ordering
from tests.support import create_df
from tests.test_exports import SCHEMA, generate_edge_case_rows
from tests.test_footprint import count_shuffles_with_column


@pytest.mark.parametrize(
    "most_slices, text_shuffles", [(ordering.MAX_PACKED_SLICES, 0), (2, 1)]
)
def test_packed_sort_matches_order_by(
    spark, monkeypatch, capsys, most_slices, text_shuffles
):
    monkeypatch.setattr(ordering, "SORTED_ROWS", 200)
    monkeypatch.setattr(ordering, "PACKED_BYTES", 10_000)
    monkeypatch.setattr(ordering, "MAX_PACKED_SLICES", most_slices)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    # The invalid UTF-8 value is synthetic test data.
    edge_case_exprs = [
        "string(X'FF41') AS broken",
        "date_add(DATE'0001-01-01', 999 * number) AS day",
        "number / 7 AS share",
    ]
    input_df = create_df(
        small_batch_session, generate_edge_case_rows(), SCHEMA
    ).selectExpr("*", *edge_case_exprs, "'' AS blank")

    def collect_comparable_rows(df):
        return df.selectExpr("* EXCEPT (broken)", "hex(broken)").collect()

    sorted_df = ordering.in_order(input_df, ["first", "number"])
    sorted_df.explain("formatted")
    assert count_shuffles_with_column("last#", capsys.readouterr().out) == text_shuffles
    assert collect_comparable_rows(sorted_df) == collect_comparable_rows(
        input_df.orderBy("first", "number")
    )
