"""Each CLI command dispatches to its job and writes the expected output."""

import json

import pytest

from earshot import cli
from earshot.queries.catalog import discover_queries
from tests.support import assert_same_rows


@pytest.fixture
def earshot(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )


def test_query_writes_full_result(earshot, spark, odd_dir, odd, tmp_path):
    earshot(
        "query", "dedup_by_content", "--input", odd_dir, "--output", tmp_path / "result"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), odd.rows("dedup_by_content")
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["validate"], "accepted_reviews"),
        (["ingest"], "feed_reviews"),
        (["stream", "weekly_funnel"], "weekly_funnel"),
    ],
)
def test_ingestion_commands_populate_target_table(
    earshot, store, odd_dir, command, table
):
    earshot(*command, "--input", odd_dir, "--store", store.root)
    assert not store.read(table).isEmpty()


def test_store_rejects_second_streaming_job(earshot, store, odd_dir):
    earshot("stream", "daily_sentiment", "--input", odd_dir, "--store", store.root)
    for command in (["stream", "pain_alerts"], ["ingest"]):
        with pytest.raises(ValueError, match="is fed by daily_sentiment"):
            earshot(*command, "--input", odd_dir, "--store", store.root)
