"""Every operator, and the pipeline, gives the same rows when shuffle output is lost under it."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.concurrency import run_concurrently
from earshot.llm import chat, queries
from tests.support import assert_same_rows, run_with_shuffle_loss, collect_rows


def chat_examples(spark, data_dir):
    return chat.expand_replies(
        queries.read_table(spark, data_dir, "conversations"), turns_per_part=4
    )


def archived_captures(spark, data_dir):
    # The request and the time of capture are made up for the test.
    fetch = {
        "fetched_at": F.timestamp_seconds(F.lit(0)),
        "request": F.lit("GET / HTTP/1.1\r\n\r\n"),
    }
    return queries.archive_audit(
        queries.read_table(spark, data_dir, "pages").withColumns(fetch)
    )


JOBS = (
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.document_shards,
    queries.packed_pieces,
    queries.personal_data,
    queries.quality_verdicts,
    queries.leaked_secrets,
    queries.toxicity_scores,
    queries.sentence_pieces,
    queries.whitened_embeddings,
    queries.frequent_phrases,
    chat_examples,
    archived_captures,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def outcomes(spark, data_root):
    def result(job):
        return collect_rows(job(spark, str(data_root / "sf0.001")))

    jobs = {job.__name__: partial(result, job) for job in JOBS}
    return dict(
        zip(jobs, run_concurrently(spark, list(jobs.values())))
    ), run_with_shuffle_loss(spark, jobs)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_losses_change_no_row(outcomes, name):
    undisturbed, after_losses = outcomes
    assert undisturbed[name]
    assert_same_rows(after_losses[name].result(), undisturbed[name])
