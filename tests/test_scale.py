"""Skewed groups are split without changing results, and query plans avoid redundant work."""

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot.operators import joins, ordering
from earshot.queries import dashboard, marketing, voice

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Create skewed data (a third of keys 'hot', a third null) in a session that does not coalesce partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "nullif(int(id % 7 = 0), 1) AS day",
    )


def get_largest_task_fraction(df) -> float:
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    return max(row.rows for row in partition_sizes.collect()) / NUM_ROWS


def assert_dataframes_equal(actual, expected):
    actual = actual.select(*expected.columns)
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


@pytest.mark.parametrize("within", [["key"], []])
def test_window_functions_split_skewed_groups(lopsided, monkeypatch, within):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 500)
    window = Window.partitionBy(*within).orderBy("day", "id")

    numbered = ordering.with_row_number(lopsided, "n", ["day", "id"], within)
    assert_dataframes_equal(
        numbered, lopsided.withColumn("n", F.row_number().over(window))
    )
    assert get_largest_task_fraction(numbered) < 0.12

    lagged = ordering.with_lag(lopsided, ["day"], ["day", "id"], within)
    assert_dataframes_equal(
        lagged, lopsided.withColumn("previous", F.lag(F.struct("day")).over(window))
    )
    assert get_largest_task_fraction(lagged) < 0.12


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_too_large_to_broadcast_is_salted(lopsided, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    lookup = (
        lopsided.filter("key NOT LIKE '%7'")
        .groupBy("key")
        .agg(F.max("id").alias("value"))
    )
    joined = joins.join_lookup(lopsided, lookup, ["key"], ["id"], how)
    assert "SortMergeJoin" in get_query_plan(joined)
    assert_dataframes_equal(joined, lopsided.join(lookup, "key", how))
    assert get_largest_task_fraction(joined) < 0.12


def test_large_top_n_uses_two_stage_ranking(lopsided):
    top_df = ordering.top(lopsided, 1_200, [F.desc("id")], ["key"])
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    assert_dataframes_equal(
        top_df, lopsided.withColumn("position", row_number).filter("position <= 1200")
    )
    assert get_query_plan(top_df).count("row_number()") == 2


@pytest.mark.parametrize(
    "query", [voice.review_themes, voice.aspect_sentiment, voice.tag_reviews]
)
def test_text_queries_use_a_single_python_udf_pass(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("ArrowEvalPython") == 1


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        voice.review_themes,
        voice.aspect_sentiment,
        voice.pain_points,
        voice.keyword_frequency,
        voice.product_pain_points,
        voice.sentence_aspect_sentiment,
        voice.uncovered_complaints,
        marketing.campaign_scorecard,
        dashboard.filtered_kpis,
        dashboard.love_hate_lists,
    ],
)
def test_reviews_are_read_and_scored_once(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("valence_sums(") == 1
    assert plan.count("regexp_extract_all(") <= 1
    assert (
        "row_number(), 1, Partial" in plan
    ), "copies of a review must be dropped before the shuffle"
    assert "customer_name" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
