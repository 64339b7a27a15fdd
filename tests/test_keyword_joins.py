"""Join-based keyword matching agrees with substring search, in individual queries and in stored tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from earshot.functions.literals import create_small_df
from earshot.operators import keyword_joins
from earshot.operators.word_joins import fingerprint
from earshot.queries.catalog import discover_queries
from earshot.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_rows

JOINED_WORD_LISTS = ("theme_keywords", "aspect_keywords", "stop_words")
QUERIES_WITH_SQL = (
    "refresh_voice_tables",
    "tag_reviews",
    "word_list_coverage",
    "voice_kpis",
)


@pytest.fixture(scope="module")
def joined(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            Inputs,
            "_ships",
            lambda _, name, table: name not in JOINED_WORD_LISTS
            or table.columns == ["aspect"],
        )
        assert all(
            isinstance(getattr(Inputs(spark, odd_dir), name), DataFrame)
            for name in JOINED_WORD_LISTS
        )
        return {
            name: pool.submit(
                lambda query: collect_rows(query(spark, odd_dir)),
                discover_queries()[name],
            )
            for name in [*QUERIES_WITH_SQL, "suggest_aspect_keywords"]
        } | {"aspects": pool.submit(lambda: Inputs(spark, odd_dir).aspects)}


def test_joined_and_in_memory_lists_yield_same_aspects_and_suggestions(
    joined, spark, odd_dir, odd_inputs
):
    assert joined["aspects"].result() == odd_inputs.aspects
    expected_df = discover_queries()["suggest_aspect_keywords"](spark, odd_dir)
    assert_same_rows(joined["suggest_aspect_keywords"].result(), expected_df)


def test_keyword_join_matches_within_and_across_words(spark):
    rng = random.Random(1)

    def generate_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    texts = [generate_text("aAbbÉ👍  \n", 60) for _ in range(200)] + [
        None,
        "",
        " ",
        "ab" * 20_000 + "É",
        "twice",
        "twice",
    ]
    keywords = [generate_text("abé👍 \n", 7) for _ in range(200)] + [
        text[3:25].lower() for text in texts[:40] if text[3:]
    ]
    keyword_rows = [
        (f"g{i // 2}", keyword)
        for i, keyword in enumerate([*keywords, " ", "  ", "ab" * 30 + "é", "wic"])
    ]
    groups_df = create_small_df(
        spark, keyword_rows + keyword_rows[:5], "name string, keyword string"
    )
    result_df, matched_groups = keyword_joins.match_keyword_groups(
        create_small_df(spark, zip(texts), "review_text string"), groups_df
    )
    expected = [
        {
            "review_text": text,
            "found": sorted(
                {
                    name
                    for name, keyword in keyword_rows
                    if keyword in (text or "").lower()
                }
            ),
        }
        for text in texts
    ]
    assert_same_rows(
        result_df.select("review_text", matched_groups.alias("found")), expected
    )


def test_keywords_with_common_prefix_and_suffix_get_distinct_anchors(spark):
    keywords_df = spark.range(5_000).selectExpr(
        "'parts' AS tag", "printf('replacement part-%05d in stock', id) AS keyword"
    )
    assert (
        keyword_joins._with_anchors(keywords_df).select("anchor").distinct().count()
        == 5_000
    )


def test_fingerprint_depends_on_content_not_row_order(spark):
    original, reordered, changed = (
        fingerprint(create_small_df(spark, zip(words), "word string"))
        for words in ("ab", "ba", "ac")
    )
    assert original == reordered != changed
