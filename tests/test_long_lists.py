"""Word lists give the same results whether they are inlined in the plan, broadcast, indexed or joined."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from earshot.functions import literals, patterns, text
from earshot.functions.literals import create_small_df
from earshot.operators.pains import pain_points
from earshot.queries.catalog import discover_queries
from earshot.schemas import SchemaError
from earshot.sources import inputs
from earshot.sources.inputs import Inputs
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows, treated_as_huge

JOIN_QUERIES = (
    "score_reviews",
    "token_valences",
    "review_tokens",
    "keyword_frequency",
    "learn_lexicon_candidates",
    "review_themes",
    "theme_category_trend",
    "frequent_theme_sets",
    "aspect_sentiment",
    "sentence_aspect_sentiment",
    "aspect_benchmark",
)
BROADCAST_QUERIES = (
    "review_tokens",
    "pain_points",
    "uncovered_complaints",
    "winback_audience",
    "word_list_coverage",
    "voice_kpis",
)


def run_queries(spark, data_dir, names):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: collect_rows(query(spark, data_dir)),
                discover_queries()[name],
            )
            for name in names
        }


@pytest.fixture(scope="module")
def joined(spark, odd_dir):
    with treated_as_huge(), pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "TINY_LIST_BYTES", -1)
        patch.setattr(inputs, "_collected", None)
        assert isinstance(Inputs(spark, odd_dir).lexicon, DataFrame)
        return run_queries(spark, odd_dir, [*JOIN_QUERIES, "score_reviews_phrases"])


@pytest.fixture(scope="module")
def shipped(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        for module, limit_name in (
            (literals, "FEW_ENTRIES"),
            (text, "FEW_ENTRIES"),
            (patterns, "FEW_PATTERNS"),
        ):
            patch.setattr(module, limit_name, 0)
        return run_queries(spark, odd_dir, BROADCAST_QUERIES)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_lists_too_large_to_broadcast_are_joined(joined, odd, name):
    assert_same_rows(joined[name].result(), odd.rows(name))


def test_set_phrases_work_with_a_joined_lexicon(joined, spark, odd_dir):
    assert_same_rows(
        joined["score_reviews_phrases"].result(),
        discover_queries()["score_reviews_phrases"](spark, odd_dir),
    )


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
def test_lists_too_large_to_inline_are_broadcast(shipped, odd, name):
    assert_same_rows(shipped[name].result(), odd.rows(name))


@pytest.mark.parametrize(
    ("name", "extra", "complaint"),
    [
        (
            "lexicon",
            {"token": "good", "kind": "word", "weight": 1.0},
            "token must be unique",
        ),
        ("stop_words", {"word": "the"}, "every row needs a value"),
        ("theme_keywords", {"keyword": "more"}, "every row needs a value"),
        ("pain_patterns", {"pain_point": "more"}, "every row needs a value"),
        ("pain_actions", {"recommended_action": "more"}, "every row needs a value"),
    ],
)
def test_large_list_is_validated_without_collecting(
    spark, tmp_path, monkeypatch, name, extra, complaint
):
    monkeypatch.setattr(inputs, "TINY_LIST_BYTES", -1)
    monkeypatch.setattr(inputs, "_collected", None)
    data_dir = odd_tables.write(tmp_path, {name: [*odd_tables.build()[name], extra]})
    with treated_as_huge(), pytest.raises(SchemaError, match=complaint):
        getattr(Inputs(spark, data_dir), name)


def test_aspect_names_too_large_to_broadcast_are_not_collected(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "TINY_LIST_BYTES", -1)
    monkeypatch.setattr(inputs, "_collected", None)
    with treated_as_huge(), pytest.raises(SchemaError, match="too large to ship"):
        len(Inputs(spark, odd_dir).aspects)


def test_five_thousand_patterns_match_python_regex_with_constant_plan_size(spark):
    rng = random.Random(1)
    templates = [r"{}\s+{}", "{}(ed|s)?|{}x", "({}|{})", "{} ?{}"]
    vocabulary = [f"w{i}" for i in range(3_000)]
    sampled_templates = rng.choices(templates, [20, 20, 1, 20], k=5_000)
    pain_patterns = {
        f"p{i}": template.format(*rng.sample(vocabulary, 2))
        for i, template in enumerate(sampled_templates)
    }
    fragments = [
        pattern.replace(r"\s+", "  ").replace("?", "").upper()
        for pattern in pain_patterns.values()
    ]
    texts = [" ".join(rng.sample(fragments, rng.randrange(4))) for _ in range(60)]
    schema = "review_text string, sentiment_label string, sentiment_compound double, product_name string"
    reviews = create_small_df(
        spark,
        [(review_text, "Negative", -0.5, "Tent") for review_text in [*texts, None]],
        schema,
    )

    compiled = {
        name: re.compile(pattern) for name, pattern in sorted(pain_patterns.items())
    }
    expected = [
        [
            name
            for name, pattern in compiled.items()
            if pattern.search(review_text.lower())
        ]
        for review_text in texts
    ]
    assert [
        matches
        for (matches,) in reviews.select(patterns.patterns_in(pain_patterns)).collect()
    ] == [*expected, []]

    def get_plan_size(num_patterns):
        subset = dict(list(pain_patterns.items())[:num_patterns])
        df = pain_points(
            reviews.selectExpr("*", "date(NULL) AS review_date", "'R' AS review_id"),
            subset,
            subset,
        )
        return len(re.sub(r"\d+", "", df._jdf.queryExecution().analyzed().toString()))

    assert get_plan_size(5_000) == get_plan_size(600) < 10_000
