"""Joined and in-memory pain patterns and actions give the same results in queries, stores and streams."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import DataFrame

from earshot.functions.literals import create_small_df
from earshot.learning import stars
from earshot.operators.pains import DEFAULT_ACTION, with_recommended_action
from earshot.operators.pattern_joins import match_patterns
from earshot.queries.catalog import discover_queries
from earshot.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    treated_as_huge,
)

JOINED_WORD_LISTS = ("pain_patterns", "pain_actions")
QUERIES_WITH_SQL = (
    "refresh_voice_tables",
    "stream_pain_alerts",
    "pain_points",
    "product_pain_points",
    "emerging_pain_points",
    "uncovered_complaints",
    "winback_audience",
    "campaign_scorecard",
    "tag_reviews",
    "word_list_coverage",
    "voice_kpis",
)
PATTERNS_SCHEMA = "name string, pattern string"


@pytest.fixture(scope="module")
def joined(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            Inputs, "_ships", lambda _, name, table: name not in JOINED_WORD_LISTS
        )
        assert all(
            isinstance(getattr(Inputs(spark, odd_dir), name), DataFrame)
            for name in JOINED_WORD_LISTS
        )
        queries = discover_queries()
        return {
            name: pool.submit(
                lambda query: collect_rows(query(spark, odd_dir)), queries[name]
            )
            for name in QUERIES_WITH_SQL
        }


def test_pattern_join_matches_brute_force_regex_search(spark):
    rng = random.Random(1)
    templates = [r"{}\s+{}", "{}(ed|s)?|{}x", "({}|{})", "{} ?{}", " {} {}", "^{}.*{}$"]
    vocabulary = [f"wé{number}" for number in range(40)]
    patterns = {
        f"p{i}": rng.choice(templates).format(*rng.sample(vocabulary, 2))
        for i in range(600)
    }
    texts = [
        rng.choice([" ", " \n", ""]).join(rng.sample(vocabulary, rng.randrange(9)))
        for _ in range(80)
    ]
    texts += [None, "", texts[0], texts[1].upper(), "filler " * 20_000 + texts[2]]

    def find_matches(text):
        return (
            []
            if text is None
            else sorted(
                name for name in patterns if re.search(patterns[name], text.lower())
            )
        )

    reviews = create_small_df(spark, zip(texts), "review_text string")
    matched_df, matches_col = match_patterns(
        reviews, create_small_df(spark, patterns.items(), PATTERNS_SCHEMA)
    )
    expected = [{"review_text": text, "found": find_matches(text)} for text in texts]
    assert_same_rows(
        matched_df.select("review_text", matches_col.alias("found")), expected
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_action_lookup_handles_skewed_pain_points_without_inlining(spark, as_table):
    actions = {"leak": "Reseal the seams", "unreported": "Wait"}
    pain_points = ["leak"] * 20 + ["zip", None]
    df = create_small_df(spark, enumerate(pain_points), "id long, pain_point string")
    with treated_as_huge():
        actual = with_recommended_action(
            df,
            (
                create_small_df(spark, actions.items(), "a string, b string")
                if as_table
                else actions
            ),
        )
    assert collect_as_map(actual, "id", "recommended_action") == dict(
        enumerate([actions["leak"]] * 20 + [DEFAULT_ACTION, None])
    )
    assert "Reseal" not in actual._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("dense_patterns", [0, stars.DENSE_PATTERNS])
def test_pain_point_effects_match_ridge_regression_with_either_solver(
    spark, monkeypatch, dense_patterns
):
    monkeypatch.setattr(stars, "DENSE_PATTERNS", dense_patterns)
    rng = random.Random(2)
    names = ["leak", "tear", "zip", "never"]
    rated_rows = [
        (" ".join(rng.sample(names[:3], rng.randrange(4))), rng.randint(1, 5))
        for _ in range(100)
    ]
    reviews = create_small_df(
        spark, [*rated_rows, ("leak", None)], "review_text string, stars int"
    )

    design = np.array(
        [[1, *(name in text for name in names)] for text, _ in rated_rows]
    )
    expected = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1, 1]),
        design.T @ [rating for _, rating in rated_rows],
    )
    effects = {
        row.pain_point: row
        for row in stars.estimate_pain_point_effects(
            reviews, dict(zip(names, names))
        ).collect()
    }
    assert [effects[name].stars for name in [None, *names]] == pytest.approx(
        expected, abs=1e-8
    )
    assert [effects[name].review_count for name in [None, *names]] == design.sum(
        axis=0
    ).tolist()
    assert (
        stars.estimate_pain_point_effects(
            reviews.limit(0), dict(zip(names, names))
        ).collect()
        == []
    )
