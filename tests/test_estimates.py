"""Sketch-based and randomized results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from earshot.operators import keywords
from earshot.operators.attribution import attribute_campaigns_with_spillover
from earshot.queries import intake, marketing, sentiment, voice
from earshot.queries.common import get_cleaned_reviews
from tests.support import assert_same_rows


def test_approx_load_counts(spark, tables):
    data_dir, expected = tables
    exact = expected.sql(
        """SELECT coalesce(source, 'Unknown') AS channel, count(*), count(DISTINCT review_id),
                  count(DISTINCT customer_name), count(DISTINCT product_name)
           FROM raw_reviews GROUP BY ROLLUP (channel)"""
    )
    actual = {
        row[0]: row[1:] for row in intake.approx_load_counts(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for channel, row_count, *distinct_counts in (row.values() for row in exact):
        assert actual[channel][0] == row_count
        assert list(actual[channel][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=0.5
        )


def assert_heavy_hitters(actual, word_counts: Counter, bigram_counts: Counter) -> None:
    for is_bigram, exact in enumerate([word_counts, bigram_counts]):
        total, reported = exact.total(), [
            row for row in actual if row.is_bigram == is_bigram
        ]
        assert (
            {row.keyword for row in reported}
            >= {term for term in exact if exact[term] > 0.002 * total}
            > set()
        )
        for row in reported:
            assert (
                row.total_occurrences == total and exact[row.keyword] >= 0.001 * total
            )
            assert abs(row.estimated_frequency - exact[row.keyword]) <= 0.001 * total


def test_approx_top_keywords(spark, tables):
    data_dir, expected = tables
    reviews = expected.rows("review_tokens")
    word_counts, bigram_counts = (
        Counter(term for row in reviews for term in row[column])
        for column in ("tokens", "bigrams")
    )
    assert_heavy_hitters(
        voice.approx_top_keywords(spark, data_dir).collect(), word_counts, bigram_counts
    )


def test_frequent_keywords_with_vocabulary_far_larger_than_sketch(spark, monkeypatch):
    monkeypatch.setattr(keywords, "SKETCHES_PER_MERGE", 2)
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("bcdfghjklm", k=8)) for _ in range(200_000)]
    tokens = rng.choices(
        vocabulary, [1 / rank for rank in range(1, 200_001)], k=600_000
    )
    texts = [tokens[start : start + 100] for start in range(0, len(tokens), 100)]
    reviews_df = spark.createDataFrame(
        [(" ".join(text),) for text in texts], "review_text string"
    ).repartition(6)
    bigram_counts = Counter(" ".join(pair) for text in texts for pair in pairwise(text))
    assert_heavy_hitters(
        keywords.estimate_frequent_keywords(reviews_df, ()).collect(),
        Counter(tokens),
        bigram_counts,
    )


def test_approx_sentiment_quantiles(spark, tables):
    data_dir, expected = tables
    scores = defaultdict(list)
    for row in expected.rows("score_reviews"):
        scores[row["product_name"]].append(row["sentiment_compound"])
    actual = sentiment.approx_sentiment_quantiles(spark, data_dir).collect()
    assert len(actual) == len(scores)
    for product, count, *estimates in actual:
        ranked = list(enumerate(sorted(scores[product]), 1))
        assert count == len(ranked) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in [
                score
                for rank, score in ranked
                if abs(rank - quantile * count) <= 0.01 * count + 1
            ]


def test_spillover_follows_independent_bernoulli_trials(spark, tables):
    data_dir, expected = tables
    campaigns = [
        row
        for row in expected.rows("campaign_rates")
        if row["first_day"] and row["last_day"]
    ]
    baseline = {row["id"]: row for row in expected.rows("attribute_campaigns")}
    actual = marketing.attribute_campaigns_spill(spark, data_dir).collect()
    assert len(actual) == len(baseline)

    trials = defaultdict(list)
    for row in actual:
        day = baseline[row.id]["review_date"]
        active_ids = sorted(
            c["campaign_id"]
            for c in campaigns
            if day and c["first_day"] <= day <= c["last_day"]
        )
        assert row.first_running_id == min(active_ids, default=None)
        assert row.category_match_id == baseline[row.id]["attributed_campaign_id"]
        candidate_ids = active_ids[: [*active_ids, None].index(row.category_match_id)]
        assert row.attributed_campaign_id in [*candidate_ids, row.category_match_id]
        for position, campaign_id in enumerate(
            candidate_ids[: [*active_ids, None].index(row.attributed_campaign_id) + 1]
        ):
            trials[position].append(campaign_id == row.attributed_campaign_id)
    for outcomes in trials.values():
        assert (
            abs(sum(outcomes) - 0.3 * len(outcomes)) <= 2 * math.sqrt(len(outcomes)) + 1
        )


def test_spillover_is_deterministic_and_probability_one_selects_first_campaign(
    odd_inputs,
):
    reviews_df = get_cleaned_reviews(odd_inputs)
    campaigns_df = odd_inputs.campaigns
    assert_same_rows(
        attribute_campaigns_with_spillover(reviews_df.repartition(5), campaigns_df),
        attribute_campaigns_with_spillover(reviews_df, campaigns_df),
    )
    full_spillover_df = attribute_campaigns_with_spillover(
        reviews_df, campaigns_df, spill=1
    )
    assert full_spillover_df.filter(
        "NOT attributed_campaign_id <=> first_running_id"
    ).isEmpty()
