"""Validate models against dense reference solutions, held-out reviews and synthetic data."""

import random
import re
from collections import Counter
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df
from earshot.learning import clusters, forecast, text_models, topics, word_network
from earshot.queries import models
from earshot.queries.common import get_cleaned_reviews
from earshot.sources.inputs import Inputs
from tests.odd_tables import LEXICON
from tests.support import collect_as_map, treated_as_huge

predict_labels = partial(text_models.predict_labels, lexicon=LEXICON)


def get_rated_reviews(expected) -> list[dict]:
    rated_ids = {
        row["id"]
        for row in expected.sql(
            "SELECT id FROM raw_reviews WHERE rating BETWEEN 1 AND 5"
        )
    }
    return [row for row in expected.rows("score_reviews") if row["id"] in rated_ids]


def is_training_review(review: dict) -> bool:
    return (
        review["review_date"] is not None
        and review["review_date"] < models.TRAINING_CUTOFF
    )


def test_adjusted_ratings_minimise_regularised_error(spark, tables):
    data_dir, expected = tables
    reviews = get_rated_reviews(expected)
    ratings = np.array([row["rating"] for row in reviews], dtype=float)
    products, product_idx = np.unique(
        [row["product_name"] for row in reviews], return_inverse=True
    )
    customers, customer_idx = np.unique(
        [row["customer_name"] for row in reviews], return_inverse=True
    )
    customer_bias = np.zeros(len(customers))
    for _ in range(3000):
        product_bias = np.bincount(
            product_idx, ratings - ratings.mean() - customer_bias[customer_idx]
        ) / (np.bincount(product_idx) + 5)
        customer_bias = np.bincount(
            customer_idx, ratings - ratings.mean() - product_bias[product_idx]
        ) / (np.bincount(customer_idx) + 5)
        customer_bias[np.isin(customers, ["Anonymous", ""])] = 0

    actual = {
        row[0]: row[1:]
        for row in models.adjusted_product_ratings(spark, data_dir).collect()
    }
    assert actual == {
        name: pytest.approx(
            (
                sum(product_idx == i),
                ratings[product_idx == i].mean(),
                ratings.mean() + product_bias[i],
            ),
            abs=9e-4,
        )
        for i, name in enumerate(products)
    }


def compute_exact_centrality(expected) -> dict[str, tuple]:
    pairs = [
        bigram.split()
        for row in expected.rows("review_tokens")
        for bigram in row["bigrams"]
    ]
    edge_counts = Counter(edge for a, b in pairs if a != b for edge in ((a, b), (b, a)))
    words, endpoints = np.unique(list(edge_counts), return_inverse=True)
    (src, dst), weights = endpoints.reshape(-1, 2).T, np.array(
        list(edge_counts.values())
    )
    weighted_degrees, ranks = np.bincount(src, weights), np.ones(len(words))
    for _ in range(200):
        ranks = 0.15 + 0.85 * np.bincount(
            src, ranks[dst] * weights / weighted_degrees[dst]
        )
    return {
        word: (degree, weighted_degree, pytest.approx(rank, rel=0.01))
        for word, degree, weighted_degree, rank in zip(
            words, np.bincount(src), weighted_degrees, ranks
        )
    }


def test_centrality_converges_to_pagerank_fixed_point(spark, sample_dir, sample):
    actual = models.keyword_centrality(spark, sample_dir).collect()
    assert {row[0]: row[1:] for row in actual} == compute_exact_centrality(sample)


def test_centrality_without_broadcasts(spark, odd_dir, odd):
    with treated_as_huge():
        actual = models.keyword_centrality(spark, odd_dir).collect()
    assert {row[0]: row[1:] for row in actual} == compute_exact_centrality(odd)


def test_pain_point_effects_match_dense_ridge_regression(spark, tables):
    data_dir, expected = tables
    reviews = get_rated_reviews(expected)
    patterns = expected.sql("SELECT * FROM pain_patterns")
    design = np.array(
        [
            [
                1,
                *(
                    bool(re.search(p["pattern"], row["review_text"].lower()))
                    for p in patterns
                ),
            ]
            for row in reviews
        ]
    )
    targets = [row["rating"] for row in reviews] + [0] * len(patterns)
    coefficients = np.linalg.lstsq(
        np.vstack([design, np.eye(len(patterns) + 1)[1:]]), targets, rcond=None
    )[0]
    terms = zip(
        [None, *(p["pain_point"] for p in patterns)], design.sum(axis=0), coefficients
    )
    actual = {
        row[0]: row[1:] for row in models.rating_drivers(spark, data_dir).collect()
    }
    assert actual == {
        name: pytest.approx((count, value), abs=1e-9) for name, count, value in terms
    }


def test_predicted_ratings_beat_training_mean_baseline(spark, sample_dir, sample):
    training = [row for row in get_rated_reviews(sample) if is_training_review(row)]
    predictions = models.predict_missing_ratings(spark, sample_dir).collect()
    assert len(predictions) == len(sample.rows("clean_reviews")) - len(training)
    assert all(1 <= row.predicted_rating <= 5 for row in predictions)
    actual, predicted = np.array(
        [row[2:] for row in predictions if row.usage == "test"]
    ).T
    assert len(actual) == len(get_rated_reviews(sample)) - len(training)
    mean = np.mean([row["rating"] for row in training])
    assert np.linalg.norm(predicted - actual) <= 0.75 * np.linalg.norm(mean - actual)


def test_predicted_labels_beat_majority_class_baseline(spark, sample_dir, sample):
    predictions = models.learned_sentiment(spark, sample_dir).collect()
    held_out = {
        row["id"]: row["sentiment_label"]
        for row in get_rated_reviews(sample)
        if not is_training_review(row)
    }
    assert {row.id: row.lexicon_label for row in predictions} == held_out
    majority_count = max(Counter(row.rating_label for row in predictions).values())
    assert sum(
        row.predicted_label == row.rating_label for row in predictions
    ) >= majority_count + 0.15 * len(predictions)


@pytest.mark.parametrize(
    ("predict", "column"),
    [
        (text_models.predict_ratings, "predicted_rating"),
        (predict_labels, "predicted_label"),
    ],
)
def test_predictions_depend_only_on_text_and_training_data(odd_inputs, predict, column):
    reviews = get_cleaned_reviews(odd_inputs).checkpoint()
    cutoff = models.TRAINING_CUTOFF
    flipped = reviews.withColumn(
        "stars", F.expr(f"if(review_date < '{cutoff}', stars, 6 - stars)")
    )
    predictions = collect_as_map(predict(reviews, cutoff), "id", column)
    assert collect_as_map(predict(flipped, cutoff), "id", column) == pytest.approx(
        predictions
    )
    texts = collect_as_map(reviews, "id", "review_text")
    assert len({(texts[id_], value) for id_, value in predictions.items()}) == len(
        {texts[id_] for id_ in predictions}
    )


@pytest.mark.parametrize(
    ("cutoff", "rating", "label"),
    [(date(1, 1, 1), 3, "Neutral"), (date(2025, 7, 1), 5, "Positive")],
)
def test_models_handle_empty_or_constant_training_ratings(
    odd_inputs, cutoff, rating, label
):
    reviews = get_cleaned_reviews(odd_inputs).withColumn("stars", F.lit(5))
    assert set(
        collect_as_map(
            text_models.predict_ratings(reviews, cutoff), "id", "predicted_rating"
        ).values()
    ) == {rating}
    assert set(
        collect_as_map(
            predict_labels(reviews, cutoff), "id", "predicted_label"
        ).values()
    ) == {label}


def test_cluster_assignments_converge(spark, sample_dir, sample):
    aspects = sorted({row["aspect"] for row in sample.rows("aspect_sentiment")})
    scores = {
        (row["product_name"], row["aspect"]): row["avg_compound"]
        for row in sample.rows("aspect_sentiment")
    }
    actual = models.product_clusters(spark, sample_dir).collect()
    assert {row.product_name: row.aspect_count for row in actual} == Counter(
        product for product, _ in scores
    )

    features = np.array(
        [
            [scores.get((row.product_name, aspect), 0) for aspect in aspects]
            for row in actual
        ]
    )
    cluster_ids = np.array([row.cluster_no for row in actual])
    assert set(cluster_ids) == set(range(5))
    distances = np.array(
        [
            np.linalg.norm(features - features[cluster_ids == n].mean(axis=0), axis=1)
            for n in range(5)
        ]
    )
    assert [row.distance for row in actual] == pytest.approx(
        distances[cluster_ids, range(len(actual))]
    )
    assert np.mean(distances.argmin(axis=0) == cluster_ids) >= 0.95


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_identical_features_share_a_cluster_and_no_cluster_is_empty(spark, distinct):
    scores = [0.5] * 200 + [0.5 + n / 1e4 for n in range(distinct)]
    rows = [(f"{score} {n}", "heft", score) for n, score in enumerate(scores)]
    df = spark.createDataFrame(
        rows, "product_name string, aspect string, avg_compound double"
    )
    clustered = clusters.cluster_products(df, ["heft", "fit"]).collect()
    assignments = {(row.product_name.split()[0], row.cluster_no) for row in clustered}
    assert len(assignments) == distinct and {
        cluster_id for _, cluster_id in assignments
    } == set(range(min(distinct, 5)))


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir, sample):
    forecasts = models.forecast_review_volume(spark, sample_dir).collect()
    counts = Counter(
        (row["product_category"], row["review_month"])
        for row in sample.rows("review_facts")
    )
    training_categories = {
        category
        for category, month in counts
        if month and "2024-01" <= month <= "2025-09"
    }
    assert {row[:2]: row[3:] for row in forecasts} == {
        (category, month): (counts[category, month], counts[category, "2025-09"])
        for category in training_categories
        for month in ("2025-10", "2025-11", "2025-12")
    }
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < sum(
        abs(row.naive - row.actual) for row in forecasts
    )

    history = get_cleaned_reviews(Inputs(spark, sample_dir)).filter(
        "review_date < '2025-10-01'"
    )
    history_only_forecasts = forecast.forecast_review_volume(
        history, date(2024, 1, 1), date(2025, 9, 1)
    ).collect()
    assert sorted(row[:3] for row in history_only_forecasts) == sorted(
        row[:3] for row in forecasts
    )


SCORED_TEXTS_SCHEMA = (
    "review_text string, sentiment_compound double, sentiment_label string"
)
TOPIC_WORDS = {
    "weather": ["rain", "sleet", "drizzle", "puddle", "soaked"],
    "dispatch": ["parcel", "courier", "tracking", "postage", "depot"],
}


@pytest.fixture(scope="module")
def planted(spark):
    """Create synthetic single-topic reviews in which only the weather reviews are negative."""
    rng = random.Random(1)
    sentiments = {"weather": (-0.5, "Negative"), "dispatch": (0.5, "Positive")}
    review_topics = ["weather"] * 100 + ["dispatch"] * 300
    rows = [
        (" the ".join(rng.choices(TOPIC_WORDS[topic], k=6)), *sentiments[topic])
        for topic in review_topics
    ]
    return create_small_df(spark, [*rows, ("42", 0.0, "Neutral")], SCORED_TEXTS_SCHEMA)


def test_topic_model_recovers_synthetic_topics_and_counts_every_review(planted):
    actual = topics.discover_topics(planted, {"the"}, count=2, words_shown=5).collect()
    assert {
        frozenset(row.top_words): (row.review_count, row.avg_sentiment)
        for row in actual
    } == {
        frozenset(TOPIC_WORDS["weather"]): (100, -0.5),
        frozenset(TOPIC_WORDS["dispatch"]): (300, 0.5),
        frozenset(): (1, 0),
    }
    assert [row.share_pct for row in actual if row.topic_no is None] == [
        pytest.approx(100 / 401)
    ]


def test_rare_topic_is_found_among_thousands_of_more_frequent_words(spark):
    common_text = " ".join(f"x{i}x" for i in range(5_200)).translate(
        str.maketrans("0123456789", "abcdefghij")
    )
    rows = [(common_text, 0.5, "Positive")] * 6 + [
        (" ".join(TOPIC_WORDS["weather"]), -0.5, "Negative")
    ] * 4
    actual = topics.discover_topics(
        create_small_df(spark, rows, SCORED_TEXTS_SCHEMA).coalesce(2), set()
    ).collect()
    negative_topics = [
        (row.top_words, row.review_count) for row in actual if row.avg_sentiment < 0
    ]
    assert negative_topics == [(sorted(TOPIC_WORDS["weather"]), 4)]


@pytest.mark.parametrize("unrelated", [0, 300_000])
def test_suggestions_recover_topic_keywords_regardless_of_unrelated_reviews(
    spark, planted, unrelated
):
    unrelated_df = spark.range(unrelated).selectExpr(
        "'lovely colour and sturdy handle overall' AS review_text"
    )
    seed_keywords = {topic: keywords[:2] for topic, keywords in TOPIC_WORDS.items()}
    actual = word_network.suggest_aspect_keywords(
        planted.select("review_text").union(unrelated_df), seed_keywords, {"the"}
    ).collect()
    assert {(row.aspect, row.keyword) for row in actual} == {
        (topic, word) for topic in TOPIC_WORDS for word in TOPIC_WORDS[topic][2:]
    }


def test_rare_phrase_works_as_seed_keyword(spark, planted):
    seed_df = spark.sql("SELECT 'It got 100% wet in the rain' AS review_text")
    reviews = planted.select("review_text").union(seed_df)
    actual = word_network.suggest_aspect_keywords(
        reviews, {"weather": ["100% wet"]}, {"the"}
    ).collect()
    assert {row.keyword for row in actual} == set(TOPIC_WORDS["weather"])
