"""Models trained on the reviews."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.learning import (
    clusters,
    forecast,
    stars,
    text_models,
    topics,
    word_network,
)
from earshot.operators.aspects import aspect_sentiment
from earshot.operators.word_joins import union_word_lists
from earshot.queries.common import get_cleaned_reviews, get_scored_reviews
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Text models are trained on reviews before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 7, 1)


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias and small sample sizes."""
    return stars.compute_adjusted_ratings(get_cleaned_reviews(Inputs(spark, data_dir)))


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pain point's effect on the star rating, controlling for the other pain points."""
    inputs = Inputs(spark, data_dir)
    return stars.estimate_pain_point_effects(
        get_cleaned_reviews(inputs), inputs.pain_patterns
    )


def predict_missing_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ratings from review text to replace the constant default, and log the held-out RMSE."""
    predictions = checkpoint(
        text_models.predict_ratings(
            get_cleaned_reviews(Inputs(spark, data_dir)), cutoff
        )
    )
    log.info(
        "rating model: %s",
        text_models.compute_rating_rmse(predictions).first().asDict(),
    )
    return predictions


def learned_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare a classifier trained on ratings with the lexicon on held-out reviews, and log both accuracies."""
    inputs = Inputs(spark, data_dir)
    predictions = checkpoint(
        text_models.predict_labels(get_cleaned_reviews(inputs), cutoff, inputs.lexicon)
    )
    log.info(
        "sentiment model: %s",
        text_models.compute_label_accuracy(predictions).first().asDict(),
    )
    return predictions


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their aspect sentiment."""
    inputs = Inputs(spark, data_dir)
    return clusters.cluster_products(
        aspect_sentiment(get_scored_reviews(inputs), inputs.aspect_keywords),
        inputs.aspects,
    )


def forecast_review_volume(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 9, 1),
) -> DataFrame:
    """Forecast each category's seasonal review volume for the quarter after ``last_month``, to time campaigns."""
    return forecast.forecast_review_volume(
        get_cleaned_reviews(Inputs(spark, data_dir)), first_month, last_month
    )


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by centrality in the co-occurrence graph rather than by frequency."""
    inputs = Inputs(spark, data_dir)
    return word_network.compute_keyword_centrality(
        get_cleaned_reviews(inputs), inputs.stop_words
    )


def suggest_aspect_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords for each aspect by contextual similarity to its existing keywords."""
    inputs = Inputs(spark, data_dir)
    return word_network.suggest_aspect_keywords(
        get_cleaned_reviews(inputs), inputs.aspect_keywords, inputs.stop_words
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the review text and return each topic's top words, share and sentiment."""
    inputs = Inputs(spark, data_dir)
    return topics.discover_topics(
        get_scored_reviews(inputs),
        union_word_lists(spark, inputs.stop_words, inputs.lexicon),
    )
