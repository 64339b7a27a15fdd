"""Sentiment scoring queries, including trends over time and agreement with star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.operators import ratings, scoring, trends, word_lists
from earshot.operators.cleaning import deduplicate_and_normalize, with_row_rank
from earshot.plans import stages
from earshot.queries.common import (
    RUN_DATE,
    get_cleaned_reviews,
    create_store,
    get_scored_reviews,
)
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import checkpoint


def token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's opinion words with the valence each contributes to the score."""
    inputs = Inputs(spark, data_dir)
    return scoring.token_valences(get_cleaned_reviews(inputs), inputs.lexicon)


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a compound score, positive/negative/neutral proportions and a label to each stored cleaned review."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    stages.run_clean_stage(store, inputs.raw_reviews, RUN_DATE)
    stages.score(store, inputs.lexicon)
    return store.read("cleaned_reviews")


def score_reviews_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline scores with scores that account for idioms, two-word dampeners, 'never so' and 'least'."""
    inputs = Inputs(spark, data_dir)
    return scoring.compare_phrase_scores(
        get_cleaned_reviews(inputs).select(*schemas.UNSCORED_REVIEWS.names),
        inputs.lexicon,
    )


def score_reviews_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline scores with scores that also use the custom list of idioms and modifier phrases."""
    inputs = Inputs(spark, data_dir)
    reviews = get_cleaned_reviews(inputs).select(*schemas.UNSCORED_REVIEWS.names)
    return scoring.compare_phrase_scores(reviews, inputs.lexicon, inputs.set_phrases)


def set_phrase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which set phrases occur and how much they change review scores and labels."""
    inputs = Inputs(spark, data_dir)
    return word_lists.set_phrase_impact(
        get_cleaned_reviews(inputs), inputs.lexicon, inputs.set_phrases
    )


def trailing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moving average of each product's sentiment over its last seven reviews."""
    required_columns = [
        "id",
        "review_id",
        "product_name",
        "review_date",
        "sentiment_compound",
    ]
    return trends.compute_trailing_sentiment(
        with_row_rank(
            checkpoint(
                get_scored_reviews(Inputs(spark, data_dir)).select(required_columns)
            )
        )
    )


def rolling_week_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily sentiment with a seven-day moving average."""
    return trends.compute_rolling_week_sentiment(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a product's review volume rose by 150% or more."""
    return trends.detect_volume_spikes(get_cleaned_reviews(Inputs(spark, data_dir)))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between star ratings and text sentiment, by channel and verified purchase status."""
    return ratings.compute_rating_sentiment_agreement(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per product, to distinguish polarising products from average ones."""
    return ratings.estimate_sentiment_quantiles(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def opinion_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lexicon words drive the scores and how often negation flips their polarity."""
    inputs = Inputs(spark, data_dir)
    return word_lists.compute_opinion_word_impact(
        get_cleaned_reviews(inputs), inputs.lexicon
    )


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an incremental batch: how many reviews it would insert and how its updates would change labels."""
    inputs = Inputs(spark, data_dir)
    return scoring.compute_label_changes(
        get_cleaned_reviews(inputs),
        deduplicate_and_normalize(inputs.review_updates, RUN_DATE),
        inputs.lexicon,
    )
