"""Voice-of-customer queries: themes, aspects, pain points, keywords and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import aspects, keywords, pains, segments, themes, word_lists
from earshot.queries.common import get_cleaned_reviews, get_scored_reviews
from earshot.sources.inputs import Inputs


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count, mean sentiment and top product for each theme keyword."""
    inputs = Inputs(spark, data_dir)
    return themes.review_themes(
        get_cleaned_reviews(inputs), inputs.theme_keywords, lexicon=inputs.lexicon
    )


def theme_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of voice and sentiment for each theme category."""
    inputs = Inputs(spark, data_dir)
    return themes.theme_category_trend(
        get_scored_reviews(inputs), inputs.theme_keywords
    )


def frequent_theme_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of themes that frequently co-occur, with their sentiment."""
    inputs = Inputs(spark, data_dir)
    return themes.frequent_theme_sets(get_scored_reviews(inputs), inputs.theme_keywords)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per product and aspect, with a positive and a negative sample quote."""
    inputs = Inputs(spark, data_dir)
    return aspects.aspect_sentiment(
        get_cleaned_reviews(inputs), inputs.aspect_keywords, lexicon=inputs.lexicon
    )


def sentence_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aspect sentiment per sentence, so a mixed review counts as both positive and negative."""
    inputs = Inputs(spark, data_dir)
    return aspects.sentence_aspect_sentiment(
        get_cleaned_reviews(inputs), inputs.lexicon, inputs.aspect_keywords
    )


def aspect_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each catalogue product against the rest of its category on its relevant aspects."""
    inputs = Inputs(spark, data_dir)
    return aspects.aspect_benchmark(
        get_scored_reviews(inputs), inputs.products, inputs.aspect_keywords
    )


def pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known pain points in negative reviews, with severity, a sample quote and a recommended action."""
    inputs = Inputs(spark, data_dir)
    return pains.pain_points(
        get_scored_reviews(inputs), inputs.pain_patterns, inputs.pain_actions
    )


def product_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pain points for each product."""
    inputs = Inputs(spark, data_dir)
    return pains.product_pain_points(
        get_scored_reviews(inputs), inputs.pain_patterns, inputs.pain_actions
    )


def emerging_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pain points whose rate for a product has doubled compared with the previous three months."""
    inputs = Inputs(spark, data_dir)
    return pains.emerging_pain_points(get_scored_reviews(inputs), inputs.pain_patterns)


def uncovered_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrases from negative reviews that match no pain pattern."""
    inputs = Inputs(spark, data_dir)
    return pains.uncovered_complaints(
        get_scored_reviews(inputs), inputs.pain_patterns, inputs.stop_words
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens and bigrams, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    return keywords.with_tokens(get_cleaned_reviews(inputs), inputs.stop_words).select(
        "id", "tokens", "bigrams"
    )


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80 most frequent words, with their sentiment, and the 40 most frequent bigrams."""
    inputs = Inputs(spark, data_dir)
    return keywords.keyword_frequency(get_scored_reviews(inputs), inputs.stop_words)


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most frequent words, with their sentiment."""
    inputs = Inputs(spark, data_dir)
    return keywords.get_top_product_keywords(
        get_scored_reviews(inputs), inputs.stop_words
    )


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the review vocabulary in words and bigrams."""
    inputs = Inputs(spark, data_dir)
    return keywords.compute_vocabulary_stats(
        get_cleaned_reviews(inputs), inputs.stop_words
    )


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words and bigrams with approximate counts, for a vocabulary too large to shuffle."""
    inputs = Inputs(spark, data_dir)
    return keywords.estimate_frequent_keywords(
        get_cleaned_reviews(inputs), inputs.stop_words
    )


def learn_lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opinion words missing from the lexicon, with polarity inferred from star ratings."""
    inputs = Inputs(spark, data_dir)
    return keywords.find_lexicon_candidates(
        get_cleaned_reviews(inputs), inputs.lexicon, inputs.stop_words
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise promoters, passives and detractors by size, rating, sentiment, top themes and top products."""
    inputs = Inputs(spark, data_dir)
    return segments.customer_segments(get_scored_reviews(inputs), inputs.theme_keywords)


def net_promoter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly and cumulative net promoter score."""
    return segments.compute_net_promoter_trend(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment transitions between consecutive reviews by returning customers."""
    return segments.compute_segment_migration(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose latest review makes them detractors, with their main pain point and recommended action."""
    inputs = Inputs(spark, data_dir)
    return segments.winback_audience(
        get_scored_reviews(inputs), inputs.pain_patterns, inputs.pain_actions
    )


def tag_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each review with its themes, aspects, pain points and segment."""
    inputs = Inputs(spark, data_dir)
    tag_lookups = inputs.theme_keywords, inputs.aspect_keywords, inputs.pain_patterns
    return segments.tag_reviews(
        get_cleaned_reviews(inputs), *tag_lookups, lexicon=inputs.lexicon
    )


def word_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches for every keyword and pain pattern, to identify unused or misleading entries."""
    inputs = Inputs(spark, data_dir)
    return word_lists.word_list_coverage(
        get_scored_reviews(inputs),
        inputs.theme_keywords,
        inputs.aspect_keywords,
        inputs.pain_patterns,
    )
