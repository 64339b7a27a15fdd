"""Sentiment scoring for a text column.

Scoring is a narrow transformation: it needs no join, shuffle or row key, and also works on streams. A join is only
needed when the lexicon or phrase list is too large to broadcast and is passed as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions import sentiment
from earshot.functions.arrays import evaluate_once
from earshot.functions.labels import sentiment_label
from earshot.functions.valence import (
    Lexicon,
    Phrases,
    extract_opinion_words,
    find_phrases,
    extract_lexicon_tokens,
    valence_sums,
)
from earshot.operators.phrase_joins import PhraseList, with_matched_phrases
from earshot.operators.word_joins import with_word_list_entries


def score(
    df: DataFrame,
    lexicon: Lexicon | DataFrame | Column,
    text_col: str = "review_text",
    phrases: PhraseList | Column | None = None,
    tags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the five sentiment columns, or overwrite them if ``df`` already has them.

    With ``phrases``, such as ``FIXED_PHRASES``, idioms and other fixed phrases override their individual words.
    ``tags`` are extra columns to compute in the same step, so that each text is sent to a Python worker only once.
    """
    tags = tags or {}
    new_cols = [name for name in schemas.SENTIMENT.names if name not in df.columns]
    prepared, lexicon, phrases = _join_scoring_lookups(df, lexicon, phrases, text_col)
    sums_and_tags = F.struct(
        valence_sums(text_col, lexicon, phrases).alias("_sums"),
        *[tags[name].alias(name) for name in tags],
    )
    # Generators prevent these expressions from being re-evaluated for a downstream filter.
    return (
        prepared.select("*", F.inline(F.array(sums_and_tags)))
        .select(
            "*", "_sums.*", sentiment.punctuation_emphasis(text_col).alias("_emphasis")
        )
        .withColumn("sentiment_compound", evaluate_once(sentiment.compound_score()))
        .withColumns(
            {**sentiment.polarity_proportions(), "sentiment_label": sentiment_label()}
        )
        .selectExpr(*df.columns, *new_cols, *tags)
    )


def with_tag_columns(
    reviews: DataFrame, tags: Mapping[str, Column], lexicon: Lexicon | None
) -> DataFrame:
    """Add the ``tags`` columns to the reviews. If a ``lexicon`` is given, score the reviews in the same step."""
    return (
        reviews.withColumns(dict(tags))
        if lexicon is None
        else score(reviews, lexicon, tags=tags)
    )


def with_null_sentiment(cleaned: DataFrame) -> DataFrame:
    """Return cleaned reviews in the stored table's column order, with the sentiment columns set to null."""
    unscored = cleaned.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in schemas.SENTIMENT}
    )
    return unscored.selectExpr(
        *[name for name in schemas.CLEANED_REVIEWS.names if name in unscored.columns]
    )


def token_valences(
    reviews: DataFrame, lexicon: Lexicon, phrases: PhraseList | None = None
) -> DataFrame:
    """Return one row per opinion word in each review, with the valence it contributes to the score."""
    reviews, lexicon, phrases = _join_scoring_lookups(
        reviews.select("id", "review_text"), lexicon, phrases
    )
    return reviews.select(
        "id", F.inline(extract_opinion_words("review_text", lexicon, phrases))
    )


def compare_phrase_scores(
    reviews: DataFrame, lexicon: Lexicon, phrases: PhraseList = sentiment.FIXED_PHRASES
) -> DataFrame:
    """Score reviews with fixed phrases, adding the matched ``phrases`` and the word-only score and label."""
    reviews, lexicon, phrases = _join_scoring_lookups(reviews, lexicon, phrases)
    tags = {
        "_by_word": valence_sums("review_text", lexicon),
        "phrases": find_phrases("review_text", phrases),
    }
    return (
        score(reviews, lexicon, phrases=phrases, tags=tags)
        .select(
            "*",
            "_by_word._valence",
            sentiment.punctuation_emphasis("review_text").alias("_emphasis"),
        )
        .withColumn("word_compound", evaluate_once(sentiment.compound_score()))
        .withColumn("word_label", sentiment_label("word_compound"))
        .drop("_by_word", "_valence", "_emphasis", "_entries", "_phrases")
    )


def compute_label_changes(
    reviews: DataFrame, updates: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Aggregate cleaned ``updates`` by old and new sentiment label. The old label is null for new reviews.

    Existing reviews are scored only if an update replaces them.
    """
    existing = reviews.selectExpr("review_id", "review_text AS old_text")
    joined = score(
        updates.select("review_id", "review_text").join(existing, "review_id", "left"),
        lexicon,
        "old_text",
    )
    with_old_scores = joined.selectExpr(
        "review_text",
        "review_text = old_text AS same_text",
        "if(old_text IS NULL, NULL, sentiment_label) AS old_label",
        "if(old_text IS NULL, NULL, sentiment_compound) AS old_compound",
    )
    return (
        score(with_old_scores, lexicon)
        .groupBy("old_label", F.col("sentiment_label").alias("new_label"))
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("same_text").alias("unchanged_texts"),
            F.expr("avg(sentiment_compound - old_compound) AS avg_shift"),
        )
    )


def _join_scoring_lookups(
    df: DataFrame,
    lexicon: Lexicon | DataFrame | Column,
    phrases: PhraseList | Column | None,
    text_col: str = "review_text",
) -> tuple[DataFrame, Lexicon | Column, Phrases | Column | None]:
    """Join each lookup passed as a DataFrame and replace it with a column of each row's matching entries."""
    if isinstance(phrases, DataFrame):
        df = with_matched_phrases(df, phrases, text_col)
        phrases = F.col("_phrases")
    if isinstance(lexicon, DataFrame):
        entries = lexicon.select(*schemas.LEXICON.names)
        df = with_word_list_entries(df, extract_lexicon_tokens(text_col), entries).drop(
            "_tokens"
        )
        lexicon = F.col("_entries")
    return df, lexicon, phrases
