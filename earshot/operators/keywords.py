"""Unigram and bigram statistics for review text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_total, explode_with_index
from earshot.functions.numbers import to_decimal, mean_score, to_score_units
from earshot.functions.text import bigrams
from earshot.operators.ordering import top
from earshot.operators.tallies import sum_measures
from earshot.operators.word_joins import WordList, as_table, tokenize_text
from earshot.sources.scratch import checkpoint

# Merge per-task sketches in two stages, in groups of this size, so that no single task receives them all.
SKETCHES_PER_MERGE = 512

AGGREGATE_KEY = ("keyword", "is_bigram")
KEYWORD_MEASURES = ("frequency", "reviews", "units")
_STACK_NGRAMS_SQL = (
    "stack(2, 0, word, 1, word || ' ' || following) AS (is_bigram, keyword)"
)


def with_tokens(reviews: DataFrame, stop_words: WordList) -> DataFrame:
    """Add ``tokens`` (in text order, stop words removed) and ``bigrams`` (pairs of adjacent tokens)."""
    return tokenize_text(reviews, stop_words).withColumn("bigrams", bigrams())


def occurrences(reviews: DataFrame, stop_words: WordList) -> DataFrame:
    """Explode reviews into one row per token (``word``), with the next token or null as ``following``."""
    tokenized = tokenize_text(reviews.select("review_text"), stop_words).select(
        "tokens"
    )
    return explode_with_index(tokenized, "tokens", "word").selectExpr(
        "word", "get(tokens, at + 1) AS following"
    )


def keyword_tallies(reviews: DataFrame, stop_words: WordList) -> DataFrame:
    """Aggregate the additive ``KEYWORD_MEASURES`` for each ``keyword`` (unigram or bigram)."""
    next_token = F.expr("if(at + 1 < length, listed[at + 1], NULL) AS following")
    return (
        _count_words(reviews, stop_words, next_token)
        .selectExpr(_STACK_NGRAMS_SQL, *KEYWORD_MEASURES)
        .filter("keyword IS NOT NULL")
        .groupBy(*AGGREGATE_KEY)
        .agg(*sum_measures(KEYWORD_MEASURES))
    )


def keyword_frequency(
    reviews: DataFrame,
    stop_words: WordList,
    max_unigrams: int = 80,
    max_bigrams: int = 40,
) -> DataFrame:
    """Return the most frequent unigrams, with the mean sentiment of reviews containing them, and the top bigrams."""
    return build_keywords_from_aggregates(
        keyword_tallies(reviews, stop_words), max_unigrams, max_bigrams
    )


def build_keywords_from_aggregates(
    counts: DataFrame, max_unigrams: int = 80, max_bigrams: int = 40
) -> DataFrame:
    """Build the keyword table from the output of ``keyword_tallies``."""
    top_keywords = top(
        counts,
        max(max_unigrams, max_bigrams),
        [F.desc("frequency"), "keyword"],
        within=["is_bigram"],
    )
    return top_keywords.filter(
        f"position <= if(is_bigram = 1, {max_bigrams}, {max_unigrams})"
    ).select(
        "keyword",
        "frequency",
        F.zeroifnull(mean_score(digits=4)).alias("avg_sentiment"),
        F.lit(None).cast("string").alias("product_name"),
        "is_bigram",
    )


def get_top_product_keywords(
    reviews: DataFrame, stop_words: WordList, per_product: int = 10
) -> DataFrame:
    """Return each product's most frequent words, with the mean sentiment of its reviews that contain them."""
    counts = _count_words(reviews, stop_words, "product_name")
    return top(
        counts, per_product, [F.desc("frequency"), "word"], within=["product_name"]
    ).select(
        "product_name",
        F.col("word").alias("keyword"),
        "position",
        "frequency",
        F.col("reviews").alias("review_count"),
        mean_score().alias("avg_sentiment"),
    )


def compute_vocabulary_stats(reviews: DataFrame, stop_words: WordList) -> DataFrame:
    """Return one row with exact distinct and total counts of unigrams and bigrams."""
    pair_counts = occurrences(reviews, stop_words).groupBy("word", "following").count()
    return pair_counts.selectExpr(
        "count(DISTINCT word) AS distinct_unigrams",
        "count(following) AS distinct_bigrams",
        "sum(count) AS total_unigrams",
        "sum(if(following IS NULL, 0, count)) AS total_bigrams",
    ).fillna(0)


def estimate_frequent_keywords(
    reviews: DataFrame, stop_words: WordList, error: float = 0.001
) -> DataFrame:
    """Estimate heavy-hitter unigrams and bigrams in fixed memory, regardless of vocabulary size.

    Each count is off by at most ``error`` times the total occurrences of its n-gram type. Keywords with a share
    above ``2 * error`` are always reported, and those below ``error`` never are. Only sketches are shuffled.
    """
    # A frequent-items sketch tracking n items has an error below 3.5 / n, here less than half of ``error``.
    top_k = math.ceil(1 / error)
    max_items_tracked = math.ceil(8 / error)
    return (
        occurrences(reviews, stop_words)
        .selectExpr(_STACK_NGRAMS_SQL)
        .filter("keyword IS NOT NULL")
        .withColumn(
            "task_group", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
        )
        .groupBy("is_bigram", "task_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(keyword, {max_items_tracked}) AS sketch"),
            F.count("*").alias("seen"),
        )
        .groupBy("is_bigram")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS leaders"
            ),
            F.sum("seen").alias("total_occurrences"),
        )
        .select(
            F.inline("leaders").alias("keyword", "estimated_frequency"),
            "is_bigram",
            "total_occurrences",
        )
        .filter(
            F.col("estimated_frequency") >= 1.5 * error * F.col("total_occurrences")
        )
        .select("keyword", "is_bigram", "estimated_frequency", "total_occurrences")
    )


def find_lexicon_candidates(
    reviews: DataFrame,
    known_tokens: WordList,
    stop_words: WordList,
    min_reviews: int = 10,
    min_odds: int = 2,
) -> DataFrame:
    """Find words outside the lexicon that are strongly associated with high (4, 5) or low (1, 2) star ratings.

    ``polarity`` is the log ratio of the word's smoothed rates in high-rated versus low-rated reviews.
    """
    counts = checkpoint(
        tokenize_text(reviews.filter("rating IN (1, 2, 4, 5)"), stop_words)
        .select("rating", explode_with_total(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(
            F.expr("count_if(rating > 3) AS high_reviews"),
            F.expr("count_if(rating < 3) AS low_reviews"),
        )
        .filter(f"high_reviews + low_reviews >= {min_reviews}")
    )
    _, total_high, total_low = counts.filter("token IS NULL").first() or (None, 0, 0)
    scaled_high_rate = to_decimal(F.expr("high_reviews + 1")) * (total_low + 2)
    scaled_low_rate = to_decimal(F.expr("low_reviews + 1")) * (total_high + 2)
    return (
        counts.filter("token IS NOT NULL")
        .join(
            as_table(reviews.sparkSession, known_tokens).toDF("token"), "token", "anti"
        )
        .filter(
            (scaled_high_rate >= scaled_low_rate * min_odds)
            | (scaled_low_rate >= scaled_high_rate * min_odds)
        )
        .withColumn(
            "polarity",
            F.log(scaled_high_rate.cast("double") / scaled_low_rate.cast("double")),
        )
    )


def _count_words(
    reviews: DataFrame, stop_words: WordList, by: Column | str
) -> DataFrame:
    """Compute ``frequency``, review count and total review score units, grouped by ``word`` and ``by``.

    ``listed`` holds a review's ``length`` tokens followed by its distinct tokens, so one aggregation yields both
    term and document frequency without a shuffle by review.
    """
    tokenized = tokenize_text(reviews, stop_words).withColumns(
        {
            "units": to_score_units(),
            "length": F.size("tokens"),
            "listed": F.concat("tokens", F.array_distinct("tokens")),
        }
    )
    return (
        explode_with_index(tokenized, "listed", "word")
        .groupBy("word", by)
        .agg(
            F.expr("count_if(at < length) AS frequency"),
            F.expr("count_if(at >= length) AS reviews"),
            F.expr("sum(if(at >= length, units, 0)) AS units"),
        )
    )
