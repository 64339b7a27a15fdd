"""Coverage and impact reports for word list maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import mean_score, percent, to_score_units
from earshot.functions.valence import Lexicon
from earshot.operators.aspects import AspectKeywords
from earshot.operators.keyword_joins import get_all_keywords, match_keywords
from earshot.operators.pattern_joins import Patterns, match_patterns
from earshot.operators.phrase_joins import PhraseList
from earshot.operators.scoring import compare_phrase_scores, token_valences
from earshot.operators.tallies import union_all, aggregate_by_tag
from earshot.operators.word_joins import WordList, as_table, union_word_lists


def word_list_coverage(
    reviews: DataFrame, themes: WordList, aspects: AspectKeywords, patterns: Patterns
) -> DataFrame:
    """Count the reviews matched by each theme keyword, aspect keyword and pain pattern, regardless of sentiment.

    An entry with no matches is unused. A pain pattern with few negative matches is picking up negations
    such as 'never leaked'.
    """
    spark = reviews.sparkSession
    aspect_keywords = get_all_keywords(aspects)
    reviews, keyword_matches = match_keywords(
        reviews, union_word_lists(spark, themes, aspect_keywords)
    )
    reviews, pattern_matches = match_patterns(reviews, patterns)
    match_stats = aggregate_by_tag(
        reviews, {"keyword": keyword_matches, "pattern": pattern_matches}
    ).withColumnRenamed("tag", "entry")
    word_lists = [
        ("theme_keywords", "keyword", themes),
        ("aspect_keywords", "keyword", aspect_keywords),
        ("pain_patterns", "pattern", patterns),
    ]
    entry_dfs = [
        as_table(spark, entries).selectExpr(
            f"'{name}' AS list_name", f"'{kind}' AS kind", "word AS entry"
        )
        for name, kind, entries in word_lists
    ]
    return (
        union_all(entry_dfs)
        .join(match_stats, ["kind", "entry"], "left")
        .select(
            "list_name",
            "entry",
            F.zeroifnull("reviews").alias("review_count"),
            mean_score().alias("avg_sentiment"),
            percent("negatives", "reviews").alias("negative_pct"),
        )
    )


def compute_opinion_word_impact(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each opinion word's frequency, positive and negative counts after negation, and total valence.

    The words with the largest totals are those whose weights affect the scores most.
    """
    return (
        token_valences(reviews, lexicon)
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("count_if(valence > 0) AS positive_uses"),
            F.expr("count_if(valence < 0) AS negative_uses"),
            F.sum("valence").alias("total_valence"),
        )
    )


def set_phrase_impact(
    reviews: DataFrame, lexicon: Lexicon, phrases: PhraseList
) -> DataFrame:
    """Count the reviews scored with each set phrase, and measure how phrase scoring changes their scores and labels.

    A phrase with no reviews is unused or only occurs within a longer one. A review counts toward each of its phrases.
    """
    phrase_stats = (
        compare_phrase_scores(reviews.select("review_text"), lexicon, phrases)
        .withColumn("phrase", F.explode("phrases"))
        .groupBy("phrase")
        .agg(
            F.count("*").alias("review_count"),
            F.expr("count_if(sentiment_label != word_label) AS changed_labels"),
            mean_score(
                F.sum(to_score_units() - to_score_units("word_compound")), F.count("*")
            ).alias("avg_shift"),
        )
    )
    all_phrases = as_table(reviews.sparkSession, phrases).toDF("phrase")
    return all_phrases.join(phrase_stats, "phrase", "left").fillna(
        0, ["review_count", "changed_labels"]
    )
