"""Keyword ranking and aspect keyword suggestions based on word co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_index
from earshot.functions.text import sentences
from earshot.learning.equations import solve_linear_system
from earshot.operators.aspects import AspectKeywords
from earshot.operators.joins import join_lookup
from earshot.operators.keyword_joins import get_all_keywords, match_keyword_groups
from earshot.operators.ordering import top
from earshot.operators.word_joins import (
    WordList,
    intersect_with_word_list,
    as_table,
    tokenize_text,
)
from earshot.sources.scratch import checkpoint


def count_cooccurrences(texts: DataFrame, window_size: int = 1) -> DataFrame:
    """Count how often two distinct ``tokens`` occur at most ``window_size`` positions apart.

    Returns ``word``, ``other`` and ``weight``. Each pair appears in both orders.
    """
    pair_counts = (
        explode_with_index(texts, "tokens", "word")
        .selectExpr("word", f"explode(slice(tokens, at + 2, {window_size})) AS other")
        .filter("word != other")
        .groupBy(
            F.expr("least(word, other) AS a"), F.expr("greatest(word, other) AS b")
        )
        .count()
    )
    return pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (word, other)", "count AS weight"
    )


def compute_keyword_centrality(
    reviews: DataFrame,
    stop_words: WordList,
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Compute each word's weighted PageRank in the co-occurrence graph (TextRank; Mihalcea and Tarau, 2004).

    The mean rank is 1. Divided by each word's total edge weight, the ranks solve a symmetric linear system.
    Once every residual is within ``tolerance`` relative to its right-hand side, the relative error of every
    rank is within ``tolerance`` too.
    """
    edges = checkpoint(
        count_cooccurrences(
            tokenize_text(reviews.select("review_text"), stop_words).select("tokens")
        )
    )
    degrees = edges.groupBy(F.col("word").alias("node")).agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("total_weight")
    )
    equations = degrees.selectExpr(
        "node",
        "double(total_weight) AS diagonal",
        f"{1 - damping}D AS target",
        f"{(1 - damping) * tolerance}D AS tolerance",
    )
    solution = solve_linear_system(
        equations,
        edges.selectExpr("word AS node", "other", f"-{damping}D * weight AS weight"),
    )
    return degrees.join(solution, "node").selectExpr(
        "node AS keyword",
        "neighbours",
        "total_weight",
        "solution * total_weight AS centrality",
    )


def suggest_aspect_keywords(
    reviews: DataFrame,
    aspects: AspectKeywords,
    stop_words: WordList,
    max_per_aspect: int = 10,
    window_size: int = 4,
    min_cooccurrences: int = 25,
) -> DataFrame:
    """Suggest, for each aspect, the unmatched words whose contexts are most similar to those of its keywords.

    Each word is represented by its distribution of context words within a sentence. Each context word is
    weighted across the aspects in proportion to how often it co-occurs with their known keywords, and
    ``similarity``, from 0 to 1, is the share of a word's distribution attributed to one aspect. This avoids
    pairwise word comparisons. ``evidence`` is the context word that contributes most to the score.

    A word is suggested only for its most similar aspect, and only if it has at least ``min_cooccurrences``.
    The same number is added to the denominator as smoothing, which down-weights rare words. Every known keyword
    contributes regardless of frequency. A keyword that is not a single token uses its whole sentence as context.
    """
    texts = tokenize_text(
        reviews.select(F.explode(sentences()).alias("sentence")), stop_words, "sentence"
    )
    texts, matched_aspects = match_keyword_groups(
        texts, _get_non_token_keywords(aspects, stop_words), "sentence"
    )
    texts = checkpoint(texts.select("tokens", matched_aspects.alias("caught_by")))
    counts = checkpoint(count_cooccurrences(texts, window_size))
    totals, matched_aspects = match_keyword_groups(
        counts.groupBy("word").agg(F.sum("weight").alias("pairings")), aspects, "word"
    )
    vocabulary = checkpoint(totals.withColumn("caught_by", matched_aspects))
    word_contexts = join_lookup(counts, vocabulary, ["word"], ["other"], "inner")
    phrase_contexts = texts.selectExpr(
        "explode(tokens) AS other", "1L AS weight", "caught_by"
    )
    candidates = word_contexts.filter(
        f"size(caught_by) = 0 AND pairings >= {min_cooccurrences}"
    )

    aspect_weights = checkpoint(
        word_contexts.select(*phrase_contexts.columns)
        .union(phrase_contexts)
        .selectExpr("other", "weight", "explode(caught_by) AS aspect")
        .groupBy("other", "aspect")
        .agg(F.sum("weight").alias("uses"))
        .groupBy("other")
        .agg(
            F.expr("collect_list(struct(aspect, uses)) AS by_aspect"),
            F.sum("uses").alias("all_uses"),
        )
    )
    similarities = (
        join_lookup(candidates, aspect_weights, ["other"], ["word"], "inner")
        .selectExpr("*", "inline(by_aspect)")
        .withColumn(
            "support",
            F.expr(f"weight / (pairings + {min_cooccurrences}) * uses / all_uses"),
        )
        .groupBy(F.col("word").alias("keyword"), "aspect")
        .agg(
            F.expr("round(sum(support), 6) AS similarity"),
            F.expr("max_by(other, struct(support, other)) AS evidence"),
        )
    )
    best_matches = top(
        similarities, 1, [F.desc("similarity"), "aspect"], within=["keyword"]
    )
    suggestions = top(
        best_matches,
        max_per_aspect,
        [F.desc("similarity"), "keyword"],
        within=["aspect"],
    )
    return suggestions.select("aspect", "position", "keyword", "similarity", "evidence")


def _get_non_token_keywords(
    aspects: AspectKeywords, stop_words: WordList
) -> AspectKeywords:
    """Return the keywords that can never be tokens: stop words and anything but a run of three or more letters."""
    if isinstance(aspects, DataFrame):
        keywords_df = aspects.toDF("aspect", "word")
        stop_keywords = keywords_df.join(
            as_table(aspects.sparkSession, stop_words), "word", "semi"
        )
        return keywords_df.filter(~F.col("word").rlike(r"\A\p{L}{3,}\z")).unionByName(
            stop_keywords
        )
    stop_keywords = intersect_with_word_list(get_all_keywords(aspects), stop_words)
    return {
        aspect: [
            keyword
            for keyword in keywords
            if not keyword.isalpha() or len(keyword) < 3 or keyword in stop_keywords
        ]
        for aspect, keywords in aspects.items()
    }
