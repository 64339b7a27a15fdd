"""Substring matching, within and across words, for keyword lists of any size.

In-memory lists use an automaton; DataFrame lists use a join. Texts and keywords are split into chunks after each space,
so each keyword chunk always lies within a single chunk of a matching text. Each keyword is indexed by its anchor: the
byte n-gram from its chunks that is rarest across all keywords. Only distinct text chunks are searched for anchors.
This yields candidate keywords for each text, which are then verified against the full text.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.mentions import find_keyword_groups, keywords_in
from earshot.operators.joins import join_lookup
from earshot.operators.word_joins import (
    WordList,
    join_word_list_entries,
    with_tokens_and_row_id,
)
from earshot.sources.scratch import written

# An in-memory mapping of group to keywords, or a two-column DataFrame of (group, keyword).
KeywordGroups = Mapping[str, Collection[str]] | DataFrame

ANCHOR_BYTES = 8


def match_keywords(
    rows: DataFrame, keywords: WordList, text_col: str = "review_text"
) -> tuple[DataFrame, Column]:
    """Match keywords as in ``match_keyword_groups``, treating each keyword as its own group."""
    if not isinstance(keywords, DataFrame):
        return rows, keywords_in(keywords, text_col)
    return match_keyword_groups(
        rows, keywords.select(keywords[0], keywords[0]), text_col
    )


def match_keyword_groups(
    rows: DataFrame, groups: KeywordGroups, text_col: str = "review_text"
) -> tuple[DataFrame, Column]:
    """Return a DataFrame and a column over it with the sorted groups that match each lowercased text.

    Null text matches no groups. If ``groups`` is a DataFrame, the returned rows include a helper column.
    """
    if not isinstance(groups, DataFrame):
        return rows, find_keyword_groups(groups, text_col)
    # Shuffle fixed-size hashes instead of chunks. A collision can only add a false-positive candidate.
    tokenized = with_tokens_and_row_id(
        rows,
        F.transform(
            _split_into_chunks(F.lower(text_col)), lambda chunk: F.xxhash64(chunk)
        ),
    )
    vocabulary = written(
        tokenized.select(
            F.explode(_split_into_chunks(F.lower(text_col))).alias("piece")
        ).distinct()
    )
    ngrams = _explode_byte_ngrams(
        vocabulary.withColumn("token", F.xxhash64("piece")), shortest=1
    )
    anchor_matches = join_lookup(
        ngrams,
        _with_anchors(groups.toDF("tag", "keyword")),
        ["anchor"],
        ["token"],
        "inner",
        small=False,
    )
    candidates = join_word_list_entries(
        tokenized, written(anchor_matches.select("token", "keyword", "tag").distinct())
    )

    verified_matches_sql = f"transform(array(lower({text_col})), said -> filter(_entries, one -> contains(said, one.keyword)))[0]"
    output_col = f"_mentioned{len(rows.columns)}"
    with_matches = candidates.withColumn(
        output_col, F.sort_array(F.array_distinct(F.expr(verified_matches_sql)["tag"]))
    )
    return with_matches.drop("_tokens", "_entries"), F.col(output_col)


def get_all_keywords(groups: KeywordGroups) -> WordList:
    """Return the distinct keywords across all groups."""
    return (
        groups.select(groups[1]).distinct()
        if isinstance(groups, DataFrame)
        else set().union(*groups.values())
    )


def _with_anchors(keywords: DataFrame) -> DataFrame:
    """Pick the rarest n-gram as ``anchor`` per ``tag`` and ``keyword``, to avoid anchoring on a common prefix."""
    ngrams = _explode_byte_ngrams(
        keywords.withColumn("piece", F.explode(_split_into_chunks(F.col("keyword")))),
        shortest=ANCHOR_BYTES,
    )
    with_counts = join_lookup(
        ngrams,
        ngrams.groupBy("anchor").count(),
        ["anchor"],
        ["keyword", "tag"],
        small=False,
    )
    rarest_anchor = F.expr(
        "min_by(anchor, struct(count, -length(anchor), anchor)) AS anchor"
    )
    return with_counts.groupBy("tag", "keyword").agg(rarest_anchor)


def _split_into_chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[^ ]++ ?| "), 0)


def _explode_byte_ngrams(chunks: DataFrame, shortest: int) -> DataFrame:
    """Explode each ``piece`` into n-grams of ``shortest`` to ``ANCHOR_BYTES`` bytes; shorter chunks are kept whole."""
    sizes_sql = f"sequence(least({shortest}, length(piece)), least({ANCHOR_BYTES}, length(piece)))"
    return (
        chunks.withColumn("piece", F.col("piece").cast("binary"))
        .selectExpr("*", f"explode({sizes_sql}) AS size")
        .selectExpr("*", "explode(sequence(1, length(piece) - size + 1)) AS at")
        .selectExpr(*chunks.drop("piece").columns, "substr(piece, at, size) AS anchor")
    )
