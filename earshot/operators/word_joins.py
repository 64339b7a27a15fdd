"""Word lists that are too large to ship to every executor. They stay tables, and the tokens of the texts are joined."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df
from earshot.functions.text import words
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import written

# An in-memory collection of words, or a DataFrame with unique words in its first column.
WordList = Collection[str] | DataFrame


def with_word_list_entries(
    df: DataFrame, tokens: Column, word_list: DataFrame
) -> DataFrame:
    """Add ``_tokens`` and an ``_entries`` array of the word list rows that match them."""
    return join_word_list_entries(
        with_tokens_and_row_id(df, tokens), word_list, small=False
    )


def with_tokens_and_row_id(df: DataFrame, tokens: Column) -> DataFrame:
    """Add ``_tokens`` and a ``_row`` ID, materializing the result so that the IDs are stable."""
    return written(
        df.withColumns({"_row": F.monotonically_increasing_id(), "_tokens": tokens})
    )


def join_word_list_entries(
    tokenized: DataFrame, word_list: DataFrame, small: bool | None = None
) -> DataFrame:
    """Add the matching ``_entries`` to the output of ``with_tokens_and_row_id``. See ``join_lookup`` for ``small``.

    The lookup shuffles only row IDs and tokens, and spreads the most frequent tokens across tasks to avoid skew.
    """
    join_key = word_list.columns[0]
    row_tokens = tokenized.select(
        "_row", F.explode(F.array_distinct("_tokens")).alias(join_key)
    )
    matches = join_lookup(row_tokens, word_list, [join_key], ["_row"], "inner", small)
    entries = matches.groupBy("_row").agg(
        F.collect_list(F.struct(*word_list.columns)).alias("_entries")
    )
    return (
        tokenized.join(entries, "_row", "left")
        .withColumn("_entries", F.coalesce("_entries", F.array()))
        .drop("_row")
    )


def tokenize_text(
    df: DataFrame, stop_words: WordList, text_col: str = "review_text"
) -> DataFrame:
    """Add a ``tokens`` column with the ``words`` of each text, excluding stop words."""
    if not isinstance(stop_words, DataFrame):
        return df.withColumn("tokens", words(stop_words, text_col))
    joined = with_word_list_entries(
        df, words((), text_col), as_table(df.sparkSession, stop_words)
    )
    filter_expr = "transform(array(_entries.word), listed -> filter(_tokens, one -> NOT array_contains(listed, one)))[0]"
    return joined.withColumn("tokens", F.expr(filter_expr)).drop("_tokens", "_entries")


def as_table(spark: SparkSession, word_list: WordList) -> DataFrame:
    """Convert either form of word list to a DataFrame with a single ``word`` column."""
    if isinstance(word_list, DataFrame):
        return word_list.select(word_list[0].alias("word"))
    return create_small_df(spark, zip(word_list), "word string")


def fingerprint(word_list: WordList) -> list[str]:
    """Return an order-independent fingerprint: the sorted words, or a DataFrame's row count and checksum."""
    if not isinstance(word_list, DataFrame):
        return sorted(word_list)
    return list(
        map(
            str,
            word_list.selectExpr(
                "count(*)", "sum(cast(xxhash64(*) AS decimal(28)))"
            ).first(),
        )
    )


def union_word_lists(spark: SparkSession, left: WordList, right: WordList) -> WordList:
    """Return the distinct union of two word lists, as a set if both are in memory."""
    if isinstance(left, DataFrame) or isinstance(right, DataFrame):
        return as_table(spark, left).union(as_table(spark, right)).distinct()
    return {*left, *right}


def intersect_with_word_list(
    candidates: Collection[str], word_list: WordList
) -> set[str]:
    """Return the ``candidates`` that appear in the word list. ``candidates`` should be small."""
    if not isinstance(word_list, DataFrame):
        return {word for word in candidates if word in word_list}
    spark = word_list.sparkSession
    return {
        word
        for (word,) in as_table(spark, word_list)
        .join(as_table(spark, candidates), "word", "semi")
        .collect()
    }
