"""Represent fixed phrases as a table, for storage and for scoring with phrase lists of any size.

Each text is split into n-grams of every phrase length, which are joined to the phrases. The scorer therefore receives
only the phrases that occur in a text, no matter how many others share the same prefix.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.literals import create_small_df
from earshot.functions.sentiment import FIXED_PHRASES, parse_phrase_row
from earshot.functions.valence import (
    Phrases,
    normalise_phrase_words,
    normalise_text_words,
)
from earshot.operators.joins import fits_broadcast
from earshot.operators.word_joins import with_word_list_entries
from earshot.sources.scratch import written

# In-memory phrases, or a DataFrame with one row per ``phrase`` and its ``entries`` as JSON.
PhraseList = Phrases | DataFrame


def to_phrase_table(spark: SparkSession, phrases: PhraseList) -> DataFrame:
    """Convert in-memory phrases to a phrase table. A DataFrame is returned unchanged."""
    if isinstance(phrases, DataFrame):
        return phrases
    return create_small_df(
        spark,
        zip(phrases, map(json.dumps, phrases.values())),
        "phrase string, entries string",
    )


def collect_if_small(table: DataFrame) -> PhraseList:
    """Collect a phrase table if its measured size is small enough to broadcast; otherwise keep it as a DataFrame."""
    table = table.select("phrase", "entries")
    return (
        {phrase: json.loads(entries) for phrase, entries in table.collect()}
        if fits_broadcast(table)
        else table
    )


def merge_with_builtin_phrases(listed: DataFrame) -> DataFrame:
    """Return a table of the built-in phrases, extended or overridden by ``listed`` rows of phrase, kind and weight.

    If listed phrases differ only in case, the last in code point order takes precedence.
    """
    builtin_phrases = to_phrase_table(listed.sparkSession, FIXED_PHRASES).withColumn(
        "given", F.lit("")
    )
    custom_phrases = listed.select(
        F.inline(F.array(parse_phrase_row())), F.col("phrase").alias("given")
    )
    return written(
        builtin_phrases.union(custom_phrases)
        .groupBy("phrase")
        .agg(F.max_by("entries", "given").alias("entries"))
    )


def with_matched_phrases(
    rows: DataFrame, table: DataFrame, text: str = "review_text"
) -> DataFrame:
    """Add ``_phrases``, the phrase table rows whose words occur in each text. Null text matches nothing."""
    # N-grams are joined by hash. A collision only adds a candidate phrase that the scorer will not match.
    tokenized_phrases = table.withColumn("words", normalise_phrase_words("phrase"))
    hashed_phrases = written(
        tokenized_phrases.selectExpr(
            "xxhash64(words) AS run", "phrase", "entries", "size(words) AS length"
        )
    )
    (lengths,) = hashed_phrases.selectExpr("collect_set(length)").first()
    ngram_hashes_sql = f"""flatten(transform(_words, (word, at) -> transform(
        filter(cast(array({", ".join(map(str, lengths))}) AS array<int>), length -> at + length <= size(_words)),
        length -> xxhash64(slice(_words, at + 1, length)))))"""
    joined = with_word_list_entries(
        rows.withColumn("_words", normalise_text_words(text)),
        F.expr(ngram_hashes_sql),
        hashed_phrases.drop("length"),
    )
    return joined.drop("_words", "_tokens").withColumnRenamed("_entries", "_phrases")
