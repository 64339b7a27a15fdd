"""Read input tables and word lists from a folder using their declared schemas."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.functions.literals import create_small_df
from earshot.functions.sentiment import (
    MODIFIERS,
    PHRASE_KINDS,
    FIXED_PHRASES,
    build_phrase_entries,
)
from earshot.functions.valence import normalise_phrase_words
from earshot.operators.joins import fits_broadcast
from earshot.operators.phrase_joins import PhraseList, merge_with_builtin_phrases
from earshot.schemas import SchemaError, validate_schema
from earshot.sources import starter_pack
from earshot.sources.files import HadoopFolder
from earshot.sources.formats import CSV

log = logging.getLogger(__name__)

# Word lists up to this size on disk skip the row-level broadcast size check.
TINY_LIST_BYTES = 64 << 10


class Inputs:
    """Reader for a folder with one ``<table>.parquet`` or ``<table>.csv`` (file or folder) per input table.

    A missing word list is an error. The starter pack is opt-in: it is used for the ``starter_lists`` and, with
    ``fill_gaps``, as a fallback for any missing list. Duplicate keys are also an error. Duplicate rows in a list
    without a key are deduplicated and reported in ``repeats``.

    Each list's size is checked before it is collected to the driver. A list that is too large to broadcast is returned
    as a DataFrame for the operators to join, which gives the same results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        starter_lists: Collection[str] = (),
        fill_gaps: bool = False,
    ):
        self.spark = spark
        self._starter_lists = starter_lists
        self._fill_gaps = fill_gaps
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path
        self.repeats: list[str] = []
        self._opened: dict[tuple[str, StructType], DataFrame] = {}

    def table(self, name: str, schema: StructType) -> DataFrame:
        """Read the declared columns of a table, failing on a missing column or type mismatch."""
        if (name, schema) not in self._opened:
            if self._folder.exists(f"{name}.parquet"):
                self._check_files(name, schema)
            self._opened[name, schema] = self._read(name, schema)
        return self._opened[name, schema]

    def stream(
        self, name: str, schema: StructType, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read a Parquet table as a stream that picks up files as they are added to it."""
        self._check_files(name, schema)
        # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
        reader = self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The braces make the path a glob, which the file source accepts for a single file too.
        return reader.parquet(self._folder.child(f"{{{name}.parquet}}"))

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.table("raw_reviews", schemas.RAW_REVIEWS)

    @cached_property
    def review_updates(self) -> DataFrame:
        return self.table("review_updates", schemas.RAW_REVIEWS)

    @cached_property
    def review_feed(self) -> DataFrame:
        return self.table("review_feed", schemas.REVIEW_FEED)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns", schemas.CAMPAIGNS)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products", schemas.PRODUCTS)

    @cached_property
    def lexicon(self) -> dict[str, tuple[str, float]] | DataFrame:
        """Mapping of token to its kind and weight.

        A ``lexicon.txt`` in the usual published format (one tab-separated token and valence per line)
        takes precedence over the table and is merged with the common English modifiers.
        """
        if "lexicon" not in self._starter_lists and self._folder.exists("lexicon.txt"):
            reader = self.spark.read.schema("token string, weight double").options(
                sep="\t", quote=""
            )
            lines = reader.csv(self._folder.child("lexicon.txt"))
            if not self._ships("lexicon", lines):
                return _parse_published_lexicon(lines)
            words = {
                token.lower(): ("word", weight)
                for token, weight in _collected("lexicon", lines)
            }
            return {**words, **MODIFIERS}
        if (df := self._too_large_to_ship("lexicon")) is not None:
            return df
        return {
            token: (kind, weight) for token, kind, weight in self._word_list("lexicon")
        }

    @cached_property
    def set_phrases(self) -> PhraseList:
        """The scorer's built-in phrases, extended or overridden by the optional ``set_phrases`` table."""
        return self._has("set_phrases") and self.required_phrases or FIXED_PHRASES

    @cached_property
    def required_phrases(self) -> PhraseList:
        """Like ``set_phrases``, but the table must exist, and an empty table disables all phrases."""
        if (
            df := self._too_large_to_ship("set_phrases", (schemas.SET_PHRASES, True))
        ) is not None:
            is_valid = F.col("kind").isin(*PHRASE_KINDS) & (
                F.size(normalise_phrase_words("phrase")) > 0
            )
            _validate_phrases(df.filter(~is_valid).take(1))
            return merge_with_builtin_phrases(df)
        _validate_phrases(
            rows := self._checked("set_phrases", schemas.SET_PHRASES, keyed=True)
        )
        return (
            {
                **FIXED_PHRASES,
                **{row[0].lower(): build_phrase_entries(*row) for row in rows},
            }
            if rows
            else {}
        )

    @cached_property
    def theme_keywords(self) -> dict[str, str] | DataFrame:
        """Mapping of keyword to theme category."""
        if (df := self._too_large_to_ship("theme_keywords")) is not None:
            return df
        return dict(self._word_list("theme_keywords"))

    @cached_property
    def aspect_keywords(self) -> dict[str, list[str]] | DataFrame:
        """Mapping of aspect to its keywords."""
        if (df := self._too_large_to_ship("aspect_keywords")) is not None:
            return df
        keywords_by_aspect: dict[str, list[str]] = {}
        for aspect, keyword in self._word_list("aspect_keywords"):
            keywords_by_aspect.setdefault(aspect, []).append(keyword)
        return keywords_by_aspect

    @cached_property
    def aspects(self) -> list[str]:
        """The aspect names, which must fit in memory regardless of the number of keywords."""
        if not isinstance(self.aspect_keywords, DataFrame):
            return list(self.aspect_keywords)
        self._require_shippable(
            "aspect_keywords",
            aspects_df := self.aspect_keywords.select("aspect").distinct(),
        )
        return [name for (name,) in _collected("aspect_keywords", aspects_df)]

    @cached_property
    def pain_patterns(self) -> dict[str, str] | DataFrame:
        """Mapping of pain point to the regular expression that matches it."""
        if (df := self._too_large_to_ship("pain_patterns")) is not None:
            return df
        return dict(self._word_list("pain_patterns"))

    @cached_property
    def pain_actions(self) -> dict[str, str] | DataFrame:
        """Mapping of pain point to recommended action."""
        if (df := self._too_large_to_ship("pain_actions")) is not None:
            return df
        return dict(self._word_list("pain_actions"))

    @cached_property
    def stop_words(self) -> set[str] | DataFrame:
        """The union of all stop word lists."""
        if (df := self._too_large_to_ship("stop_words")) is not None:
            return df.select("word").distinct()
        return {word for word, _ in self._word_list("stop_words")}

    def _check_files(self, name: str, schema: StructType) -> None:
        try:
            validate_schema(
                name,
                self.spark.read.parquet(self._folder.child(f"{name}.parquet")).schema,
                schema,
            )
        except AnalysisException as error:
            is_empty_folder = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not is_empty_folder:
                raise

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not self._folder.exists(f"{name}.parquet") and self._folder.exists(
            f"{name}.csv"
        ):
            return CSV.read(self.spark, self._folder.child(f"{name}.csv"), schema)
        return self.spark.read.schema(schema).parquet(
            self._folder.child(f"{name}.parquet")
        )

    def _has(self, name: str) -> bool:
        return any(
            self._folder.exists(name + extension) for extension in (".parquet", ".csv")
        )

    def _ships(self, name: str, df: DataFrame) -> bool:
        size_bytes = sum(
            map(self._folder.size, self._folder.matching(f"{name}.{{parquet,csv,txt}}"))
        )
        return size_bytes <= TINY_LIST_BYTES or fits_broadcast(df)

    def _require_shippable(self, name: str, df: DataFrame) -> None:
        if not self._ships(name, df):
            raise SchemaError(
                f"{name}: the word list is too large to ship to every executor"
            )

    def _too_large_to_ship(
        self, name: str, table_spec: tuple[StructType, bool] | None = None
    ) -> DataFrame | None:
        """Return the word list as a DataFrame if it is too large to broadcast, otherwise None.

        The DataFrame is validated without being collected.
        """
        schema, keyed = table_spec or schemas.WORD_LISTS[name]
        if (
            name in self._starter_lists
            or not self._has(name)
            or self._ships(name, df := self.table(name, schema))
        ):
            return None
        _validate_no_nulls(name, df)
        if keyed:
            check_key(name, df, df.columns[0])
        return df

    def _word_list(self, name: str) -> list[tuple]:
        if name in self._starter_lists or self._fill_gaps and not self._has(name):
            log.info("using the starter %s", name)
            return starter_pack.WORD_LISTS[name]
        return self._checked(name, *schemas.WORD_LISTS[name])

    def _checked(self, name: str, schema: StructType, keyed: bool) -> list[tuple]:
        """Validate a word list's schema and key, and return its deduplicated rows."""
        if not self._has(name):
            raise SchemaError(f"{name}: the word list is missing from {self.path}")
        self._require_shippable(name, df := self.table(name, schema))
        rows = _collected(name, df)
        for key, count in Counter(row[0] if keyed else row for row in rows).most_common(
            1
        ):
            if count > 1:
                message = f"{name}: {key!r} must be unique, but is there {count} times"
                if keyed:
                    raise SchemaError(message)
                log.warning(message)
                self.repeats.append(message)
        return list(dict.fromkeys(rows))


def _collected(name: str, df: DataFrame) -> list[tuple]:
    """Collect a word list as sorted tuples, rejecting nulls.

    The caller must check its size first. Spark broadcasts the list if it is too large to send with a task.
    """
    rows = list(map(tuple, df.collect()))
    if any(None in row for row in rows):
        raise SchemaError(f"{name}: every row needs a value in {', '.join(df.columns)}")
    return sorted(rows)


def _validate_no_nulls(name: str, df: DataFrame) -> None:
    if not df.filter(
        " OR ".join(f"{column} IS NULL" for column in df.columns)
    ).isEmpty():
        raise SchemaError(f"{name}: every row needs a value in {', '.join(df.columns)}")


def _validate_phrases(listed: Iterable[tuple]) -> None:
    for phrase, kind, _ in listed:
        if kind not in PHRASE_KINDS or not phrase.split():
            raise SchemaError(
                f"set_phrases: {phrase!r} needs a word, and a kind among {', '.join(PHRASE_KINDS)}"
            )


def _parse_published_lexicon(lines: DataFrame) -> DataFrame:
    """Convert (token, valence) rows to a lexicon table.

    Tokens are deduplicated case-insensitively, keeping the one that sorts last.
    """
    _validate_no_nulls("lexicon", lines)
    words_df = lines.groupBy(F.lower("token").alias("lowered")).agg(
        F.max(F.struct("token", "weight")).alias("last")
    )
    words_df = words_df.filter(~F.col("lowered").isin(*MODIFIERS)).selectExpr(
        "lowered", "'word'", "last.weight"
    )
    modifiers = [(token, *entry) for token, entry in MODIFIERS.items()]
    return create_small_df(
        lines.sparkSession, modifiers, "token string, kind string, weight double"
    ).union(words_df)


def check_key(table: str, frame: DataFrame, key: str) -> None:
    """Raise ``SchemaError`` if the ``key`` column contains nulls or duplicates."""
    violation = (
        frame.groupBy(key)
        .count()
        .filter(F.isnull(key) | (F.col("count") > 1))
        .orderBy(key)
        .first()
    )
    if violation is not None:
        raise SchemaError(
            f"{table}: {key} must be unique and never null, but {violation[key]!r} is not"
        )
