"""Tokenisation, bigrams, sentence splitting and display formatting for text columns."""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.literals import FEW_ENTRIES, sql_string, format_sql_strings

SPACE = r"\p{IsWhite_Space}"

# Punctuation that delimits words, in addition to whitespace.
SEPARATORS = '?!,;:()[]{}"…—@#$%&*<>|'

_DELIMITERS = SPACE + re.escape(SEPARATORS)
# English contraction suffixes to strip from words.
_CONTRACTION = r"(?:n't|'(?:s|m|d|re|ve|ll))(?![\p{L}\p{N}])"
_CANNOT = rf"cannot(?<![^{_DELIMITERS}]cannot)(?=\.*+(?![^{_DELIMITERS}]))"
# Consumes one token, and captures its letters if it is three or more letters followed by optional full stops.
_WORD = rf"(\p{{L}}{{3,}}+)\.*+(?: |[{_DELIMITERS}]|\z)|[^{_DELIMITERS}]++ ?"


def words(stop_words: Collection[str], text: str = "review_text") -> Column:
    """Tokenise text into lower-cased words of three or more letters, preserving order and removing stop words."""
    normalised_sql = f"""
        CASE WHEN contains({text}, "'") THEN regexp_replace(lower({text}), {sql_string(_CONTRACTION)}, ' ')
             ELSE lower({text}) END"""
    expanded_sql = f"regexp_replace({normalised_sql}, {sql_string(_CANNOT)}, 'can not')"
    tokens_sql = f"regexp_extract_all({expanded_sql}, {sql_string(_WORD)}, 1)"
    excluded_words = {"", *stop_words}
    if len(excluded_words) <= FEW_ENTRIES:
        return F.expr(
            f"filter({tokens_sql}, word -> word NOT IN ({format_sql_strings(sorted(excluded_words))}))"
        )

    @F.arrow_udf("array<string>")
    def remove_stop_words(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode()
        vocab_mask = np.array(
            [word not in excluded_words for word in encoded.dictionary.to_pylist()],
            bool,
        )
        keep_mask = vocab_mask[encoded.indices.to_numpy()]
        offsets = (
            pc.list_parent_indices(token_lists)
            .to_numpy()[keep_mask]
            .searchsorted(np.arange(len(token_lists) + 1))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            token_lists.flatten().filter(keep_mask),
            mask=token_lists.is_null(),
        )

    return remove_stop_words(F.expr(tokens_sql))


def bigrams(tokens: str = "tokens") -> Column:
    """Return the space-joined bigrams of a token array column."""
    return F.expr(
        f"transform(slice({tokens}, 2, size({tokens})), (word, i) -> {tokens}[i] || ' ' || word)"
    )


def sentences(text: str = "review_text") -> Column:
    """Split text into sentences on whitespace that follows '.', '!' or '?'."""
    return F.split(text, f"{SPACE}(?<=[.!?]{SPACE}){SPACE}*")


def preview(text: str, length: int) -> Column:
    """Truncate text to ``length`` characters, appending '...' if it was longer."""
    return F.concat(
        F.substring(text, 1, length),
        F.when(F.length(text) > length, "...").otherwise(""),
    )


def capitalise_first(text: str) -> Column:
    """Upper-case the first character and leave the rest unchanged."""
    return F.expr(f"upper(left({text}, 1)) || substring({text}, 2)")


def remove_years(text: str, years: Collection[int]) -> Column:
    """Remove the given years and their surrounding whitespace from the text."""
    return F.regexp_replace(
        text, f"{SPACE}*(?:{'|'.join(map(str, years))}){SPACE}*", ""
    )
