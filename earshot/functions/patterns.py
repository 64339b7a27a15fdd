"""Case-insensitive matching of a list of regular expressions against a text column.

A pattern is evaluated only on texts that contain one of its required literal fragments. Short lists use one prefilter
per pattern. Long lists use an inverted index from fragments to patterns to find candidates in a single pass, so
neither plan size nor per-row cost grows with the list. In both cases Spark evaluates the regular expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.literals import sql_string
from earshot.functions.mentions import find_keyword_groups

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of patterns inlined in the query plan.
FEW_PATTERNS = 32

_SENTINEL = "\0"


def patterns_in(patterns: Mapping[str, str], text: str = "review_text") -> Column:
    """Return the sorted names of the patterns that match the lower-cased text; ``\\s`` matches Unicode whitespace."""
    if len(patterns) > FEW_PATTERNS:
        return _match_with_index(patterns, F.expr(f"lower({text})"))
    case_exprs = []
    for name, pattern in sorted(patterns.items()):
        # A byte-level substring prefilter rules out most texts at a fraction of the cost of the regex.
        prefilter = " OR ".join(
            f"contains(bytes, binary({sql_string(fragment)}))"
            for fragment in extract_required_fragments(pattern)
        )
        condition = (
            f"({prefilter}) AND string(bytes) RLIKE {sql_string('(?U)' + pattern)}"
        )
        case_exprs.append(f"CASE WHEN {condition} THEN {sql_string(name)} END")
    matches_sql = f"array_compact(array({', '.join([*case_exprs, 'string(NULL)'])}))"
    # The single-element array binds the lower-cased text to a lambda variable, so it is computed only once.
    return F.expr(f"transform(array(binary(lower({text}))), bytes -> {matches_sql})[0]")


def extract_required_fragments(pattern: str) -> list[str]:
    """Return literal substrings such that every match of ``pattern`` contains at least one of them.

    Only literals, groups, alternation, ``?`` and ``\\s+`` are supported. Any other syntax yields the
    empty string, which matches every text.
    """
    placeholder = "\0"
    simplified = pattern.replace(r"\s+", placeholder)
    if re.search(r"[\\\[\]{}*+.^$]|\(\?", simplified):
        return [""]
    for _ in range(simplified.count("(")):
        simplified = re.sub(r"\([^()]*\)", placeholder, simplified)
    return [
        max(re.split(rf"(?s).\?+|{placeholder}", branch), key=len)
        for branch in simplified.split("|")
    ]


def build_fragment_index(patterns: DataFrame) -> DataFrame:
    """Build an inverted index of (``candidate``, ``fragment``) rows from a DataFrame of names and patterns."""

    @F.arrow_udf("array<string>")
    def extract_fragments(regexes: pa.Array) -> pa.Array:
        return pa.array(map(_index_keys, regexes.to_pylist()), pa.list_(pa.string()))

    candidate = F.concat(patterns[0], F.lit(f"{_SENTINEL}(?U)"), patterns[1])
    return patterns.select(
        candidate.alias("candidate"),
        F.explode(extract_fragments(patterns[1])).alias("fragment"),
    )


def add_sentinel(text: Column) -> Column:
    """Prefix the text with the sentinel, so that patterns with no required fragment are always candidates."""
    return F.concat(F.lit(f"{_SENTINEL} "), text)


def verify_candidates(lower_text: Column, candidates: Column) -> Column:
    """Return the names of the ``candidates`` that match the text. Each candidate encodes its name and pattern."""

    def get_matching_names(row: Column) -> Column:
        matches = F.filter(
            row.candidates,
            lambda candidate: F.rlike(
                row.text, F.substring_index(candidate, _SENTINEL, -1)
            ),
        )
        return F.transform(
            matches, lambda candidate: F.substring_index(candidate, _SENTINEL, 1)
        )

    return F.transform(
        F.array(F.struct(lower_text.alias("text"), candidates.alias("candidates"))),
        get_matching_names,
    )[0]


def _index_keys(pattern: str) -> list[str]:
    return sorted(
        {fragment or _SENTINEL for fragment in extract_required_fragments(pattern)}
    )


def _match_with_index(patterns: Mapping[str, str], lower_text: Column) -> Column:
    index = {
        f"{name}{_SENTINEL}(?U){pattern}": _index_keys(pattern)
        for name, pattern in patterns.items()
    }
    return verify_candidates(
        lower_text, find_keyword_groups(index, add_sentinel(lower_text))
    )
