"""Match text against a list of regular expressions of any size.

Patterns passed as a DataFrame are never collected. Their required fragments are matched with a keyword join, and each
text is then tested against only its few candidate patterns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.patterns import (
    verify_candidates,
    build_fragment_index,
    add_sentinel,
    patterns_in,
)
from earshot.operators.keyword_joins import match_keyword_groups
from earshot.sources.scratch import written

# An in-memory mapping of name to pattern, or a two-column DataFrame of unique names and their patterns.
Patterns = Mapping[str, str] | DataFrame


def match_patterns(
    df: DataFrame, patterns: Patterns, text_sql: str = "review_text"
) -> tuple[DataFrame, Column]:
    """Return the DataFrame to use downstream and a column over it with the sorted names of the matching patterns.

    ``text_sql`` is a SQL expression, and null text matches nothing. If ``patterns`` is a DataFrame, a temporary
    column is added to the result.
    """
    if not isinstance(patterns, DataFrame):
        return df, patterns_in(patterns, text_sql)
    prepared = df.withColumn("_searched", add_sentinel(F.expr(text_sql)))
    joined, candidates = match_keyword_groups(
        prepared, written(build_fragment_index(patterns)), "_searched"
    )
    output_col = f"_matched{len(df.columns)}"
    return joined.select(
        *df.columns,
        verify_candidates(F.expr(f"lower({text_sql})"), candidates).alias(output_col),
    ), F.col(output_col)
