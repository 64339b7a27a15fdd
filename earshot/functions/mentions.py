"""Case-insensitive matching of a keyword list against a text column.

``contains`` would scan each text once per keyword. An Aho-Corasick automaton scans a whole Arrow batch
in one pass, regardless of the number of keywords. Results are sorted, deduplicated arrays.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def keywords_in(keywords: Collection[str], text_col: str = "review_text") -> Column:
    """Return the keywords that occur as substrings of the text, including inside longer words or other keywords."""
    return find_keyword_groups({keyword: [keyword] for keyword in keywords}, text_col)


def find_keyword_groups(
    groups: Mapping[str, Collection[str]], text_col: Column | str = "review_text"
) -> Column:
    """Return the names of the groups (e.g. aspects) that have at least one keyword in the text."""
    names = sorted(groups)
    group_ids_by_keyword: dict[str, list[int]] = {}
    for idx, name in enumerate(names):
        for keyword in groups[name]:
            group_ids_by_keyword.setdefault(keyword, []).append(idx)
    if not group_ids_by_keyword:
        return F.array().cast("array<string>")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for idx, keyword in enumerate(group_ids_by_keyword):
        automaton.add_word(keyword, idx)
    automaton.make_automaton()
    keyword_lengths = np.array([len(keyword) for keyword in group_ids_by_keyword])
    keyword_groups = pa.array(group_ids_by_keyword.values())
    group_names = pa.array(names)

    @F.arrow_udf("array<string>")
    def match_groups(texts: pa.Array) -> pa.Array:
        lower_texts = [
            text.lower() for text in texts.fill_null("").to_numpy(zero_copy_only=False)
        ]
        text_starts = np.cumsum([0, *map(len, lower_texts)])
        match_ends, keyword_ids = (
            np.array(list(automaton.iter("".join(lower_texts))), dtype=np.int64)
            .reshape(-1, 2)
            .T
        )
        row_ids = np.searchsorted(text_starts, match_ends, side="right") - 1
        is_within_row = (
            match_ends - keyword_lengths[keyword_ids] + 1 >= text_starts[row_ids]
        )

        matched_groups = keyword_groups.take(keyword_ids[is_within_row])
        row_ids = row_ids[is_within_row][
            pc.list_parent_indices(matched_groups).to_numpy()
        ]
        row_ids, group_ids = np.divmod(
            np.unique(row_ids * len(names) + matched_groups.flatten().to_numpy()),
            len(names),
        )
        offsets = np.searchsorted(row_ids, np.arange(len(text_starts))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, group_names.take(group_ids))

    return match_groups(text_col)
