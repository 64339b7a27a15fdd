"""Incremental updates and staleness checks for stored aggregates."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.operators.tallies import MEASURES, sum_measures
from earshot.operators.word_joins import WordList, fingerprint
from earshot.sources.store import Store


def add_delta_to_totals(
    store: Store,
    table: str,
    delta: DataFrame,
    key: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return the stored totals plus ``delta``, for the affected keys only. ``delta`` is read multiple times."""
    delta = delta.select(*key, *measures)
    if not store.has(table):
        return delta
    existing_totals = store.lookup(table, delta, key).select(*key, *measures)
    return existing_totals.unionByName(delta).groupBy(*key).agg(*sum_measures(measures))


def upsert_aggregates(
    store: Store,
    table: str,
    aggregates: DataFrame,
    key: Sequence[str],
    count_col: str = "reviews",
) -> None:
    """Upsert aggregates into a table, deleting rows whose ``count_col`` has dropped to zero."""
    store.merge(
        table,
        aggregates.filter(f"{count_col} > 0"),
        key,
        gone=aggregates.filter(f"{count_col} = 0"),
    )


def mark_current(store: Store, result_name: str, words: WordList = ()) -> None:
    """Record that ``result_name`` is up to date with the stored reviews and the word list ``words``."""
    store.record(f"{result_name}_basis", _compute_input_fingerprint(store, words))


def is_current(store: Store, result_name: str, words: WordList = ()) -> bool:
    """Return True if neither the stored reviews nor the word list has changed since ``mark_current``."""
    return store.note(f"{result_name}_basis") == _compute_input_fingerprint(
        store, words
    )


def _compute_input_fingerprint(store: Store, words: WordList) -> str:
    return hashlib.sha256(
        json.dumps([store.revision("cleaned_reviews"), fingerprint(words)]).encode()
    ).hexdigest()
