"""The Arrow steps of the Jaccard join: shingle sets, probing a token group, and thinning out links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from earshot.llm.batches import (
    slice_batches,
    to_list_array,
    counts_to_offsets,
    counts_to_run_ids,
    find_run_starts,
)
from earshot.llm.words import WHITE_SPACE_TRANSLATION, Words, mix64

COLUMNS_PER_PRODUCT = 2_048

_LINKS_SCHEMA = "node long, parent long"
_NO_LINKS = np.empty((2, 0), np.int64)


def meets_jaccard_threshold(overlap, one_size, other_size, percent: int):
    """Whether the Jaccard similarity reaches ``percent``, in whole numbers; for arrays and columns alike."""
    return 100 * overlap >= percent * (one_size + other_size - overlap)


def shingle_texts(texts: DataFrame, size: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` by its number ``n`` of distinct shingles, their digest (``high``, ``low``) and ``tokens``.

    Tokens are the 64-bit hashes of the shingles, as far as they lie in the lowest ``share`` of all hashes.
    """
    highest = min(int(share * 2**64), 2**64 - 1) - 2**63

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens, text = _distinct_shingles(
                Words(batch["text"], WHITE_SPACE_TRANSLATION), size
            )
            counts = np.bincount(text, minlength=len(batch))
            high, low = (
                np.diff(counts_to_offsets(terms)[counts_to_offsets(counts)])
                for terms in (tokens, mix64(tokens.view(np.uint64)).view(np.int64))
            )
            wanted = tokens <= highest
            listed = to_list_array(
                tokens[wanted], np.bincount(text[wanted], minlength=len(batch))
            )
            others = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                {**others, "n": counts, "high": high, "low": low, "tokens": listed}
            )

    added = StructType.fromDDL("n long, high long, low long, tokens array<long>")
    return texts.mapInArrow(shingle, StructType([*texts.drop("text").schema, *added]))


def contract_links(links: DataFrame) -> DataFrame:
    """Replace the links of each partition by links from each ``node`` to the lowest that it reaches there."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_local_components(
            [
                np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
                for batch in batches
            ]
        )

    return links.mapInArrow(contract, _LINKS_SCHEMA)


def probe_groups(tiles: DataFrame, percent: int) -> DataFrame:
    """Links between each row's ``queries`` and the ``members`` of a group with the sorted token ``union``.

    Only enough links to connect the same documents are returned, each from a ``node`` to a lower ``parent``.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_local_components(
                [
                    _find_similar_pairs(
                        _TokenSets(queries.values),
                        _TokenSets(members.values),
                        union.values.to_numpy(),
                        percent,
                    )
                    for queries, members, union in zip(*batch.columns)
                ]
            )

    return tiles.select("queries", "members", "union").mapInArrow(probe, _LINKS_SCHEMA)


def _distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = words.left >= size
    starts[words.offsets[:-1][words.counts > 0]] = True
    tokens = words.grams(size)[starts]
    text = words.text[starts]
    for first, end in pairwise([*find_run_starts(text).tolist(), len(text)]):
        tokens[first:end].sort()
    distinct = find_run_starts(tokens, text)
    return tokens[distinct], text[distinct]


class _TokenSets:
    """Documents as flat arrays: ``ids`` and ``sizes``, and all ``tokens`` with the ``owner`` of each."""

    def __init__(self, documents: pa.StructArray):
        ids, sizes, tokens = documents.flatten()
        self.ids = ids.to_numpy()
        self.sizes = sizes.to_numpy()
        self.tokens = tokens.flatten().to_numpy()
        self.owner = counts_to_run_ids(tokens.value_lengths().to_numpy())


def _find_similar_pairs(
    queries: _TokenSets, members: _TokenSets, union: np.ndarray, percent: int
) -> np.ndarray:
    column = np.minimum(union.searchsorted(queries.tokens), len(union) - 1)
    in_union = union[column] == queries.tokens
    bound = np.bincount(queries.owner[in_union], minlength=len(queries.ids))
    qualifies = meets_jaccard_threshold(
        bound, queries.sizes, np.maximum(members.sizes.min(), bound), percent
    )
    if not qualifies.any():
        return _NO_LINKS

    cells = in_union & qualifies[queries.owner]
    row = (np.cumsum(qualifies) - 1)[queries.owner[cells]]
    member_column = union.searchsorted(members.tokens)
    overlap = np.zeros((qualifies.sum(), len(members.ids)), np.int64)
    for asked, held in zip(
        _iter_incidence_blocks(row, column[cells], len(overlap), len(union)),
        _iter_incidence_blocks(
            members.owner, member_column, len(members.ids), len(union)
        ),
    ):
        overlap += (asked @ held.T).astype(np.int64)
    linked = meets_jaccard_threshold(
        overlap, queries.sizes[qualifies, None], members.sizes, percent
    )

    # Every query is tied to its first partner. That partner stands in for it towards all the query's others.
    asking = np.flatnonzero(linked.any(axis=1))
    first = linked[asking].argmax(axis=1)
    order = np.argsort(first)
    runs = find_run_starts(first[order])
    run, other = np.nonzero(np.logical_or.reduceat(linked[asking[order]], runs))
    ends = np.append(queries.ids[qualifies][asking], members.ids[other])
    return np.stack([ends, members.ids[np.append(first, first[order][runs][run])]])


def _iter_incidence_blocks(
    row: np.ndarray, column: np.ndarray, rows: int, columns: int
) -> Iterator[np.ndarray]:
    """A matrix with ones in the given cells, a few columns at a time."""
    order = np.argsort(column)
    row, column = row[order], column[order]
    for first in range(0, columns, COLUMNS_PER_PRODUCT):
        cells = slice(*column.searchsorted([first, first + COLUMNS_PER_PRODUCT]))
        block = np.zeros((rows, min(COLUMNS_PER_PRODUCT, columns - first)), np.float32)
        block[row[cells], column[cells] - first] = 1
        yield block


def _find_local_components(links: list[np.ndarray]) -> pa.RecordBatch:
    """Connected components of links given as two rows of ids, by hooking roots and jumping pointers."""
    ids, ends = np.unique(
        np.concatenate([_NO_LINKS, *links], axis=1), return_inverse=True
    )
    ends = ends.reshape(2, ends.size // 2)
    root = np.arange(len(ids))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(above := root[root], root):
            root = above
        ends = root[ends]
    moved = ids[root] != ids
    return pa.record_batch({"node": ids[moved], "parent": ids[root][moved]})
