"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, SIGIR 2011), for a batch of queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earshot.llm.batches import counts_to_run_ids, concat_ranges, find_run_starts

BLOCK_SIZE = 512

# Terms that occur in more than 1 / DENSE_SHARE of the examples have their postings stored as a dense row.
DENSE_SHARE = 24

# The cells of one block that match query terms, as parallel arrays of cell index, query row and query weight.
_Visit = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """``count`` sparse vectors in coordinate (COO) format: each entry's ``row``, ``term`` and positive ``weight``."""

    count: int
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Hits(NamedTuple):
    """Search results as parallel arrays of query ``row``, matched ``example`` and their dot ``product``."""

    row: np.ndarray
    example: np.ndarray
    product: np.ndarray


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example. A cell is one term's postings within one block of consecutive examples."""

    places: np.ndarray
    weights: np.ndarray
    cell_offsets: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray
    term_offsets: np.ndarray
    dense_rows: np.ndarray
    dense_blocks: np.ndarray
    dense_maxima: np.ndarray

    @staticmethod
    def build(examples: Vectors, n_terms: int) -> BlockMaxIndex:
        """Index ``examples``, whose entries must be sorted by row. Pruning improves when adjacent rows are similar."""
        n_blocks = -(-examples.count // BLOCK_SIZE)
        block, position = np.divmod(examples.row.astype(np.int32), BLOCK_SIZE)
        is_dense = np.bincount(examples.term, minlength=n_terms) * DENSE_SHARE > max(
            examples.count, BLOCK_SIZE
        )
        dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1).astype(np.int32)
        dense_blocks = np.zeros(
            (n_blocks, is_dense.sum(), BLOCK_SIZE), examples.weight.dtype
        )
        dense_mask = is_dense[examples.term]
        dense_blocks[
            block[dense_mask],
            dense_rows[examples.term[dense_mask]],
            position[dense_mask],
        ] = examples.weight[dense_mask]

        order = np.flatnonzero(~dense_mask)[
            np.argsort(examples.term[~dense_mask], kind="stable")
        ]
        block = block[order]
        terms = examples.term[order]
        weights = examples.weight[order]
        cell_starts = find_run_starts(terms, block)
        return BlockMaxIndex(
            position[order].astype(np.min_scalar_type(BLOCK_SIZE)),
            weights,
            np.append(cell_starts, len(order)),
            block[cell_starts].astype(np.min_scalar_type(n_blocks)),
            np.maximum.reduceat(weights, cell_starts),
            terms[cell_starts].searchsorted(np.arange(n_terms + 1)),
            dense_rows,
            dense_blocks,
            dense_blocks.max(axis=2).T,
        )

    def nearest(self, queries: Vectors, k: int) -> Hits:
        """Return each query's top ``k`` examples by positive dot product, best first; ties go to the lower index.

        The cell maxima give an upper bound on a query's score in each block. Each query first scores the block with
        its highest bound. Other blocks are scored only if their bound reaches the query's current top-k threshold.
        """
        n_blocks = len(self.dense_blocks)
        is_dense = self.dense_rows[queries.term] >= 0
        dense_queries = np.zeros((queries.count, len(self.dense_maxima)))
        dense_queries[
            queries.row[is_dense], self.dense_rows[queries.term[is_dense]]
        ] = queries.weight[is_dense]
        cells_by_block = self._visits(queries)
        bounds = dense_queries @ self.dense_maxima
        for block, (cells, rows, query_weights) in enumerate(cells_by_block):
            bounds[:, block] += np.bincount(
                rows, query_weights * self.cell_maxima[cells], queries.count
            )

        top_hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        thresholds = np.zeros(queries.count)
        best_block = bounds.argmax(axis=1) if n_blocks else None
        for is_first_pass in (True, False):
            candidates = [top_hits]
            for block in range(n_blocks):
                in_pass = (best_block == block) == is_first_pass
                if (
                    active := in_pass
                    & (bounds[:, block] >= thresholds)
                    & (bounds[:, block] > 0)
                ).any():
                    scores = self._products(
                        block, active, dense_queries, cells_by_block[block]
                    )
                    kth_score = np.partition(scores, -min(k, BLOCK_SIZE), axis=1)[
                        :, -min(k, BLOCK_SIZE)
                    ]
                    thresholds[active] = np.maximum(
                        thresholds[active], kth_score * (k <= BLOCK_SIZE)
                    )
                    row, position = np.nonzero(
                        (scores >= thresholds[active, None]) & (scores > 0)
                    )
                    candidates.append(
                        Hits(
                            np.flatnonzero(active)[row],
                            block * BLOCK_SIZE + position,
                            scores[row, position],
                        )
                    )
            top_hits = _top_k_hits(Hits(*map(np.concatenate, zip(*candidates))), k)
        return top_hits

    def _visits(self, queries: Vectors) -> list[_Visit]:
        cell_counts = (
            self.term_offsets[queries.term + 1] - self.term_offsets[queries.term]
        )
        cells = concat_ranges(self.term_offsets[queries.term], cell_counts)
        entries = counts_to_run_ids(cell_counts)
        order = np.argsort(blocks := self.cell_blocks[cells], kind="stable")
        block_ends = np.cumsum(np.bincount(blocks, minlength=len(self.dense_blocks)))
        entries = entries[order]
        columns = (
            cells[order],
            queries.row[entries],
            queries.weight.astype(np.float64)[entries],
        )
        return list(zip(*(np.split(column, block_ends)[:-1] for column in columns)))

    def _products(
        self,
        block: int,
        active: np.ndarray,
        dense_queries: np.ndarray,
        block_cells: _Visit,
    ) -> np.ndarray:
        """Compute the dot products of the ``active`` queries with every example in a block."""
        present_terms = np.flatnonzero(self.dense_maxima[:, block])
        dense_scores = dense_queries[active].take(
            present_terms, axis=1
        ) @ self.dense_blocks[block, present_terms].astype(np.float64)
        active_indices = np.flatnonzero(active[block_cells[1]])
        cells, rows, query_weights = (column[active_indices] for column in block_cells)
        sizes = self.cell_offsets[cells + 1] - self.cell_offsets[cells]
        postings = concat_ranges(self.cell_offsets[cells], sizes)
        flat_indices = (
            np.repeat((np.cumsum(active) - 1)[rows] * BLOCK_SIZE, sizes)
            + self.places[postings]
        )
        sparse_scores = np.bincount(
            flat_indices,
            np.repeat(query_weights, sizes) * self.weights[postings],
            dense_scores.size,
        )
        return dense_scores + sparse_scores.reshape(dense_scores.shape)


def _top_k_hits(hits: Hits, k: int) -> Hits:
    order = np.lexsort((hits.example, -hits.product, hits.row))
    order = order[concat_ranges(0, np.bincount(hits.row)) < k]
    return Hits(*(column[order] for column in hits))
