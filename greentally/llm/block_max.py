"""Exact top-k inner product search over sparse vectors using a block-max inverted index."""

from typing import NamedTuple

import numpy as np

from greentally.llm.arrays import (
    top_k_per_row,
    slice_by_size,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)

EXAMPLES_PER_BLOCK = 64
_POSTINGS_PER_BATCH = 2**20


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, index: np.ndarray | slice) -> "Sparse":
        """Return the entries selected by `index`."""
        return Sparse(self.rows[index], self.columns[index], self.values[index])


_EMPTY_MATRIX = Sparse(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


class BlockMaxIndex:
    """An inverted index over `examples`, a matrix with `num_terms` columns and positive values.

    Examples are grouped into blocks by their highest-weighted term, and each posting list stores
    its maximum value per block. These maxima give an upper bound on the query score of any example
    in a block.
    """

    def __init__(
        self, examples: Sparse, num_terms: int, block_examples: int = EXAMPLES_PER_BLOCK
    ):
        top_terms = examples.take(
            top_k_per_row(examples.rows, examples.values, examples.columns, 1)
        )
        example_order = top_terms.rows[
            np.lexsort((top_terms.values, top_terms.columns))
        ]
        block_ids = np.zeros(examples.rows.max(initial=0) + 1, np.int64)
        block_ids[example_order] = np.arange(len(example_order)) // block_examples
        self._blocks = int(block_ids.max()) + 1

        self._postings = examples.take(
            np.lexsort((block_ids[examples.rows], examples.columns))
        )
        self._offsets = run_offsets(
            self._postings.columns, block_ids[self._postings.rows]
        )
        first_postings = self._postings.take(self._offsets[:-1])
        self._block = block_ids[first_postings.rows]
        self._maximum = np.maximum.reduceat(self._postings.values, self._offsets[:-1])
        self._term_offsets = np.searchsorted(
            first_postings.columns, np.arange(num_terms + 1)
        )

    def search(self, queries: Sparse, k: int) -> Sparse:
        """Return each query's top `k` positive inner products in descending order.

        Ties are broken by lowest example index. Result rows are queries and columns are examples.
        """
        row_offsets = run_offsets(queries.rows)
        posting_counts = np.diff(self._offsets[self._term_offsets])[queries.columns]
        query_costs = np.add.reduceat(posting_counts, row_offsets[:-1]) + self._blocks
        batch_results = (
            self._search(
                queries.take(slice(row_offsets[batch.start], row_offsets[batch.stop])),
                k,
            )
            for batch in slice_by_size(query_costs, _POSTINGS_PER_BATCH)
        )
        return _concat_sparse(_EMPTY_MATRIX, *batch_results)

    def _search(self, queries: Sparse, k: int) -> Sparse:
        """Score each query's blocks by descending upper bound until none can improve its top k."""
        query_ids, query_idx = np.unique(queries.rows, return_inverse=True)
        segment_counts = np.diff(self._term_offsets)[queries.columns]
        segments = Sparse(
            np.repeat(query_idx, segment_counts),
            concat_ranges(self._term_offsets[queries.columns], segment_counts),
            np.repeat(queries.values, segment_counts),
        )
        query_block_idx = segments.rows * self._blocks + self._block[segments.columns]
        max_contributions = segments.values * self._maximum[segments.columns]
        block_bounds = np.bincount(
            query_block_idx, max_contributions, len(query_ids) * self._blocks
        )
        block_ranks = np.argsort(
            np.argsort(-block_bounds.reshape(len(query_ids), -1))
        ).ravel()
        upper_bound = block_bounds[query_block_idx]
        rank = block_ranks[query_block_idx]

        top_k = _EMPTY_MATRIX
        thresholds = np.zeros(len(query_ids))
        start_rank = 0
        end_rank = 1
        while (
            is_candidate := (rank >= start_rank)
            & (rank < end_rank)
            & (upper_bound >= thresholds[segments.rows])
        ).any():
            top_k = _concat_sparse(top_k, self._products(segments.take(is_candidate)))
            top_k = top_k.take(
                top_k_per_row(top_k.rows, top_k.values, top_k.columns, k)
            )
            kth_best = top_k.take(positions_in_runs(top_k.rows) == k - 1)
            thresholds[kth_best.rows] = kth_best.values
            start_rank, end_rank = end_rank, 2 * end_rank
        return top_k._replace(rows=query_ids[top_k.rows])

    def _products(self, segments: Sparse) -> Sparse:
        """Compute inner products per (query, example) pair over the given posting list segments."""
        posting_counts = np.diff(self._offsets)[segments.columns]
        postings = self._postings.take(
            concat_ranges(self._offsets[segments.columns], posting_counts)
        )
        pair_keys = np.repeat(segments.rows, posting_counts) << 32 | postings.rows
        pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
        products = np.bincount(
            pair_idx, np.repeat(segments.values, posting_counts) * postings.values
        )
        return Sparse(pair_keys >> 32, pair_keys & 0xFFFFFFFF, products)


def _concat_sparse(*matrices: Sparse) -> Sparse:
    return Sparse(*map(np.concatenate, zip(*matrices)))
