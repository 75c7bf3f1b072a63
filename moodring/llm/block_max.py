"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks, and each term stores its maximum weight in every block where it
occurs. The dot product of a query with these maxima is an upper bound on any score in the block, so blocks whose
bound is below the k-th best score found so far are skipped without changing the result.
"""

import numpy as np

BLOCK_SIZE = 32

# Distinct term ids in ascending order, and their positive weights.
SparseVector = tuple[tuple[int, ...], tuple[float, ...]]


class BlockMaxIndex:
    """An inverted index of sparse vectors. Pruning works best when similar vectors are adjacent in the input."""

    def __init__(self, vectors: list[SparseVector], block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._n_blocks = len(vectors) // block_size + 1
        rows = np.repeat(np.arange(len(vectors)), [len(terms) for terms, _ in vectors])
        terms = np.array(
            [term for vector_terms, _ in vectors for term in vector_terms], np.int64
        )
        weights = np.array(
            [weight for _, vector_weights in vectors for weight in vector_weights],
            np.float64,
        )
        term_order = np.argsort(terms, kind="stable")
        self._rows = rows[term_order]
        self._weights = weights[term_order]

        # A cell is the part of one term's posting list that falls in one block.
        cells, starts = np.unique(
            terms[term_order] * self._n_blocks + self._rows // block_size,
            return_index=True,
        )
        self._cell_starts = starts
        self._cell_ends = np.append(starts[1:], len(rows))
        self._cell_terms, self._cell_blocks = np.divmod(cells, self._n_blocks)
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors with a positive score; ties go to the lowest index."""
        terms, weights = query
        first_cells, last_cells = (
            np.searchsorted(self._cell_terms, terms, side) for side in ("left", "right")
        )
        cells, cell_weights = _expand_ranges(first_cells, last_cells, np.array(weights))
        blocks = self._cell_blocks[cells]
        bounds = np.bincount(
            blocks, cell_weights * self._cell_maxima[cells], self._n_blocks
        )
        pending_blocks = np.argsort(-bounds)[: np.count_nonzero(bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k // self._block_size + 4
        while len(pending_blocks):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            cell_mask = block_mask[blocks]
            starts = self._cell_starts[cells[cell_mask]]
            ends = self._cell_ends[cells[cell_mask]]
            postings, posting_weights = _expand_ranges(
                starts, ends, cell_weights[cell_mask]
            )
            new_rows, inverse_indices = np.unique(
                self._rows[postings], return_inverse=True
            )
            rows = np.append(rows, new_rows)
            scores = np.append(
                scores,
                np.bincount(inverse_indices, posting_weights * self._weights[postings]),
            )
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 8 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[bounds[pending_blocks] >= scores[-1]]
        return rows, scores


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each ``[start, end)`` range into its indices, repeating the range's value for each index."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes), np.repeat(
        values, sizes
    )
