"""Branch-and-bound top-k inner product search over candidates stored in columnar layout.

Scores are accumulated one block of dimensions at a time. After each block, a candidate is pruned if
its Cauchy-Schwarz upper bound is too low to reach the query's top k; see de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data" (2002).

Queries with many remaining candidates share one dense matrix product per block. Once a query has
few left, they are compacted into a sparse list of pairs, and only their values are read afterwards.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, prod
from typing import NamedTuple

import numpy as np

from studwork.llm.arrays import enumerate_runs

# Cumulative fractions of the dimensions after which the upper bounds are checked.
STEP_END_FRACTIONS = (1 / 4, 1 / 2, 3 / 4, 7 / 8, 1)
# Score one tile of queries against one strip of candidates at a time to keep scores in CPU cache.
TILE_QUERIES = 128
FIRST_STRIP, WIDEST_STRIP = 32, 2048
# Gathering one pair's values costs about as much as this many pairs in a matrix product.
GATHER_COST = 64
# Safety factor that keeps floating-point rounding from underestimating a norm.
NORM_MARGIN = 1 + 1e-9


class Pairs(NamedTuple):
    """Parallel arrays of query indices, candidate indices and scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls, score_dtype: np.dtype) -> "Pairs":
        """Return an empty set of pairs."""
        return cls(np.empty(0, int), np.empty(0, int), np.empty(0, score_dtype))

    def take(self, indexer: np.ndarray) -> "Pairs":
        """Select pairs by index array or boolean mask."""
        return Pairs(*(values[indexer] for values in self))

    def followed_by(self, other: "Pairs") -> "Pairs":
        """Concatenate these pairs with ``other``."""
        return Pairs(*map(np.concatenate, zip(self, other)))


class VerticalBlock:
    """Candidate vectors in columnar layout, with dimensions sorted by descending norm.

    Vectors and queries must be integer-valued and share the dtype from ``select_exact_dtype``.
    """

    def __init__(self, vectors: np.ndarray):
        dim_order = np.argsort(-_column_norms(vectors), kind="stable")
        ends = sorted(
            {ceil(fraction * len(dim_order)) for fraction in STEP_END_FRACTIONS}
        )
        self._steps = [
            (dim_order[start:end], dim_order[end:])
            for start, end in pairwise([0, *ends])
        ]
        self._size, self._columns = len(vectors), self._laid_out(vectors, sign=1)

    def best(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield each query's top ``k`` pairs, tile by tile. Ties go to the lower candidate index.

        ``excluded`` holds the candidate index to exclude for each query, or -1 for none.
        """
        for start in range(0, len(queries), TILE_QUERIES):
            tile = slice(start, start + TILE_QUERIES)
            pairs = self._best_of_tile(queries[tile], k, excluded[tile])
            yield pairs._replace(query=pairs.query + start)

    def _laid_out(self, vectors: np.ndarray, sign: int) -> list[np.ndarray]:
        """Build each step's block: a row per dimension, then the current and prior residual norms.

        The product of a query block and a candidate block adds the step's partial inner product,
        adds a bound for the remaining dimensions, and subtracts the previous step's bound. A prefix
        sum over the steps is therefore an upper bound, and the full sum is the exact score.
        """
        blocks = []
        prev_residual = np.zeros(len(vectors), vectors.dtype)
        for dims, remaining_dims in self._steps:
            residual = np.array(
                [*map(int, _column_norms(vectors.T[remaining_dims]))], vectors.dtype
            )
            blocks.append(np.vstack([vectors.T[dims], residual, sign * prev_residual]))
            prev_residual = residual
        return blocks

    def _best_of_tile(self, queries: np.ndarray, k: int, excluded: np.ndarray) -> Pairs:
        """Return a tile's top-k pairs. Strips start narrow to raise pruning thresholds early."""
        weights = self._laid_out(queries, sign=-1)
        # The first strip is not pruned. It either gives every query k pairs or is the only strip.
        scanned = max(FIRST_STRIP, k + 1)
        scores = sum(
            block.T @ columns[:, :scanned]
            for block, columns in zip(weights, self._columns)
        )
        top_k = _top_k_pairs(
            Pairs(*np.indices(scores.shape).reshape(2, -1), scores.ravel()), k, excluded
        )
        while scanned < self._size:
            strip = slice(scanned, min(2 * scanned, scanned + WIDEST_STRIP, self._size))
            thresholds = top_k.score[k - 1 :: k] + 1
            top_k = _top_k_pairs(
                top_k.followed_by(self._reaching(thresholds, weights, strip)),
                k,
                excluded,
            )
            scanned = strip.stop
        return top_k

    def _reaching(
        self, thresholds: np.ndarray, weights: list[np.ndarray], strip: slice
    ) -> Pairs:
        """Return a strip's pairs that meet their query's threshold, by candidate within a query."""
        width = strip.stop - strip.start
        pairs = Pairs.none(thresholds.dtype)
        dense_ids = np.arange(len(thresholds))
        bounds = np.zeros((len(thresholds), width), thresholds.dtype)
        for query_block, columns in zip(weights, self._columns):
            pairs = _with_products(pairs, query_block, columns)
            pairs = pairs.take(pairs.score >= thresholds[pairs.query])

            bounds += query_block[:, dense_ids].T @ columns[:, strip]
            unpruned = bounds >= thresholds[dense_ids, None]
            sparse_limit = width if query_block is weights[-1] else width // GATHER_COST
            is_sparse = unpruned.sum(axis=1, dtype=np.uint16) <= sparse_limit
            if is_sparse.any():
                rows, offsets = np.divmod(np.flatnonzero(unpruned[is_sparse]), width)
                rows = np.flatnonzero(is_sparse)[rows]
                new_pairs = Pairs(
                    dense_ids[rows], offsets + strip.start, bounds[rows, offsets]
                )
                pairs = pairs.followed_by(new_pairs)
                dense_ids = dense_ids[~is_sparse]
                bounds = bounds[~is_sparse]
        return pairs


def select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents all score bounds and their terms exactly."""
    max_bound = prod(
        _column_norms(vectors.T).max() + 1 for vectors in (queries, candidates)
    )
    limits = {np.float32: 2**22, np.float64: 2**51, np.int64: 2**61}
    return next((dtype for dtype, limit in limits.items() if max_bound < limit), object)


def _with_products(pairs: Pairs, weights: np.ndarray, columns: np.ndarray) -> Pairs:
    products = weights.take(pairs.query, axis=1) * columns.take(pairs.candidate, axis=1)
    return pairs._replace(score=pairs.score + products.sum(axis=0))


def _top_k_pairs(pairs: Pairs, k: int, excluded: np.ndarray) -> Pairs:
    """Return each query's top ``k`` pairs, stably sorted by query and then descending score."""
    pairs = pairs.take(pairs.candidate != excluded[pairs.query])
    order = np.argsort(-pairs.score, kind="stable")
    order = order[np.argsort(pairs.query[order].astype(np.uint16), kind="stable")]
    _, ranks = enumerate_runs(np.bincount(pairs.query))
    return pairs.take(order[ranks < k])


def _column_norms(columns: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each column, rounded up to an integer."""
    squared_norms = np.einsum(
        "ij,ij->j", columns, columns, dtype=float, casting="unsafe"
    )
    return np.ceil(np.sqrt(squared_norms) * NORM_MARGIN)
