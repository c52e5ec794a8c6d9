"""Weighted MinHash using the DartMinHash algorithm; see Christiani, "DartMinHash" (2020).

Each element has a (weight, rank) quadrant populated with darts: points of a Poisson process with
unit density. Dart positions are derived from hashes, so they are identical across sets. A dart hits
a set if its weight is below the element's weight in that set. Each dart is assigned to one
signature coordinate, which keeps the hit with the lowest rank, so the probability that two sets
agree in a coordinate equals their weighted Jaccard similarity. Only darts that can affect the
result are generated: for n elements with weights of about 1 or more and k coordinates, this takes
O(n + k log k) time instead of O(n k).
"""

from collections.abc import Iterator
from itertools import accumulate, count
from math import exp, factorial, log

import numpy as np

from studwork.llm.arrays import enumerate_runs, mix64
from studwork.llm.shingles import ODD_MULTIPLIER, WeightedSets

# Probability that a unit cell contains at most 0, 1, 2, ... darts.
POISSON_CDF = np.array(
    list(accumulate(exp(-1) / factorial(n_darts) for n_darts in range(18)))
)
# With k * (ln k + c) hits, the probability that any coordinate is left empty is about exp(-c).
EXTRA_HITS_PER_COORDINATE = 2


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return the fingerprint of the lowest-rank hit for each set (row) and coordinate (column)."""
    set_ids = sets.owners()
    total_weights = sets.masses()
    min_ranks = np.full((len(total_weights), size), np.inf)
    fingerprints = np.zeros((len(total_weights), size), np.uint64)
    rank_limits = size * (log(size) + EXTRA_HITS_PER_COORDINATE) / total_weights
    elements, weights = sets.elements, sets.weights
    while len(set_ids):
        for element_idx, ranks, darts in _generate_hits(
            elements, weights, rank_limits[set_ids]
        ):
            slots = set_ids[element_idx] * size + (darts % np.uint64(size)).astype(
                np.int64
            )
            np.minimum.at(min_ranks.ravel(), slots, ranks)
            min_idx = np.flatnonzero(min_ranks.ravel()[slots] == ranks)
            fingerprints.ravel()[slots[min_idx]] = darts[min_idx]
        unfinished = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[unfinished]
        elements = elements[unfinished]
        weights = weights[unfinished]
        rank_limits *= 1.5
    return fingerprints


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into one key per equal-sized LSH band, seeded by the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * ODD_MULTIPLIER + coordinates)
    return keys.view(np.int64)


def _generate_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, ranks and fingerprints of all hits below the rank limits.

    Region (v, r) starts at weight 2**v - 1 and rank 2**r - 1, and measures 2**v by 2**r.
    It is divided into 2**r columns and 2**v rows, so every cell has unit area.
    """
    weight_idx = np.arange(len(elements))
    for v in count():
        weight_idx = active_idx = weight_idx[weights[weight_idx] > 2**v - 1]
        if not len(weight_idx):
            return
        for r in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**r - 1]
            if not len(active_idx):
                break
            cell_width = 2.0 ** (v - r)
            columns = np.minimum((weights[active_idx] - (2**v - 1)) / cell_width, 2**r)
            rows = np.minimum((rank_limits[active_idx] - (2**r - 1)) * cell_width, 2**v)
            seeds = mix64(elements[active_idx] * ODD_MULTIPLIER + np.uint64(v << 8 | r))
            rect_idx, heights, darts = _darts_in_rectangles(seeds, columns, rows)
            yield active_idx[rect_idx], 2**r - 1 + heights / cell_width, darts


def _darts_in_rectangles(
    seeds: np.ndarray, widths: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rectangle index, y coordinate and fingerprint of each dart in the rectangles.

    Each rectangle is anchored at the origin of its seed's unit grid.
    """
    n_columns = np.ceil(widths).astype(np.int64)
    rect_idx, cell = enumerate_runs(n_columns * np.ceil(heights).astype(np.int64))
    row, column = np.divmod(cell, n_columns[rect_idx])
    cell_seeds = mix64(
        seeds[rect_idx] + (row << 32 | column).view(np.uint64) * ODD_MULTIPLIER
    )

    cell, dart_idx = enumerate_runs(np.searchsorted(POISSON_CDF, cell_seeds / 2.0**64))
    darts = mix64(cell_seeds[cell] + (dart_idx + 1).view(np.uint64) * ODD_MULTIPLIER)
    x = column[cell] + darts / 2.0**64
    y = row[cell] + mix64(darts) / 2.0**64
    rect_idx = rect_idx[cell]
    inside = np.flatnonzero((x < widths[rect_idx]) & (y < heights[rect_idx]))
    return rect_idx[inside], y[inside], darts[inside]
