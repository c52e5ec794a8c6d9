"""Best-fit decreasing bin packing over a histogram of lengths.

A segment tree over remaining capacities finds the best-fitting open bin, as in Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). Pieces of equal length are interchangeable, as are
bins with equal free space, so one search places a whole run of pieces with the same result as one
search per piece. The plan's size therefore depends on the capacity, not on the number of pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive bins, starting at ``first_bin``.

    Covers ranks ``first_rank`` to ``end_rank`` (exclusive). Each bin receives ``per_bin`` pieces,
    starting at offset ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space.

    Each segment tree node stores the maximum free space of any bin in its subtree.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if no bin has enough."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def put(self, free_space: int, bins: range) -> None:
        """Add a range of bins with the given free space."""
        self._runs[free_space].append(bins)
        self._refresh(free_space)

    def take(self, free_space: int, max_bins: int) -> range:
        """Remove and return a range of 1 to ``max_bins`` bins with the given free space."""
        bins = self._runs[free_space].pop()
        if remaining_bins := bins[max_bins:]:
            self._runs[free_space].append(remaining_bins)
        self._refresh(free_space)
        return bins[:max_bins]

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Place ``counts[length]`` pieces of each length from 1 to ``capacity``, longest first.

    Each length adds at most two bin ranges, and a range filled with as many pieces as fit loses
    over half of its free space, so there are O(capacity * log(capacity)) placements.
    """
    open_bins, num_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while num_remaining := counts[length] - num_placed:
            free_space = open_bins.tightest(length) or capacity
            # A bin remains the best fit after receiving a piece, as long as another one fits.
            per_bin = min(free_space // length, num_remaining)
            if free_space < capacity:
                bins = open_bins.take(free_space, num_remaining // per_bin)
            else:
                bins = range(num_bins, num_bins + num_remaining // per_bin)
                num_bins = bins.stop
            end_rank = num_placed + per_bin * len(bins)
            yield Placement(
                length, num_placed, end_rank, bins.start, per_bin, capacity - free_space
            )
            open_bins.put(free_space - per_bin * length, bins)
            num_placed = end_rank
