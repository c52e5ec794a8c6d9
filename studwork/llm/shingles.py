"""Convert texts to weighted sets of word shingles and compute their exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from studwork.llm.arrays import enumerate_runs, list_lengths, lengths_to_offsets, mix64

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WeightedSets(NamedTuple):
    """Weighted sets stored in flat arrays. Each set's elements are unique and sorted ascending."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def masses(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.offsets[:-1])


@dataclass(frozen=True)
class ShingleConfig:
    """Settings for shingles of ``words`` lowercased, whitespace-separated words, hashed to 64 bits.

    A shingle that occurs n times has weight ``n ** repeat_power``: a power of 1 compares texts as
    multisets and 0 as sets. A text that is empty or shorter than a shingle produces one shingle.
    """

    words: int = 5
    repeat_power: float = 1.0

    def sets(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingle set of each full text."""
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        )
        words = word_lists.flatten().dictionary_encode()
        n_words = list_lengths(word_lists)
        distinct_words = words.dictionary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        pad_positions = np.repeat(lengths_to_offsets(n_words)[1:], self.words)
        hashes = np.insert(hashes[words.indices.to_numpy()], pad_positions, 0)

        rolling_hashes = np.zeros(len(hashes) - self.words + 1, np.uint64)
        for shift in range(self.words):
            rolling_hashes = (
                rolling_hashes * ODD_MULTIPLIER
                + hashes[shift : shift + len(rolling_hashes)]
            )
        n_shingles = np.maximum(n_words - self.words + 1, 1)
        text_indices, positions = enumerate_runs(n_shingles)
        shingles = mix64(
            rolling_hashes[
                lengths_to_offsets(n_words + self.words)[text_indices] + positions
            ]
        )

        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        run_starts = np.flatnonzero(
            (positions == 0) | (shingles != np.roll(shingles, 1))
        )
        weights = (
            np.diff(run_starts, append=len(shingles)).astype(float) ** self.repeat_power
        )
        return WeightedSets(
            np.searchsorted(run_starts, offsets), shingles[run_starts], weights
        )

    def similarities(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return the row-wise weighted Jaccard similarity of two text arrays."""
        dict_encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        left, right = dict_encoded.indices.to_numpy().reshape(2, -1)
        sets = self.sets(dict_encoded.dictionary)
        elements, weights = (
            np.split(values, sets.offsets[1:-1]) for values in sets[1:]
        )
        intersection = np.empty(len(left_texts))
        for row, (a, b) in enumerate(zip(left, right)):
            positions = np.searchsorted(elements[b][:-1], elements[a])
            is_shared = elements[b][positions] == elements[a]
            intersection[row] = np.minimum(weights[a], weights[b][positions])[
                is_shared
            ].sum()
        total_weights = sets.masses()
        return intersection / (
            total_weights[left] + total_weights[right] - intersection
        )
