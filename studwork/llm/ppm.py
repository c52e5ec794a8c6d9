"""Byte-level prediction by partial matching (PPM), with statistics frozen after training.

An n-gram is a context of up to ``order`` bytes plus the next byte. Its key packs those bytes into a
big-endian integer prefixed with a sentinel 1 bit, so ``key >> 8`` is the key of its context.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from studwork.llm.arrays import get_bytes_and_offsets

MAX_ORDER = 6
WINDOW_BYTES = 768 << 10


def truncate_contexts(keys: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    """Return the n-gram keys with each context truncated to its last ``order`` bytes."""
    sentinel_bit = 1 << 8 * (order + 1)
    keys = keys & sentinel_bit - 1
    keys |= sentinel_bit
    return keys


def iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one n-gram key per byte in bounded windows, along with each text's offset in the window.

    Each text is left-padded with spaces to provide its initial context.
    """
    data, offsets = get_bytes_and_offsets(texts)
    pad_positions = np.repeat(offsets[:-1], order)
    padded = np.concatenate(
        [np.zeros(8, np.uint8), np.insert(data, pad_positions, ord(" "))]
    )
    is_text = np.insert(np.ones(len(data), bool), pad_positions, False)
    last_eight_bytes = np.ndarray(len(is_text), ">i8", padded, offset=1, strides=(1,))
    bytes_processed = 0
    for start in range(0, len(is_text), WINDOW_BYTES):
        window = slice(start, start + WINDOW_BYTES)
        keys = truncate_contexts(
            last_eight_bytes[window].astype(np.int64)[is_text[window]], order
        )
        yield keys, np.clip(offsets - bytes_processed, 0, len(keys))
        bytes_processed += len(keys)


class ContextTree:
    """The PPM context tree for one language, where each context's parent is one byte shorter.

    Escapes use method C (Moffat, 1990): a context's escape count is its number of distinct next
    bytes. Bytes already ruled out by a longer context are excluded when backing off to a shorter
    one. For each n-gram, ``keys`` must also contain all of its lower-order n-grams.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        nodes, contexts = pd.factorize(keys >> 8)
        self._order = order
        self._grams = pd.Index(keys)
        self._contexts = pd.Index(contexts)
        orders = np.searchsorted(1 << 8 * np.arange(2, MAX_ORDER + 2), keys, "right")
        parent_counts = counts[
            self._grams.get_indexer(truncate_contexts(keys, orders - 1))
        ] * (orders > 0)
        # The trailing entries handle unseen keys (index -1): zero count and escape probability 1.
        self._count = np.append(counts, 0)
        self._total = np.append(np.bincount(nodes, counts), 0)
        self._escape = np.append(np.bincount(nodes), 1)
        self._excluded_in_parent = np.append(np.bincount(nodes, parent_counts), 0)
        self._unseen_bytes = 256 - np.count_nonzero(orders == 0)

    def __len__(self) -> int:
        return len(self._grams)

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each full-order n-gram."""
        bits = np.zeros(len(keys))
        pending, excluded = np.arange(len(keys)), 0
        for order in range(self._order, -1, -1):
            keys = truncate_contexts(keys, order)
            nodes = self._contexts.get_indexer(keys >> 8)
            counts = self._count[self._grams.get_indexer(keys)]
            escapes = self._escape[nodes]
            denominator = self._total[nodes] - excluded + escapes
            bits[pending] += np.log2(denominator / np.where(counts, counts, escapes))
            escaped = np.flatnonzero(counts == 0)
            pending, keys = pending[escaped], keys[escaped]
            excluded = self._excluded_in_parent[nodes[escaped]]
        bits[pending] += np.log2(self._unseen_bytes)
        return bits
