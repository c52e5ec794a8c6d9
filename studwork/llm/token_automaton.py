"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with a single state that loops on every byte. Each merge of ``left`` and ``right``
then adds a gadget: an arc (transition) for the merged token across every path ``left, right``, and
a copy of the target state of ``left`` without the arc for ``right``. Each word matches the labels
of exactly one path, and that path is its encoding, so encoding never consults the merge list.

All arcs for a token lead to the same state, so the transition table stores one target per token
and one bit per state and token class, which is set where the arc is missing.
"""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from studwork.llm.arrays import get_bytes_and_offsets

START_STATE = 0
NO_TOKEN = -1
WORD_END = 256
NUM_SYMBOLS = 257
# Below this many remaining words, vectorized operations are slower than a loop over the same table.
SMALL_BATCH_WORDS = 24


class Merge(NamedTuple):
    """A BPE merge rule: two adjacent tokens and the token that replaces them."""

    left: int
    right: int
    merged: int


@dataclass
class TokenAutomaton:
    """The DFA's lookup tables. Tables indexed by token have a final entry for ``NO_TOKEN``."""

    labels: pa.Array
    target: np.ndarray
    token_class: np.ndarray
    deflated_missing_arcs: bytes
    # A byte trie of the labels supplies candidate arcs. Edge i is keyed by
    # ``node * NUM_SYMBOLS + byte`` and leads to node i + 1.
    trie_edges: pd.Index
    longest_at_node: np.ndarray
    next_shorter: np.ndarray

    @cached_property
    def _missing_arcs(self) -> np.ndarray:
        table = np.frombuffer(zlib.decompress(self.deflated_missing_arcs), np.uint8)
        return table.reshape(self.target.max() + 1, -1)

    @cached_property
    def _label_length(self) -> np.ndarray:
        return np.diff(get_bytes_and_offsets(self.labels)[1])

    def has_arc(self, prev_token, token):
        """Return whether ``token`` has an arc from the state after ``prev_token``. Accepts arrays."""
        column = self.token_class[token]
        return (
            self._missing_arcs[self.target[prev_token], column >> 3] >> (column & 7) & 1
            == 0
        )

    def spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens' labels as bytes and offsets. Unknown tokens have an empty label."""
        unknown_id = len(self.labels) - 1
        tokens = np.where(tokens < 0, unknown_id, np.minimum(tokens, unknown_id))
        return get_bytes_and_offsets(self.labels.take(tokens))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids. Words must be non-empty."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], WORD_END)
        offsets = offsets + np.arange(len(offsets))
        outgoing = self._find_paths(
            self._longest_labels(symbols), offsets[:-1], offsets[1:] - 1
        )
        token_starts = np.flatnonzero(outgoing != NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, offsets), outgoing[token_starts]
        )

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching token that starts at each position."""
        deepest_nodes = np.zeros(len(symbols), np.int32)
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self.trie_edges.get_indexer(
                    nodes * NUM_SYMBOLS + symbols[depth:][positions]
                )
                + 1
            )
            matching = np.flatnonzero(nodes)
            positions = positions[matching]
            nodes = nodes[matching]
            depth = depth + 1
            deepest_nodes[positions] = nodes
        return self.longest_at_node[deepest_nodes]

    def _find_paths(
        self, longest_match: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the outgoing token at each position on a word's path, vectorized across words.

        Matching labels are tried from longest to shortest, backtracking when none has an arc.
        Each prefix also has a unique path, so no position is entered twice and the work is linear.
        """
        outgoing, incoming = np.full((2, len(longest_match)), NO_TOKEN, np.int32)
        token = longest_match[pos]
        while len(pos) >= SMALL_BATCH_WORDS:
            prev_token = incoming[pos]
            must_backtrack = token == NO_TOKEN
            can_advance = ~must_backtrack & self.has_arc(prev_token, token)
            token = np.where(must_backtrack, prev_token, token)
            length = self._label_length[token]
            pos = pos - length * must_backtrack
            outgoing[pos] = np.where(can_advance, token, NO_TOKEN)
            pos += length * can_advance
            incoming[pos[can_advance]] = token[can_advance]
            token = np.where(can_advance, longest_match[pos], self.next_shorter[token])
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            ends = ends[active]
            token = token[active]
        for word_state in zip(pos, ends, token):
            self._finish_path(*word_state, longest_match, outgoing, incoming)
        return outgoing

    def _finish_path(
        self, pos: int, end: int, token: int, longest_match, outgoing, incoming
    ) -> None:
        while pos < end:
            if token == NO_TOKEN:
                token = incoming[pos]
                pos -= self._label_length[token]
                outgoing[pos], token = NO_TOKEN, self.next_shorter[token]
            elif self.has_arc(incoming[pos], token):
                outgoing[pos] = token
                pos += self._label_length[token]
                incoming[pos], token = token, longest_match[pos]
            else:
                token = self.next_shorter[token]


class _AutomatonBuilder:
    """Incremental DFA builder. Gadget ``n`` adds state ``n`` and token class ``n``.

    The new state copies its parent, minus the arcs of that class and any later derived from it.
    """

    def __init__(self, vocab_size: int):
        self.target = [START_STATE] * (vocab_size + 1)
        self.token_class = [0] * (vocab_size + 1)
        self.state_copies: list[list[int]] = [[]]
        self.class_parent = [0]

    def add(self, merge: Merge) -> None:
        left, right, merged = merge
        gadget_id = len(self.state_copies)
        self.target[merged] = self.target[right]
        self.state_copies[self.target[left]].append(gadget_id)
        self.state_copies.append([])
        self.target[left] = gadget_id
        self.class_parent.append(self.token_class[right])
        self.token_class[right] = gadget_id
        # The merged token has the same source states as ``left``. If ``left`` equals ``right``,
        # these exclude the new state, so a run of identical tokens merges from left to right.
        self.token_class[merged] = self.token_class[left]

    def class_columns(self) -> tuple[list[int], list[int]]:
        """Return each class's first table column and its column count, including derived classes."""
        class_ids = range(len(self.class_parent))
        used_classes = set(self.token_class)
        own_width = [int(class_id in used_classes) for class_id in class_ids]
        width = own_width.copy()
        first_column = [0] * len(own_width)
        next_column = own_width.copy()
        for class_id in class_ids[:0:-1]:
            width[self.class_parent[class_id]] += width[class_id]
        for class_id in class_ids[1:]:
            parent = self.class_parent[class_id]
            first_column[class_id] = next_column[parent]
            next_column[parent] += width[class_id]
            next_column[class_id] += first_column[class_id]
        return first_column, width

    def tabulate(self) -> tuple[np.ndarray, np.ndarray, bytes, set[int]]:
        """Return each token's row and column, the compressed table, and gadgets matching no path."""
        first_column, width = self.class_columns()
        reachable = set(self.target)
        state_to_row = {}
        unused_gadgets = set()
        compressor = zlib.compressobj(1)
        table = bytearray()
        stack = [(START_STATE, 0)]
        while stack:
            state, missing_mask = stack.pop()
            if state in reachable:
                state_to_row[state] = len(state_to_row)
                table += compressor.compress(
                    missing_mask.to_bytes(width[0] // 8 + 1, "little")
                )
            for child in self.state_copies[state]:
                removed_mask = (1 << width[child]) - 1 << first_column[child]
                if missing_mask & removed_mask:
                    unused_gadgets.add(child)
                stack.append((child, missing_mask | removed_mask))
        rows = np.array([state_to_row[state] for state in self.target], np.int32)
        columns = np.array(first_column, np.int32)[self.token_class]
        return rows, columns, bytes(table + compressor.flush()), unused_gadgets


def compile_merges(
    labels: Sequence[bytes], alphabet: Collection[int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the DFA from merges in priority order, starting from the ``alphabet`` tokens.

    As in any trained merge list, each merge must combine two existing tokens into a new one.
    """
    builder = _AutomatonBuilder(len(labels))
    known_tokens = set(alphabet)
    for merge in merges:
        if (
            merge.left not in known_tokens
            or merge.right not in known_tokens
            or merge.merged in known_tokens
        ):
            raise ValueError(f"{merge} does not make a new token of two earlier ones")
        known_tokens.add(merge.merged)
        builder.add(merge)
    target, token_class, table, unused_gadgets = builder.tabulate()

    reachable_tokens = set(alphabet)
    for gadget_id, (left, right, merged) in enumerate(merges, 1):
        if (
            gadget_id not in unused_gadgets
            and left in reachable_tokens
            and right in reachable_tokens
        ):
            reachable_tokens.add(merged)
    label_array = pa.array([*labels, b""], pa.large_binary())
    return TokenAutomaton(
        label_array,
        target,
        token_class,
        table,
        *_build_label_trie(labels, reachable_tokens),
    )


def _build_label_trie(
    labels: Sequence[bytes], tokens: Collection[int]
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the trie edges, each node's longest token, and each token's longest proper prefix."""
    edges: dict[int, int] = {}
    longest_at_node = [NO_TOKEN]
    next_shorter = np.full(len(labels) + 1, NO_TOKEN, np.int32)
    for token in sorted(tokens, key=labels.__getitem__):
        node = 0
        for byte in labels[token]:
            parent = node
            node = edges.setdefault(node * NUM_SYMBOLS + byte, len(longest_at_node))
            if node == len(longest_at_node):
                longest_at_node.append(longest_at_node[parent])
        next_shorter[token], longest_at_node[node] = longest_at_node[node], token
    return (
        pd.Index(list(edges), dtype=np.int64),
        np.array(longest_at_node, np.int32),
        next_shorter,
    )
