r"""Vectorized pre-tokenization of text batches for byte-level BPE.

Equivalent to matching this pattern, but finds word boundaries by comparing adjacent bytes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

OTHER, LETTER, NUMBER, WHITESPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
CODE_POINTS = 0x110000
# All letters, numbers and spaces lie in Unicode's first four planes; the gap skips the surrogates.
CLASSIFIED_RANGES = (range(0xD800), range(0xE000, 0x40000))


def build_character_classes() -> np.ndarray:
    """Classify every code point, using the Unicode version of the installed ``tokenizers``."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        for example, char_class in {"\t": WHITESPACE, "x": LETTER, "1": NUMBER}.items():
            if len(pre_tokenize(example + character)) == 1:
                return char_class
        return OTHER

    char_classes = np.full(CODE_POINTS, OTHER, np.uint8)
    for code_points in CLASSIFIED_RANGES:
        for block_start in code_points[::2048]:
            block = "".join(map(chr, range(block_start, block_start + 2048)))
            for _, (start, end) in pre_tokenize(block):
                char_classes[block_start + start : block_start + end] = classify(
                    block[end - 1]
                )
    char_classes[ord(" ")] = WHITESPACE
    return char_classes


class WordSplitter:
    """Finds word boundaries, treating each occurrence of a special token as one word."""

    def __init__(self, char_classes: np.ndarray, special_tokens: Iterable[bytes] = ()):
        self._kinds = char_classes
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets of the UTF-8 texts in ``data``, delimited by ``offsets``."""
        raw = data.tobytes()
        special_spans = self._reserved_spans(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        byte_classes = self._byte_kinds(data, raw)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
        _split_last_whitespace(data, byte_classes, is_boundary, is_word_start)
        _join_contractions(data, is_boundary, is_word_start)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _reserved_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise(offsets.tolist())
            if self._reserved and self._reserved.search(raw)
            else ()
        )
        spans = [
            match.span()
            for span in text_spans
            for match in self._reserved.finditer(raw, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        byte_classes = np.frombuffer(
            raw.translate(self._kinds[:256].tobytes()), np.uint8
        ).copy()
        indices = np.flatnonzero(data >= 0x80)
        non_ascii = data[indices]
        code_points = np.frombuffer(
            non_ascii.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_classes[indices] = self._kinds[code_points][
            np.cumsum(non_ascii >= 0xC0) - 1
        ]
        return byte_classes


def _split_last_whitespace(data, byte_classes, is_boundary, is_word_start) -> None:
    """Split off the last whitespace character before a word; attach a plain space to the word."""
    is_whitespace = byte_classes == WHITESPACE
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == ord(" "))
    is_word_start[:-2] |= is_prefix_space
    is_word_start[1:-1] &= ~is_prefix_space
    split_offsets = np.flatnonzero(is_run_end & ~is_prefix_space)
    while (is_continuation_byte := data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation_byte
    is_word_start[split_offsets] = True


def _join_contractions(data, is_boundary, is_word_start) -> None:
    """Merge a word-initial apostrophe with an English contraction suffix and end the word there."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
