"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from studwork.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    list_lengths,
    lengths_to_offsets,
)
from studwork.llm.columns import chunk_rows, map_texts
from studwork.llm.token_automaton import NO_TOKEN, Merge, TokenAutomaton, compile_merges
from studwork.llm.word_split import WordSplitter, build_character_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DECODING_CHUNK_TOKENS = 1 << 18

# Bytes that represent themselves in a vocabulary; the rest map to characters starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer made of a word splitter and a DFA. Its size depends only on the vocabulary."""

    splitter: WordSplitter
    automaton: TokenAutomaton

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is encoded once."""
        data, offsets = get_bytes_and_offsets(texts)
        word_offsets = self.splitter.word_offsets(data, offsets)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        tokens = self.automaton.encode_words(words.dictionary).take(words.indices)
        token_offsets = tokens.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets.cast(pa.int32()), tokens.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        data, offsets = self.automaton.spell(
            token_ids.flatten().fill_null(NO_TOKEN).to_numpy()
        )
        byte_strings = build_binary_array(
            data, offsets[lengths_to_offsets(list_lengths(token_ids))]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def with_token_ids(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text, without padding or extra tokens.

    Null and empty texts have no ids, and long texts are never truncated. A special token's string
    is encoded as that token. Rows are encoded independently without a shuffle, so duplicates are
    preserved and empty input gives empty output. An existing ``token_ids`` column is replaced.
    """
    token_ids = map_texts(text_col, tokenizer.encode, "array<int>")
    return df.withColumn("token_ids", token_ids)


def with_decoded_text(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_rows(list_lengths(batch), DECODING_CHUNK_TOKENS):
                yield tokenizer.decode(batch[chunk])

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids_col))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read on the driver; executors receive the compiled tables. Other tokenizer types
    raise ``ValueError``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return _compile_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(file_content: bytes) -> Tokenizer:
    config = json.loads(file_content)
    if not _is_plain_byte_level(config):
        raise ValueError(
            "Only byte-level BPE without normalization or a prefix space is supported"
        )
    vocabulary = config["model"]["vocab"]
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable_bytes)}
    if not char_to_byte.keys() <= vocabulary.keys():
        raise ValueError("The vocabulary must have a token for every byte")
    id_to_label = added_tokens | {
        token_id: bytes(char_to_byte[character] for character in token_text)
        for token_text, token_id in vocabulary.items()
        if token_id not in added_tokens
    }

    merges = []
    for pair in config["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append(
            Merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
        )
    labels = [
        id_to_label.get(token_id, b"") for token_id in range(max(id_to_label) + 1)
    ]
    automaton = compile_merges(
        labels, [*map(vocabulary.get, char_to_byte), *added_tokens], merges
    )
    return Tokenizer(
        WordSplitter(build_character_classes(), added_tokens.values()), automaton
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type", "BPE") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in added_tokens
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    )
