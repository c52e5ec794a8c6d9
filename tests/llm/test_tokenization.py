"""Test the automaton against sequential BPE merges, and encoding against the tokenizers library."""

import os
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest

from studwork.llm import queries
from studwork.llm.token_automaton import NO_TOKEN, Merge, compile_merges
from studwork.llm.tokenization import load_tokenizer, with_decoded_text, with_token_ids
from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    read_rows,
    with_conflicting_columns,
)


def random_merges(seed):
    rng = random.Random(seed)
    labels = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        weights = [1 / len(label) ** 2 for label in labels]
        left, right = rng.choices(range(len(labels)), weights, k=2)
        if labels[left] + labels[right] not in labels:
            merges.append(Merge(left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    return labels, merges


def apply_merges_sequentially(word, merges):
    tokens = [byte - ord("a") for byte in word]
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_accepts_only_canonical_bpe_tokenization(seed):
    labels, merges = random_merges(seed)
    automaton = compile_merges(labels, [0, 1], merges)
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    expected = [apply_merges_sequentially(word, merges) for word in words]
    assert automaton.encode_words(pa.array(words)).to_pylist() == expected
    assert automaton.encode_words(pa.array(words[-3:])).to_pylist() == expected[-3:]

    reachable_tokens = [
        t
        for t, label in enumerate(labels)
        if apply_merges_sequentially(label, merges) == [t]
    ]
    for first, second in product(reachable_tokens, repeat=2):
        is_canonical = apply_merges_sequentially(
            labels[first] + labels[second], merges
        ) == [first, second]
        assert (
            automaton.has_arc(NO_TOKEN, first)
            and automaton.has_arc(first, second) == is_canonical
        )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="two earlier ones"):
        compile_merges([b"a", b"aa", b"aaa"], [0], [Merge(1, 0, 2), Merge(0, 0, 1)])
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encode_matches_library_on_edge_case_texts(tokenizer, library_tokenizer):
    fragments = [
        "'",
        "s",
        "t",
        "re",
        "ll",
        "S",
        "a",
        "é",
        "1",
        "²",
        "!",
        "漢",
        "😀",
        "\u0301",
        "=",
    ]
    fragments += [" ", "  ", "\n", "\t", "\xa0", "\u3000", "\x85", "\x1c"]
    fragments += ["<|endoftext|>", "<|endof", "text|>"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 10))) for _ in range(20_000)
    ]
    code_points = [
        *range(0, 0xD800, 3),
        *range(0xE000, 0x34000, 7),
        *range(0x34000, 0x110000, 997),
    ]
    texts += [
        f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}!"
        for code_point in code_points
    ]
    encoded = tokenizer.encode(pa.array(texts))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_decode_matches_library_on_arbitrary_ids(tokenizer, library_tokenizer):
    rng = random.Random(2)
    ids = [
        rng.choices([*range(90, 300), 8582, 50256, 70_000], k=n % 9)
        for n in range(3_000)
    ]
    decoded = tokenizer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == library_tokenizer.decode_batch(ids, skip_special_tokens=False)


def test_null_arrays_and_invalid_ids_decode_to_empty_string(spark, tokenizer):
    ids_df = create_metadata_df(
        spark, [(None,), ([],), ([64, None, -5, 65],)], "token_ids array<long>"
    )
    assert_same_rows(
        with_decoded_text(ids_df, tokenizer).select("decoded"), [("",), ("",), ("ab",)]
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    df = make_documents_df(
        spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    )
    df = with_conflicting_columns(df, "token_ids", "decoded")
    result = with_decoded_text(with_token_ids(df, tokenizer), tokenizer)
    assert result.columns == df.columns
    assert_same_rows(
        result.select("decoded"), [(text or "",) for text in EDGE_CASE_TEXTS]
    )
    assert with_decoded_text(
        with_token_ids(documents_from_texts(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_query_digests_match_library_output(spark, sample_folder, library_tokenizer):
    def build_expected_row(row):
        ids = library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    result = queries.token_round_trip(spark, sample_folder)
    assert_same_rows(
        result, map(build_expected_row, read_rows(sample_folder, "documents"))
    )
