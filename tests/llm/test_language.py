"""Test code lengths against a reference PPM implementation, and predictions on held-out data."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from studwork.llm import ppm, queries
from studwork.llm.language import train_languages, with_language
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    write_corpus_tables,
    documents_from_texts,
    random_text,
    read_rows,
    with_conflicting_columns,
)

EXAMPLES = [
    (n, random_text(80, n, language), language)
    for n in range(6)
    for language in SYLLABLES
]


def reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for data in (b" " * order + example.encode() for example in training_texts):
        for position in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[position - length : position]][data[position]] += 1

    def probability(context, byte, excluded):
        if context is None:
            return 1 / (256 - len(excluded))
        counts = context_counts[context]
        suffix = context[1:] if context else None
        total = sum(n for symbol, n in counts.items() if symbol not in excluded) + len(
            counts
        )
        if byte in counts:
            return counts[byte] / total
        return (len(counts) / total if counts else 1) * probability(
            suffix, byte, excluded | set(counts)
        )

    data = b" " * order + text.encode()
    positions = range(order, len(data))
    return -sum(
        math.log2(probability(data[n - order : n], data[n], set())) for n in positions
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (7, None, "xx"),
        (8, "", "xx"),
        (9, "unlabelled", None),
        EXAMPLES[0],
    ]
    training_df = make_documents_df(spark, EXAMPLES + ignored_rows)
    return train_languages(with_conflicting_columns(training_df, "draw", "place"))


def test_code_lengths_match_reference_ppm_across_windows(model, monkeypatch):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", 37)
    texts = [
        "",
        random_text(30, "new", "de"),
        "x",
        "",
        "风 never seen\x00",
        random_text(30, "new", "es"),
    ]
    assert list(model.trees) == sorted(SYLLABLES)
    for language, bits in zip(model.trees, model.code_lengths(pa.array(texts))):
        training_texts = [text for _, text, label in EXAMPLES if label == language]
        assert bits == pytest.approx(
            [reference_bits(training_texts, text, 4) for text in texts]
        )


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    pruned_model = train_languages(
        make_documents_df(spark, EXAMPLES), order=6, max_grams=900
    )
    assert 450 < sum(len(tree) for tree in pruned_model.trees.values()) <= 900
    for context in (b"theand", b"zzzzch", b"\xff" * 6):
        keys = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
        for tree in pruned_model.trees.values():
            assert np.exp2(-tree.code_lengths(keys)).sum() == pytest.approx(1)


def test_training_respects_max_texts_per_language(spark):
    rows = [(n, chr(33 + n % 90), "en") for n in range(900)]
    capped_model = train_languages(
        make_documents_df(spark, rows), order=0, max_texts_per_language=5
    )
    assert len(capped_model.trees["en"]) == 5


def test_edge_case_rows_are_undetermined_or_classified_on_full_text(spark, model):
    mostly_german = f"{random_text(20_000, 0, 'en')} {random_text(300_000, 0, 'de')}"
    expected = {
        None: "und",
        "": "und",
        "12 + ½ 🚀": "und",
        mostly_german: "de",
        "ñación": "es",
    }
    df = make_documents_df(spark, [(None, text, "en") for text in expected] * 2)
    result_df = with_language(with_conflicting_columns(df, "score", "lang_pred"), model)
    assert_same_rows(
        result_df.selectExpr("lang_pred", "round(score)", "bits_per_byte IS NULL"),
        [(label, float(label != "und"), label == "und") for label in expected.values()]
        * 2,
    )
    assert with_language(documents_from_texts(spark, []), model).isEmpty()


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    df = make_documents_df(spark, [(1, "same", "zu"), (2, "same", "af")])
    tied_model = train_languages(df)
    untrained_model = train_languages(documents_from_texts(spark, []))
    assert_same_rows(
        with_language(df, tied_model)["lang_pred", "score"], [("af", 0.5)] * 2
    )
    assert_same_rows(
        with_language(df, untrained_model)["lang_pred", "score"], [("und", 0.0)] * 2
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_language_of_held_out_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    predictions = queries.language_predictions(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: is_held_out(n) for n in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, random_text(50, n), "leak" if is_held_out(n) else "en") for n in range(30)
    ]
    folder = write_corpus_tables(tmp_path, documents=make_documents_df(spark, rows))
    result_df = queries.language_predictions(spark, folder)
    assert {row.lang_pred for row in result_df.collect()} == {"en"}
