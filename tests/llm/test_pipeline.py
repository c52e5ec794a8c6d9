"""Integration tests for the corpus pipeline. All addresses and numbers are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from studwork.session import ARROW_BATCH_SETTINGS
from studwork.sources.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    write_corpus_tables,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)

CLEAN = [
    (n, random_text(120 + 40 * n, n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 6)
]
CLEAN += [
    (12, random_text(90, "unlabelled"), None, None),
    (13, random_text(30_000, "long"), "en"),
]
WITH_EMAIL = (20, f"{random_text(70, 20)} ann@mail.example {random_text(9, 21)}")
MASKED = (20, WITH_EMAIL[1].replace("ann@mail.example", "[EMAIL]"))
LOW_QUALITY = [(30, None), (31, "too short"), (32, "buy now please " * 40)]
LOW_QUALITY += [(33, "#$ ".join(map(str, range(80))))]
NO_LANGUAGE = [
    (40, " ".join(str(n * n) for n in range(10, 90)), None),
    (41, " ".join(chr(0x4E00 + 7 * n) + chr(0x6E00 + n) for n in range(80)), None),
]
DUPLICATES = [
    CLEAN[0],
    (50, *CLEAN[1][1:]),
    (51, apply_random_edits(CLEAN[8][1], 2, 0)),
]
CORPUS = [*CLEAN, WITH_EMAIL, *LOW_QUALITY, *NO_LANGUAGE, *DUPLICATES]
CONFLICTING_COLUMNS = (
    "kept",
    "host",
    "score",
    "lang_pred",
    "class_id",
    "document",
    "length",
    "offset",
)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark):
    def build_df(rows):
        return with_conflicting_columns(
            make_documents_df(spark, rows), *CONFLICTING_COLUMNS
        )

    expected_per_stage = [
        [*CLEAN, WITH_EMAIL, *NO_LANGUAGE, *DUPLICATES],
        [*CLEAN, WITH_EMAIL, *DUPLICATES],
        [*CLEAN, WITH_EMAIL],
        [*CLEAN, MASKED],
    ]
    df = build_df(CORPUS)
    for (_, stage), expected_df in zip(
        corpus_pipeline.STAGES, map(build_df, expected_per_stage)
    ):
        df = materialize(stage(spark, df, ""))
        assert df.dtypes == expected_df.dtypes
        assert_same_rows(df, expected_df)


def test_packed_pieces_decode_to_cleaned_texts(spark, tmp_path, library_tokenizer):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, documents=make_documents_df(spark, CORPUS))
    )
    tokens_by_doc = {}
    for piece in pieces_df.sort("doc_id", "piece").collect():
        assert piece.start == len(tokens_by_doc.setdefault(piece.doc_id, []))
        assert piece.offset + piece.length <= 1024
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {token_ids[-1] for token_ids in tokens_by_doc.values()} == {2}
    decoded = [
        (doc_id, library_tokenizer.decode(token_ids[:-1]))
        for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert decoded == [row[:2] for row in [*CLEAN, MASKED]]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, store, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    argv = [
        write_corpus_tables(tmp_path, documents=make_documents_df(spark, CLEAN[:4])),
        store.root,
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("studwork.llm.pii.mask_personal_data", interrupt)
        corpus_pipeline.main(argv)
    monkeypatch.setattr("studwork.llm.quality.with_signals", interrupt)
    corpus_pipeline.main(argv)

    assert "near_dedup" in capsys.readouterr().out
    sequences = store.read(corpus_pipeline.SEQUENCES).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == {
        0,
        1,
        2,
        3,
    }


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("quality_rules", 0),
        ("language_id", 5),
        ("near_dedup", 9),
        ("pii", 9),
        ("packing", 57),
    ],
)
def test_stage_handles_null_ids_and_metadata(spark, stage, rows_left):
    df = make_documents_df(
        spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[stage](spark, df, "").collect()) == rows_left
    )


def test_empty_input_returns_no_pieces_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    for key in ARROW_BATCH_SETTINGS:
        session.conf.unset(key)
    original_config = session.conf.getAll
    assert corpus_pipeline.run(
        session,
        write_corpus_tables(tmp_path, documents=documents_from_texts(spark, [])),
    ).isEmpty()
    assert session.conf.getAll == original_config
