"""Test license detection (diagonal voting) against a naive phrase search and on edited notices."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from studwork.llm import queries
from studwork.llm.license_templates import (
    NOTICE_TEXTS,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from studwork.llm.licenses import find_aligned_span, find_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_corpus_tables,
    documents_from_texts,
    random_text,
    read_rows,
    with_conflicting_columns,
)

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def split_words(text):
    return re.findall(
        r"[a-z0-9\x80-\U0010FFFF]+", (text or "").encode().lower().decode()
    )


def reference_license_matches(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_query_finds_every_license_family_mention(spark, sample_folder, tmp_path):
    rng = random.Random(1)
    tokens = [
        "MIT",
        "mİt",
        "Apache",
        "general",
        "Public",
        "license",
        "LICENSE",
        "licenses",
        "é",
    ]
    separators = [" ", " ", "\n", "_", "-", "\xa0", "", "\x00", " the "]
    texts = [
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randint(0, 25))
        )
        for _ in range(1_500)
    ]
    texts += [row["text"] for row in read_rows(sample_folder, "documents")]
    texts += [*EDGE_CASE_TEXTS, f"{random_text(100_000, 0)} {'MIT license ' * 2_000}"]
    rows = [
        *enumerate(texts),
        (None, "MIT License"),
        (None, "MIT License"),
        (None, "no license"),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "label", "words", "place", "licenses"
    )

    findings = queries.license_findings(
        spark, write_corpus_tables(tmp_path, documents=df)
    ).collect()
    assert_same_rows(
        [row[:6] for row in findings], [reference_license_matches(*row) for row in rows]
    )
    for row in findings:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in findings}


def test_finds_notice_spans_despite_small_edits(spark):
    texts, expected = [], []
    for label, notice in NOTICE_TEXTS.items():
        words = split_words(notice)
        edited_words = [*words[:8], "two", "more", *words[8:15], *words[16:]]
        for variant, num_matched in (
            (words, len(words)),
            (edited_words, len(words) - 1),
        ):
            expected.append(
                (len(texts), 40, 40 + len(variant), label, num_matched / len(words))
            )
            texts.append(
                f"{random_text(40, 0)}\n# {' '.join(variant).upper()}\n{random_text(40, 1)}"
            )
    matches_df = find_licenses(
        documents_from_texts(spark, texts), NOTICE_TEMPLATES
    ).selectExpr("doc_id", "inline(licenses)")
    assert_same_rows(matches_df.drop("template"), expected)


def test_scattered_or_reordered_fragments_do_not_match(spark):
    words = split_words(NOTICE_TEXTS["mit"])
    fragments = [" ".join(words[start : start + 4]) for start in range(0, 68, 4)]
    scattered = f" {random_text(30, 0)} ".join(fragments)
    swapped = " ".join(
        f"{second} {first}" for first, second in zip(fragments[::2], fragments[1::2])
    )
    texts = [scattered, swapped, " ".join(words[:25]), " ".join(words * 2)]
    matches_df = find_licenses(documents_from_texts(spark, texts)).select(
        "doc_id", "licenses.start"
    )
    assert_same_rows(matches_df, [(0, []), (1, []), (2, []), (3, [0, len(words)])])


@given(st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=8))
def test_alignment_uses_longest_chain_increasing_in_both_positions(votes):
    chains = (chain for size in range(9) for chain in combinations(sorted(votes), size))
    increasing = [
        c for c in chains if all(a[0] < b[0] and a[1] < b[1] for a, b in zip(c, c[1:]))
    ]
    assert find_aligned_span(votes, k=1)[2] == max(map(len, increasing))


def test_empty_input_returns_no_rows_and_single_word_template_raises(spark):
    assert find_licenses(documents_from_texts(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 2 words"):
        find_licenses(
            documents_from_texts(spark, []), [LicenseTemplate("short", "license")]
        )
