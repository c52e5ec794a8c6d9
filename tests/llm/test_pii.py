"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql.functions import regexp_replace

from studwork.llm import queries
from studwork.llm.pii import PiiScanner, mask_personal_data, with_personal_data
from studwork.llm.spans import mask_spans
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents_from_texts,
    read_rows,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
SCANNER = PiiScanner()


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "pieces",
    [
        ["a", "B", "@", "@", ".", ".", "-", "_", " ", "İ", "x.y", "1"],
        ["1", "0", "25", "256", "0007", ".", ".", ".", " ", "1.2.", "٣"],
        ["4111", "1111", "1", "0", "0000 0000", " ", "-", "--", "x", "."],
        ["+", "+1", "555", "0100", "7", " ", "(", ")", ".", "-", "🚀"],
    ],
    ids=list(PATTERNS),
)
def test_parsers_match_reference_regexes(pieces):
    rng, num_matches = random.Random(2), 0
    for _ in range(10_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 16)))
        spans = [span for span in SCANNER.find(text) if span.kind in PATTERNS]
        assert spans == reference_spans(text), text
        num_matches += len(spans)
    assert num_matches > 50


@pytest.mark.parametrize(
    ("before", "kind", "datum", "after"),
    [
        ("Write to ", "spelled_email", "ann [at] mail [dot] example", "."),
        ("mailto:", "spelled_email", "ann%40mail.example", "?subject=hi"),
        ("ftp://", "url_login", "ann:madeup", "@localhost/"),
        ("Tel.: ", "local_phone", "(030) 555-0100", ", evenings"),
        ("at ", "street_address", "221B Müller Hill Street", " today"),
        ("", "street_address", "350 5th Ave", ""),
        ("IBAN: ", "iban", "GB82 WEST 1234 5698 7654 32", " BIC X"),
        ("account no. ", "account", "0012-345678", ""),
        ("Routing number is ", "routing", "123456780", " 2 times"),
        ("social security number ", "ssn", "078-05-1120", "."),
    ],
)
def test_expands_trigger_match_to_full_pii_span(before, kind, datum, after):
    assert SCANNER.find(before + datum + after) == [
        (kind, len(before), len(before + datum))
    ]


@pytest.mark.parametrize(
    "card", ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"]
)
def test_masks_all_adjacent_numbers(card):
    for values in permutations([card, card, "+1 (555) 555-0100", "192.0.2.14"], 3):
        text = f"see {' '.join(values)} now"
        assert not extract_digits(mask_spans(text, SCANNER.find(text))), text
    standalone_spans = SCANNER.find(f"{card} or +1 555 555 0100 12")
    assert [span.kind for span in standalone_spans] == ["card", "phone"]


@pytest.mark.parametrize(
    "text",
    [
        "https://site.example/a@ and @home or look (at) this",
        "the hotel 5550100123 and telling 5550100123",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "routing 123456789, ssn 666-05-1120, ssn 078-05-11201",
        "account 1234, accountant 12345678, account 12345678x",
        "walked 3 miles down the road past 12 Main Streetlights",
        "version 1.2.3 or 300.1.1.1 costs +12",
        "1999 2000 2001 2002 2003 2004 and 4111111111111112 20250101",
        "9" * 5_000 + ".1.1.1",
        "%40" * 100_000,
    ],
    ids=lambda text: text[:12],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.find(text) == []


def test_scans_full_text_of_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "@1." * 100_000, "é " * 500_000 + "ann@mail.example"]
    df = make_documents_df(spark, [(None, text) for text in texts])
    df = with_conflicting_columns(df, "personal_data")
    scanned_df = with_personal_data(df)
    assert scanned_df.columns == df.columns
    assert_same_rows(
        scanned_df.select("personal_data.start"), [([],)] * 10 + [([1_000_000],)]
    )
    assert with_personal_data(documents_from_texts(spark, [])).isEmpty()


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    masked_by_text = {text: text for text in EDGE_CASE_TEXTS} | {
        "é ann@10.0.0.1, 10.0.0.2": "é [EMAIL], [IP]",
        "+1 (555) 555-0100 pays 4111 1111 1111 1111.": "[PHONE] pays [CARD].",
    }
    result_df = mask_personal_data(documents_from_texts(spark, masked_by_text))
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate(masked_by_text.values())
    )


def test_query_counts_and_hashes_email_ip_card_and_phone_spans(spark, sample_folder):
    def build_expected_row(row):
        spans = reference_spans(row["text"] or "")
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return (
            row["doc_id"],
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result_df = queries.personal_data_findings(spark, sample_folder)
    without_fallbacks = regexp_replace("spans", r",?\w+_in_run:\d+:\d+", "")
    rows = read_rows(sample_folder, "documents")
    assert_same_rows(
        result_df.withColumn("spans", without_fallbacks), map(build_expected_row, rows)
    )
