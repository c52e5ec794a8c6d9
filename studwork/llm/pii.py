"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors: at signs, URL schemes, digits and keywords. A small
parser for each PII type then finds the value's boundaries around the anchor and validates it.
"""

from collections.abc import Sequence
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from studwork.llm import pii_parsers as parsers
from studwork.llm.columns import map_texts
from studwork.llm.pii_parsers import Parser, make_keyword_parser
from studwork.llm.spans import SPAN_FIELDS, mask_text_column
from studwork.operators.frames import with_column_evaluated_once


class Detector(NamedTuple):
    """A PII type, the lowercase ASCII anchors that trigger its detection, and its parser.

    If ``fallback_for`` is set, anchors inside an earlier detector's matches of that type are skipped.
    """

    kind: str
    anchors: Sequence[str]
    parse: Parser
    fallback_for: str | None = None


class PiiSpan(NamedTuple):
    """A text span containing PII."""

    kind: str
    start: int
    end: int


PHONE_PREFIXES = tuple(f"+{digit}" for digit in digits)
# PII types identifiable by format alone.
FORMAT_DETECTORS = (
    Detector("email", ["@"], parsers.email),
    Detector("ip", [f"{digit}." for digit in digits], parsers.ip_address),
    Detector("card", list(digits), parsers.card_number),
    Detector("phone", PHONE_PREFIXES, parsers.phone_number),
)
# Adjacent numbers parse as one run and fail validation, so these fallbacks find their boundaries.
BOUNDARY_DETECTORS = (
    Detector(
        "card_in_run",
        list(parsers.CARD_NETWORK_PREFIXES),
        parsers.card_among_numbers,
        "card",
    ),
    Detector("phone_in_run", PHONE_PREFIXES, parsers.phone_among_numbers, "phone"),
)
STREET_WORDS = "street st. avenue ave road rd boulevard blvd lane drive".split()
PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax", "sms", "callto")
# PII types that require an adjacent URL scheme or keyword.
CONTEXT_DETECTORS = (
    Detector(
        "spelled_email", ["[at]", "(at)", "{at}", "%40", "&#64;"], parsers.spelled_email
    ),
    Detector("url_login", ["://"], parsers.url_login),
    Detector("local_phone", PHONE_KEYWORDS, make_keyword_parser(parsers.local_phone)),
    Detector(
        "street_address", [f" {word}" for word in STREET_WORDS], parsers.street_address
    ),
    Detector("iban", ["iban", "account"], make_keyword_parser(parsers.iban)),
    Detector(
        "account",
        ["account", "acct", "a/c"],
        make_keyword_parser(parsers.account_number),
    ),
    Detector(
        "routing", ["routing", "aba"], make_keyword_parser(parsers.routing_number)
    ),
    Detector(
        "ssn",
        ["ssn", "social security"],
        make_keyword_parser(parsers.social_security_number),
    ),
)
DETECTORS = FORMAT_DETECTORS + BOUNDARY_DETECTORS + CONTEXT_DETECTORS


class PiiScanner:
    """A PII scanner that matches all detectors' anchors with one Aho-Corasick automaton."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = detectors
        self._anchors = ahocorasick.Automaton()
        for anchor in {anchor for detector in detectors for anchor in detector.anchors}:
            detector_indices = [
                i for i, detector in enumerate(detectors) if anchor in detector.anchors
            ]
            self._anchors.add_word(anchor, (len(anchor), detector_indices))
        self._anchors.make_automaton()

    def find(self, text: str) -> list[PiiSpan]:
        """Return the PII spans in a text, sorted by detector order and then by start offset.

        For each PII type, the leftmost match takes precedence, and substrings of a match that fails
        validation are not retried. Spans of different types may overlap.
        """
        # Map each code point to one ASCII character so offsets match the original text.
        normalized = text.encode("ascii", "replace").lower().decode()
        min_starts = [0] * len(self._detectors)
        last_end_by_kind = {}
        matches = []
        for last_index, (length, detector_indices) in self._anchors.iter(normalized):
            start = last_index + 1 - length
            for index in detector_indices:
                kind, _, parse, fallback_for = self._detectors[index]
                if start < min_starts[index] or start < last_end_by_kind.get(
                    fallback_for, 0
                ):
                    continue
                if result := parse(text, start, last_index + 1, min_starts[index]):
                    min_starts[index] = result.end
                    if result.valid:
                        last_end_by_kind[kind] = result.end
                        matches.append((index, result.start, result.end))
        return [PiiSpan(self._detectors[i].kind, *span) for i, *span in sorted(matches)]


def with_personal_data(
    documents: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add ``personal_data``, the spans returned by ``PiiScanner.find`` for the full text.

    Null and empty texts have no spans, and texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input produces empty
    output. An existing ``personal_data`` is overwritten; all other columns are preserved.
    """
    scanner = PiiScanner(detectors)
    span_type = pa.struct(zip(PiiSpan._fields, (pa.string(), pa.int64(), pa.int64())))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.find(text) for text in texts.to_pylist()], pa.list_(span_type)
        )

    spans = map_texts(text_col, scan_batch, f"array<struct<{SPAN_FIELDS}>>")
    return with_column_evaluated_once(documents, "personal_data", spans)


def mask_personal_data(
    documents: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Texts without PII, including null and empty ones, are unchanged.
    """
    return documents.withColumn(
        text_col, mask_text_column(text_col, PiiScanner(detectors).find)
    )
