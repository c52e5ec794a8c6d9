"""Detect credentials in text, whether in plaintext or under arbitrarily nested encodings."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studwork.llm.columns import map_texts
from studwork.llm.layers import Span, decode_layers
from studwork.llm.spans import SPAN_FIELDS, mask_text_column
from studwork.operators.frames import with_column_evaluated_once

OPAQUE = "opaque"
# Decoded output per text is limited to this many bytes, plus a multiple of the input size.
DECODING_BUDGET_BYTES = 32 << 20
DECODING_BUDGET_PER_BYTE = 16


class SecretRule(NamedTuple):
    """A rule that flags matches of ``pattern`` whose last group has at least ``min_length`` bytes.

    With ``any_case``, matching is case-insensitive and the pattern must be written in lowercase.
    """

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int = 1
    any_case: bool = False

    def find(self, data: bytes) -> Iterator[Span]:
        """Yield the spans of the leftmost non-overlapping matches that satisfy ``min_length``."""
        for match in self.pattern.finditer(data.lower() if self.any_case else data):
            if len(match[self.pattern.groups]) >= self.min_length:
                yield match.span()


ASSIGNMENT_PATTERN = rb"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
GENERAL_RULES = (
    SecretRule("assign", re.compile(ASSIGNMENT_PATTERN), min_length=6, any_case=True),
    SecretRule("access", re.compile(rb"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(rb"[0-9a-f]{24,}")),
)
# An ASCII-armored key: BEGIN line, optional headers, full base64 lines and an optional END line.
PRIVATE_KEY_PATTERN = (
    rb"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rb"(?:\s++[A-Za-z-]{1,20}: [^\n]{0,200}+){0,8}+(?:\s*+[A-Za-z0-9+/=]{40,}+)++"
    rb"(?:[\sA-Za-z0-9+/=]{0,100}+-----END [A-Z0-9 ]{1,40}-----)?"
)
# Credentials identifiable by their issuer's published format alone, without a nearby keyword.
FORMAT_RULES = (
    SecretRule("private_key", re.compile(PRIVATE_KEY_PATTERN)),
    SecretRule(
        "web_token", re.compile(rb"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]++\.[\w-]{16,}")
    ),
    SecretRule("github", re.compile(rb"gh[opsur]_[A-Za-z0-9]{36,}")),
    SecretRule("github", re.compile(rb"github_pat_\w{60,}")),
    SecretRule("gitlab", re.compile(rb"glpat-[\w-]{20,}")),
    SecretRule("google", re.compile(rb"AIza(?<![\w-]AIza)[\w-]{35}(?![\w-])")),
    SecretRule("slack", re.compile(rb"xox[abprs]-[0-9]{8,}+-[A-Za-z0-9-]{12,}")),
    SecretRule("stripe", re.compile(rb"sk_live_[A-Za-z0-9]{24,}")),
)
RULES = GENERAL_RULES + FORMAT_RULES


class SecretSpan(NamedTuple):
    """A secret's span in the text and the encodings applied to it, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def with_secrets(
    documents: DataFrame,
    text: str = "text",
    rules: Sequence[SecretRule] = RULES,
    allowance: int = DECODING_BUDGET_BYTES,
) -> DataFrame:
    """Add a ``secrets`` column with the result of ``find_secrets`` for each text.

    Null and empty texts have no findings, and long texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input gives empty
    output. An existing ``secrets`` column is replaced; all other columns are unchanged.
    """
    field_types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
    arrow_type = pa.list_(pa.struct(zip(SecretSpan._fields, field_types)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(t, rules, allowance) for t in texts.to_pylist()], arrow_type
        )

    return_type = f"array<struct<{SPAN_FIELDS}, encodings: array<string>>>"
    return with_column_evaluated_once(
        documents, "secrets", map_texts(text, scan_batch, return_type)
    )


def mask_secrets(
    documents: DataFrame, text: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each secret in the text column with a placeholder such as ``[ACCESS]``.

    Texts without secrets, including null and empty ones, are unchanged.
    """
    return documents.withColumn(
        text, mask_text_column(text, partial(find_secrets, rules=rules))
    )


def find_secrets(
    text: str,
    rules: Sequence[SecretRule] = RULES,
    allowance: int = DECODING_BUDGET_BYTES,
) -> list[SecretSpan]:
    """Return the secrets in a text and all its decoded layers, sorted by start, then rule order.

    An encoded secret is reported at the span of the characters that encode it, unless a span of
    the same kind already covers them. Content that would exceed the decoding budget, such as a
    decompression bomb, is reported with kind ``opaque`` rather than treated as clean.
    """
    data = text.encode()
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer in decode_layers(data, allowance + DECODING_BUDGET_PER_BYTE * len(data)):
        if layer.opaque:
            matches = [(len(rules), (0, len(layer.data)))]
        else:
            matches = (
                (i, span)
                for i, rule in enumerate(rules)
                for span in rule.find(layer.data)
            )
        for rule_idx, span in matches:
            encodings = [wrapping.encoding for wrapping in layer.wrappings()]
            findings.setdefault((*layer.in_original(*span), rule_idx), encodings[::-1])
    if not findings:
        return []

    kinds = [*(rule.kind for rule in rules), OPAQUE]
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)

    def to_char_offset(byte_offset: int) -> int:
        return byte_offset - int(continuation_offsets.searchsorted(byte_offset))

    return [
        SecretSpan(
            kinds[rule_idx],
            to_char_offset(start),
            to_char_offset(end),
            findings[start, end, rule_idx],
        )
        for start, end, rule_idx in sorted(
            _drop_nested_findings(findings), key=itemgetter(0, 2, 1)
        )
    ]


def _drop_nested_findings(
    findings: dict[tuple[int, int, int], list[str]],
) -> Iterator[tuple[int, int, int]]:
    """Yield all findings except encoded ones contained in another finding of the same rule."""
    max_end_by_rule: dict[int, int] = {}
    for start, end, rule_idx in sorted(
        findings, key=lambda finding: (finding[0], -finding[1])
    ):
        if end > max_end_by_rule.get(rule_idx, 0) or not findings[start, end, rule_idx]:
            yield start, end, rule_idx
        max_end_by_rule[rule_idx] = max(end, max_end_by_rule.get(rule_idx, 0))
