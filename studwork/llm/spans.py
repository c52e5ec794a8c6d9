"""Helpers for text spans found by scanners. Offsets are in code points, with an exclusive end."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, size, transform

from studwork.llm.columns import map_texts

SPAN_FIELDS = "kind: string, start: long, end: long"


def mask_spans(text: str, spans: Iterable[Sequence]) -> str:
    """Replace each ``(kind, start, end, ...)`` span with ``[KIND]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_text_column(
    text_col: Column | str, find_spans: Callable[[str], Sequence[Sequence]]
) -> Column:
    """Mask the spans that ``find_spans`` returns for each text. Texts with none are unchanged."""

    def mask_if_needed(text: str) -> str | None:
        spans = find_spans(text)
        return mask_spans(text, spans) if spans else None

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(mask_if_needed, texts.to_pylist())), pa.string())

    return coalesce(map_texts(text_col, mask_batch, "string"), text_col)


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    items = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(items, ",")


def count_spans_by_kind(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind in an array."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
