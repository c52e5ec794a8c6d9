"""Helpers for applying vectorized functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from studwork.llm.arrays import lengths_to_offsets
from studwork.operators.frames import with_column_evaluated_once

CHUNK_BYTES = 1 << 20


def normalize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_rows(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(
    *texts: pa.Array, limit: int = CHUNK_BYTES, row_bytes: int = 1
) -> Iterator[slice]:
    """Split text arrays into row slices, sizing each row as its text bytes plus ``row_bytes``."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    return chunk_rows(sizes + row_bytes, limit)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = 1,
) -> Column:
    """Apply ``func`` to chunks of whole, non-null texts and return a ``return_type`` column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_texts(texts, limit=chunk_bytes, row_bytes=row_bytes):
                yield func(texts[row_slice])

    return arrow_udf(process_batches, return_type)(normalize_text(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row."""
    temp_name = unique_column_name(df, "fields")
    df = with_column_evaluated_once(df, temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
