"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``split_into_pieces`` tokenizes and splits documents, ``with_placement`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the pieces' token IDs. Token IDs are
stored as binary, in little-endian uint32 format.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from studwork.llm.arrays import (
    build_binary_array,
    enumerate_runs,
    list_lengths,
    lengths_to_offsets,
)
from studwork.llm.best_fit import Placement, plan_best_fit
from studwork.llm.columns import chunk_texts, normalize_text
from studwork.llm.tokenization import Tokenizer
from studwork.operators.frames import create_metadata_df
from studwork.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and return one row per piece: doc_id, piece, start, length and ids.

    Each text is tokenized in full and terminated with ``end_token_id``; a null or empty text yields
    only that token. Only documents longer than ``capacity`` are split, and only the first piece may
    be shorter than ``capacity``. Each row is treated as a document, even if its doc_id is null or
    duplicated. All other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = documents.select("doc_id", normalize_text("text").alias("text"))
    fields = StructType.fromDDL("piece int, start long, length long, ids binary").fields
    schema = StructType([texts.schema.fields[0], *fields])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, batch_texts in (batch.columns for batch in batches):
            for row_slice in chunk_texts(batch_texts):
                row_indices, columns = _split_token_ids(
                    tokenizer.encode(batch_texts[row_slice]), capacity, end_token_id
                )
                yield pa.record_batch(
                    [doc_ids[row_slice].take(row_indices), *columns], schema.names
                )

    return texts.mapInArrow(tokenize_and_split, schema)


def _split_token_ids(
    encoded: pa.ListArray, capacity: int, end_token_id: int
) -> tuple[np.ndarray, list]:
    sizes = list_lengths(encoded)
    ids = np.insert(
        encoded.flatten().to_numpy(), lengths_to_offsets(sizes)[1:], end_token_id
    ).astype(TOKEN_ID_DTYPE)
    row_indices, piece_indices = enumerate_runs(sizes // capacity + 1)
    ends = (sizes % capacity + 1)[row_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    packed = build_binary_array(
        ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
    )
    return row_indices, [
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed.cast(pa.binary()),
    ]


def with_placement(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` using global best-fit decreasing bin packing.

    Sequences are numbered from 0 and filled contiguously, with exactly the same utilization as
    single-machine packing. Equal-length pieces are placed in an order determined only by ``key``,
    and duplicate rows are placed separately. Empty input produces no sequences. Raises ValueError
    unless every ``length`` is in [1, ``capacity``]. Pieces are materialized once and shuffled once.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan_schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_metadata_df(spark, plan_best_fit(counts, capacity), plan_schema)

    keyed_pieces = pieces.select(
        length.alias("length"), struct(*key).alias("key"), struct("*").alias("row")
    )
    relative_rank = col("rank") - col("first_rank")
    return (
        _rank_within_length(keyed_pieces, counts)
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "row.*",
            expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
            (
                col("first_offset") + relative_rank % col("per_bin") * col("length")
            ).alias("offset"),
        )
    )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Rank the n pieces of each length from 0, salting into about sqrt(n) groups of sqrt(n) rows."""
    salt_counts = [(length, isqrt(count)) for length, count in counts.items()]
    salt_counts_df = create_metadata_df(
        pieces.sparkSession, salt_counts, "length long, lanes long"
    )
    salted = pieces.join(broadcast(salt_counts_df), "length").withColumn(
        "lane", pmod(xxhash64("key"), "lanes")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "lane").orderBy("key"))
    return salted.join(rank_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + local_rank - 1
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, ids, and its pieces' doc_ids and offsets.

    The offsets mark the boundaries for attention masking. Sequences are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
