"""Test sequence packing against a reference best-fit decreasing that places one piece at a time."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from studwork.llm import queries
from studwork.llm.best_fit import plan_best_fit
from studwork.llm.packing import assemble_sequences, split_into_pieces, with_placement
from studwork.operators.frames import create_metadata_df
from studwork.session import session_settings
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    documents_from_texts,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def reference_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def contiguous_fills(placements):
    """Assert (sequence_id, offset, length) placements are contiguous; return sorted sequence lengths."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


def pack_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_batched_placement_matches_reference_best_fit(case):
    capacity, lengths = case[0], case[1] * 3
    placements = [
        (
            p.first_bin + n // p.per_bin,
            p.first_offset + n % p.per_bin * p.length,
            p.length,
        )
        for p in plan_best_fit(Counter(lengths), capacity)
        for n in range(p.end_rank - p.first_rank)
    ]
    assert contiguous_fills(placements) == reference_fills(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = list(plan_best_fit(counts, 1024))
    assert sum(p.end_rank - p.first_rank for p in plan) == sum(counts.values())
    assert len(plan) < 10 * 1024


def test_query_splits_and_packs_every_document(spark, sample_folder, library_tokenizer):
    expected = []
    for row in read_rows(sample_folder, "documents"):
        token_ids = library_tokenizer.encode(
            row["text"] or "", add_special_tokens=False
        ).ids + [2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            checksum = zlib.crc32(pack_ids(token_ids[start:end]))
            expected.append((row["doc_id"], piece_index, start, end - start, checksum))

    packed_rows = queries.packed_pieces(spark, sample_folder).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    fills = contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert fills == reference_fills([row.length for row in packed_rows], 1024)


def test_splits_only_documents_exceeding_capacity(spark, tokenizer):
    texts = [None, "", " a" * 3, " a" * 4, " a" * 7]
    pieces_df = split_into_pieces(
        documents_from_texts(spark, texts), tokenizer, capacity=4
    ).drop("ids")
    unsplit = [(0, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 4)]
    assert_same_rows(
        pieces_df, [*unsplit, (3, 0, 0, 1), (3, 1, 1, 4), (4, 0, 0, 4), (4, 1, 4, 4)]
    )


def test_assembles_edge_case_rows_into_assigned_sequences(spark, tokenizer):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
        (2, None),
        (3, random_text(3_000, 0)),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows), "length"),
        tokenizer,
        16,
    )
    pieces_df = with_conflicting_columns(pieces_df, "offset", "rank", "key", "per_bin")
    packed_df = with_placement(pieces_df, 16)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 16


def test_placement_is_partition_independent_and_balances_skewed_lengths(spark):
    def build_packed_df(num_partitions):
        length_expr = "if(id % 2 = 0, 64, id % 64) AS length"
        ids_df = spark.range(0, 20_000, numPartitions=num_partitions)
        return with_placement(
            ids_df.selectExpr("id AS doc_id", "0 AS piece", length_expr), 64
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = build_packed_df(5).withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in result).values()) < 4_000
    assert_same_rows([row[:-1] for row in result], build_packed_df(1))


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert assemble_sequences(
        with_placement(split_into_pieces(documents_from_texts(spark, []), tokenizer))
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, length) for length in (None, 0, 4, 9)]
    with pytest.raises(ValueError, match="3 pieces"):
        with_placement(
            create_metadata_df(spark, rows, "doc_id long, piece int, length long"), 8
        )
