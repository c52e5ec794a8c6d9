"""Exact top-k search by integer inner product, with columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
one task, so neither side is broadcast or has to fit in memory. Each task stores its candidates by
dimension and uses ``vertical_search`` to emit only the top k per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from studwork.llm.arrays import list_lengths
from studwork.llm.vertical_search import VerticalBlock, select_exact_dtype

QUANTIZATION_SCALE = 1024
BLOCK_VALUES = 1 << 22
MIN_BLOCK_ROWS = 1024
SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    embeddings: DataFrame,
    embedding_col: str = "embedding",
    scale: int = QUANTIZATION_SCALE,
) -> DataFrame:
    """Return vec_id and ``vector``, with each component x quantized to floor(scale * x).

    Rows are dropped if the embedding is null or has a null or non-finite component.
    """
    components = col(embedding_col).cast("array<double>")
    return embeddings.filter(
        forall(components, lambda x: F.abs(x) < float("inf"))
    ).select(
        "vec_id", transform(components, lambda x: floor(scale * x)).alias("vector")
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need vec_id and an integer ``vector``; other columns are ignored. Ties go to the
    smaller vec_id. Rows with a null id or vector are dropped, and rows are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Scores are
    clamped to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, query_dim = _deduplicate_vectors(queries)
    candidates, n_candidates, candidate_dim = _deduplicate_vectors(candidates)
    rows_per_block = max(1, block_values // max(query_dim, candidate_dim, 1))
    n_query_blocks = max(1, ceil(n_queries / rows_per_block))
    cores_per_query_block = (
        candidates.sparkSession.sparkContext.defaultParallelism // n_query_blocks
    )
    n_candidate_blocks = max(
        1,
        ceil(n_candidates / rows_per_block),
        min(cores_per_query_block, n_candidates // MIN_BLOCK_ROWS),
    )
    block_counts = {
        "query_block": n_query_blocks,
        "candidate_block": n_candidate_blocks,
    }

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(query_rows, candidate_rows, k, skip_own_id)

    grouped_queries = _replicate_across_blocks(
        queries, "query_block", block_counts
    ).groupBy(*block_counts)
    grouped_candidates = _replicate_across_blocks(
        candidates, "candidate_block", block_counts
    ).groupBy(*block_counts)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        grouped_queries.cogroup(grouped_candidates)
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return SCORES_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids, sort_order = np.unique(
        candidates["vec_id"].to_numpy(), return_index=True
    )
    query_vectors, candidate_vectors = _to_exact_matrices(
        queries["vector"], candidates["vector"]
    )
    positions = np.searchsorted(candidate_ids[:-1], query_ids)
    excluded_indices = np.where(
        (candidate_ids[positions] == query_ids) & skip_own_id, positions, -1
    )
    batches = [
        pa.record_batch(
            [query_ids[query], candidate_ids[candidate], _to_int64(score)],
            SCORES_SCHEMA,
        )
        for query, candidate, score in VerticalBlock(
            candidate_vectors[sort_order]
        ).best(query_vectors, k, excluded_indices)
    ]
    return pa.Table.from_batches(batches).combine_chunks()


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices in the fastest dtype with exact products."""
    columns = [column.combine_chunks() for column in columns]
    max_dim = max(list_lengths(column).max() for column in columns)
    matrices = [np.zeros((len(column), max_dim), np.int64) for column in columns]
    for column, matrix in zip(columns, matrices):
        matrix[np.arange(max_dim) < list_lengths(column)[:, None]] = (
            column.flatten().fill_null(0)
        )
    dtype = select_exact_dtype(*matrices)
    return [matrix.astype(dtype) for matrix in matrices]


def _to_int64(scores: np.ndarray) -> np.ndarray:
    limits = np.iinfo(np.int64)
    clamped = scores.clip(limits.min, limits.max) if scores.dtype == object else scores
    return clamped.astype(np.int64)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the non-null rows deduplicated by id, their count and their maximum dimension.

    Counting shuffles only the ids. The vectors are grouped only if there are duplicate ids.
    """
    vectors = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "vector"
    ).dropna()
    n_rows, n_distinct_ids, max_dim = vectors.agg(
        count("*"), count_distinct("vec_id"), F.max(array_size("vector"))
    ).first()
    if n_distinct_ids < n_rows:
        vectors = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return vectors, n_distinct_ids, max_dim or 0


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each vector to one block on its side and replicate it for every block on the other."""
    (other_block_col,) = block_counts.keys() - {block_col}
    return vectors.select(
        "*",
        pmod(F.hash("vec_id"), lit(block_counts[block_col])).alias(block_col),
        explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
            other_block_col
        ),
    )
