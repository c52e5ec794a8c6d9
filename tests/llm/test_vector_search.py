"""Test branch-and-bound vector search against a brute-force reference."""

import random

import numpy as np
import pytest

from studwork.llm import queries, queries_sql, vertical_search
from studwork.llm.vector_search import quantize, find_top_k_matches
from studwork.llm.vertical_search import VerticalBlock, select_exact_dtype
from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_matches_statement, with_conflicting_columns


def make_vectors_df(spark, rows):
    return create_metadata_df(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_query_matches_reference_sql(spark, sample_folder):
    result = queries.nearest_vectors(spark, sample_folder)
    assert_matches_statement(
        result, sample_folder, "embeddings", queries_sql.NEAREST_VECTORS
    )


@pytest.mark.parametrize(
    "largest", [1, 1_000, 2**27, 2**29], ids=["ties", "usual", "long", "huge"]
)
def test_top_k_is_exact_across_multiple_blocks(spark, largest):
    rng = random.Random(largest)
    distinct_vectors = [
        [rng.randint(-largest, largest) for _ in range(40)] for _ in range(400)
    ]
    rows = list(
        enumerate(distinct_vectors + [distinct_vectors[0]] * 200 + [[0] * 40], start=-5)
    )
    query_rows = rows[::12]
    result = find_top_k_matches(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        k=3,
        block_values=40 * 45,
    )
    assert_same_rows(result, brute_force_top_k(query_rows, rows, 3))


def assert_block_finds_top_k(query_vectors, candidates, k):
    dtype = select_exact_dtype(query_vectors, candidates)
    excluded_indices = np.arange(len(query_vectors))
    tiles = VerticalBlock(candidates.astype(dtype)).best(
        query_vectors.astype(dtype), k, excluded_indices
    )
    actual = [tuple(map(int, pair)) for tile in tiles for pair in zip(*tile)]
    expected = brute_force_top_k(
        enumerate(query_vectors.tolist()), list(enumerate(candidates.tolist())), k
    )
    assert actual == [
        (query, candidate, score) for query, _, candidate, score in expected
    ]


@pytest.mark.parametrize("seed", range(120))
def test_tiled_search_returns_exact_top_k_for_every_dtype(seed, monkeypatch):
    monkeypatch.setattr(vertical_search, "TILE_QUERIES", 3)
    monkeypatch.setattr(vertical_search, "GATHER_COST", [1, 4, 32][seed % 3])
    rng = np.random.default_rng(seed)
    largest = rng.choice([1, 3, 700, 2**11, 2**24, 2**29, 2**62])
    shape = rng.choice([1, 5, 33, 400]), rng.choice([0, 1, 3, 9, 20])
    candidates = rng.integers(-largest, largest, shape, endpoint=True)
    candidates = candidates[rng.integers(0, len(candidates), len(candidates))]
    assert_block_finds_top_k(candidates[:7], candidates, k=int(rng.choice([1, 4, 40])))


@pytest.mark.parametrize("size", [700, 2**23, 2**28], ids=["single", "double", "long"])
def test_tight_bound_does_not_prune_best_candidate(size):
    # Each candidate scores 1 higher than the last; its trailing dimensions align with the query's.
    candidates = np.array([[n, n, *[size] * 6] for n in range(200)])
    candidates[:, :2] += size
    assert_block_finds_top_k(np.array([[1, 0, *[size // 2] * 6]]), candidates, k=1)


def test_bounds_prune_most_candidates_and_preserve_top_k(monkeypatch):
    matrix = np.random.default_rng(0).integers(-300, 300, (5_000, 64))
    original_with_products = vertical_search._with_products
    pair_counts = []

    def spy_with_products(pairs, *args):
        pair_counts.append(len(pairs.score))
        return original_with_products(pairs, *args)

    monkeypatch.setattr(vertical_search, "GATHER_COST", 1)
    monkeypatch.setattr(vertical_search, "_with_products", spy_with_products)
    assert_block_finds_top_k(matrix[:1], matrix, 10)
    num_steps = len(vertical_search.STEP_END_FRACTIONS)
    assert 0 < sum(pair_counts[num_steps - 1 :: num_steps]) < len(matrix) / 4


def test_quantize_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = enumerate([[0.5, -0.0001, 0.0009], [], *invalid_vectors])
    embeddings_df = create_metadata_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    quantized_df = quantize(with_conflicting_columns(embeddings_df, "vector"))
    assert_same_rows(quantized_df, [(0, [512, -1, 0]), (1, [])])


def test_search_deduplicates_ids_and_drops_nulls(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [4, 4]),
        (3, []),
        (None, [9, 9]),
        (4, None),
    ]
    candidates_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "score", "rank", "query_block"
    )
    result = find_top_k_matches(
        candidates_df.filter("vec_id = 1"), candidates_df, skip_own_id=False
    )
    assert_same_rows(result, [(1, 1, 1, 5), (1, 2, 2, 3), (1, 3, 3, 0)])


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
    assert_same_rows(find_top_k_matches(df.filter("vec_id = 1"), df), expected)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries_df, candidates_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_top_k_matches(queries_df, candidates_df).isEmpty()
