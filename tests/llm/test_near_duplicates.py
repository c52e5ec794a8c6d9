"""Test MinHash signatures against exact similarity, and clusters against all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from studwork.llm import near_duplicates, queries
from studwork.llm.arrays import lengths_to_offsets
from studwork.llm.components import find_connected_components
from studwork.llm.dart_minhash import compute_signatures
from studwork.llm.near_duplicates import drop_near_duplicates, with_duplicate_class
from studwork.llm.shingles import ShingleConfig, WeightedSets
from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    documents_from_texts,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def connected_component_labels(ids, edges):
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [(node, min(members)) for node, members in components.items()]


def brute_force_clusters(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    return connected_component_labels(
        sets, [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8]
    )


def weighted_sets(*sets):
    elements = np.array(
        [element for weight_map in sets for element in weight_map], np.uint64
    )
    weights = np.array(
        [weight for weight_map in sets for weight in weight_map.values()], float
    )
    return WeightedSets(
        lengths_to_offsets(np.array([len(weight_map) for weight_map in sets])),
        elements,
        weights,
    )


@pytest.mark.parametrize("elements", [1, 6, 3_000])
@pytest.mark.parametrize("heaviest", [0.4, 3, 5_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = random.Random(elements)
    left, right = (
        Counter({element: rng.uniform(0.1, heaviest) for element in range(elements)})
        for _ in "lr"
    )
    left_sig, right_sig = compute_signatures(weighted_sets(left, right), 2_000)
    assert (left_sig == right_sig).mean() == pytest.approx(
        jaccard(left, right), abs=0.04
    )


def test_signature_is_independent_of_other_sets_in_batch():
    target_set = {3: 1.0, 8: 2.5}
    other_set = dict.fromkeys(range(10, 500), 1.0)
    signatures = compute_signatures(weighted_sets(other_set, target_set), 64)
    assert (signatures[1] == compute_signatures(weighted_sets(target_set), 64)[0]).all()
    assert signatures.all() and not (signatures[0] == signatures[1]).any()


def test_similarity_counts_repeated_shingles_unless_repeat_power_is_zero():
    rng = random.Random(4)
    texts = [" \n".join(rng.choices("aAbÉé", k=rng.randint(0, 40))) for _ in range(400)]
    left = pa.array(texts[:200])
    right = pa.array(texts[200:])
    pairs = [(shingles(a), shingles(b)) for a, b in zip(texts, texts[200:])]
    assert ShingleConfig().similarities(left, right).tolist() == [
        jaccard(a, b) for a, b in pairs
    ]
    unweighted = [jaccard(Counter(set(a)), Counter(set(b))) for a, b in pairs]
    assert (
        ShingleConfig(repeat_power=0).similarities(left, right).tolist() == unweighted
    )


def test_connected_components_label_chain_and_star_graphs_with_min_id(spark):
    ids = random.Random(5).sample(range(-100, 900), 330)
    edges = [
        *zip(ids[:29], ids[1:30]),
        *((ids[30], leaf) for leaf in ids[31:]),
        (ids[0], ids[0]),
    ]
    components_df = find_connected_components(
        create_metadata_df(spark, edges * 2, "a long, b long")
    )
    assert_same_rows(
        components_df,
        [pair for pair in connected_component_labels(ids, edges) if pair[0] != pair[1]],
    )


def test_query_matches_brute_force_clusters(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")
    }
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in brute_force_clusters(texts)
    ]
    assert_same_rows(queries.duplicate_classes(spark, sample_folder), expected)


def test_large_buckets_find_all_duplicates_without_all_pairs_comparison(
    spark, monkeypatch
):
    variants = [
        apply_random_edits(random_text(150, "base"), 1 + n % 5, n) for n in range(200)
    ]
    near_misses = [
        apply_random_edits(random_text(150, "absent"), 3, n) for n in range(300)
    ]
    boilerplate = [
        f"{random_text(70, 'footer')} {random_text(25, n)}" for n in range(200)
    ]
    boilerplate_duplicates = [f"{text} again" for text in boilerplate[:20]]
    edit_chain = [random_text(120, "chain")]
    for step in range(20):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = [
        *variants,
        *near_misses,
        *boilerplate,
        *boilerplate_duplicates,
        *edit_chain,
    ]

    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    result_df = with_duplicate_class(documents_from_texts(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(result_df, brute_force_clusters(dict(enumerate(texts))))
    assert sum(pair_counts) < 10 * len(texts)


def test_prefix_filter_finds_pairs_missed_by_hub_comparison(spark, monkeypatch):
    def assign_single_bucket(sketches_df):
        return sketches_df.selectExpr("0L AS bucket", "doc_id", "0L AS hub")

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "POSTINGS_PER_LANE", 3)
    words = random_text(104, "edge").split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [random_text(50, "hub"), " ".join(words), at_threshold, below_threshold]
    texts += [
        apply_random_edits(random_text(60 + n % 3 * 40, n % 6), n % 4, n)
        for n in range(90)
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert {(2, 1), (3, 3)} <= set(expected)
    assert_same_rows(
        with_duplicate_class(documents_from_texts(spark, texts))["doc_id", "class_id"],
        expected,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "two words"),
    (4, "two words"),
    (5, "Two  WORDS"),
    (5, "Two  WORDS"),
    (6, "other words"),
    (6, "two words"),
    (None, "two words"),
    (8, random_text(60_000, "long")),
    (-7, apply_random_edits(random_text(60_000, "long"), 500, 0)),
]


def test_assigns_class_ids_to_edge_case_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "class_id", "node", "bucket"
    )
    class_ids = [1, 1, 1, 4, 4, 4, 4, 6, 6, None, -7, -7]
    assert_same_rows(
        with_duplicate_class(df).select("doc_id", "class_id", "node"),
        [
            (row[0], class_id, "mine")
            for row, class_id in zip(EDGE_CASE_ROWS, class_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    df = make_documents_df(spark, EDGE_CASE_ROWS).select("text", "doc_id")
    df = with_conflicting_columns(df, "n_rows", "class_id", "node", "repeated_id")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[n] for n in (0, 3, 7, 9, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_from_texts(spark, [])).isEmpty()
