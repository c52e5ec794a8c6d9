"""Test distributed hierarchy traversal against a sequential walk of the parent links."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from studwork.operators import hierarchy
from tests.helpers import assert_same_rows, make_df

IDS = st.integers(0, 24)


def lineage(node, parents):
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited


def make_themes_df(spark, parents):
    return make_df(
        spark,
        "themes",
        [(node, f"n{node}", parent) for node, parent in parents.items()],
    )


def make_chain(length):
    return {node: node - 1 if node else None for node in range(length)}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    parents=st.dictionaries(IDS, st.none() | IDS, min_size=12),
    flagged=st.sets(IDS, max_size=3),
)
@example(parents={node: (node + 1) % 70 for node in range(90)}, flagged={5})
def test_distributed_traversal_matches_sequential_traversal(spark, parents, flagged):
    nodes_df = make_themes_df(spark, parents)
    lineages = {node: lineage(node, parents) for node in parents}

    def find_nearest(node):
        matches = [
            (ancestor, hops)
            for hops, ancestor in enumerate(lineages[node])
            if ancestor in flagged
        ]
        return node, *(matches[0] if matches else (None, None))

    assert_same_rows(hierarchy.build_lineages(nodes_df), lineages.items())
    nearest_df = hierarchy.find_nearest_flagged(nodes_df, col("id").isin(flagged))
    assert_same_rows(nearest_df, map(find_nearest, parents))


@pytest.mark.parametrize("length", [4, 5, 16, 17, 300])
def test_traverses_chains_to_root(spark, length):
    nodes_df = make_themes_df(spark, make_chain(length))
    nearest_df = hierarchy.find_nearest_flagged(nodes_df, col("id") == 0)
    assert_same_rows(nearest_df, [(node, 0, node) for node in range(length)])

    leaf_df = hierarchy.resolve_roots(nodes_df).filter(col("id") == length - 1)
    path = "/".join(map(str, range(length)))
    assert_same_rows(leaf_df, [(length - 1, 0, "n0", length - 1, path)])


def test_find_invalid_nodes_reports_each_problem_type(spark):
    parents = {1: None, 2: 2, 3: 2, 4: 99, 5: 4, 6: 7, 7: 8, 8: 6, 9: 8, 10: 9}
    assert_same_rows(
        hierarchy.find_invalid_nodes(make_themes_df(spark, parents)).select(
            "id", "problem"
        ),
        [
            (2, "self_loop"),
            (4, "missing_parent"),
            *((node, "on_cycle") for node in (6, 7, 8)),
            *((node, "below_cycle") for node in (9, 10)),
        ],
    )
