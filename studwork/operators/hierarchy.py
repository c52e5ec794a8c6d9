"""Ancestor traversal for ``(id, parent_id)`` hierarchies of any depth, with or without cycles.

Uses pointer jumping: each node holds an aggregate of the ancestors visited so far and a pointer
to the next one. Each iteration runs a few self-joins that multiply the length of every path, so
the number of iterations is logarithmic in the depth. The tree is never collected to the driver.
Ids must be unique, which ``quality.find_duplicate_keys`` can check.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    element_at,
    explode,
    nullif,
    reverse,
    size,
    struct,
    when,
)

from studwork.sources.scratch import materialize

_SEGMENTS_PER_ITERATION = 4


def _traverse_ancestors(
    paths: DataFrame,
    merge_fn: Callable[[Column, Column], Column],
    required_length: Column,
) -> DataFrame:
    """Extend single-node ``(id, seen, next_id)`` paths upwards until they all converge.

    ``merge_fn`` combines a path's ``seen`` state with that of the path starting at its next node,
    which is null if there is no such node. ``required_length`` is the number of nodes needed to
    produce the state. If one path needs n nodes, another needs n - 1, so all have converged once
    none needs the maximum length covered so far.
    """
    max_length = 1
    merged_state = merge_fn(col("seen"), col("seen_above")).alias("seen")
    while True:
        ancestor_paths = paths.toDF("next_id", "seen_above", "next_above")
        for _ in range(_SEGMENTS_PER_ITERATION - 1):
            paths = paths.join(ancestor_paths, "next_id", "left").select(
                "id", merged_state, col("next_above").alias("next_id")
            )
        max_length *= _SEGMENTS_PER_ITERATION
        paths = materialize(paths)
        if paths.filter(required_length >= max_length).isEmpty():
            return paths


def find_nearest_flagged(nodes: DataFrame, flag: Column) -> DataFrame:
    """Find the nearest flagged ancestor of each ``id``, including the node itself.

    Returns ``id``, ``flagged_id`` and ``hops``; the last two are null if there is no such node.
    """

    def merge_states(state: Column, ancestor_state: Column) -> Column:
        merged_state = ancestor_state.withField(
            "hops", state["hops"] + ancestor_state["hops"]
        )
        return coalesce(merged_state, state)

    initial_state = struct(
        when(flag, col("id")).alias("flagged_id"),
        when(flag, 0).otherwise(1).alias("hops"),
    )
    next_id = when(flag, None).otherwise(col("parent_id"))
    hops = when(col("seen.flagged_id").isNotNull(), col("seen.hops"))
    paths = nodes.select("id", initial_state.alias("seen"), next_id.alias("next_id"))
    return _traverse_ancestors(paths, merge_states, hops + 1).select(
        "id", "seen.flagged_id", hops.alias("hops")
    )


def build_lineages(nodes: DataFrame) -> DataFrame:
    """Build the ``lineage`` of each ``id``: itself, its parent and so on, without duplicates.

    The result grows with the sum of all depths; ``find_nearest_flagged`` keeps one value per node.
    """

    def merge_lineages(lineage: Column, ancestor_lineage: Column) -> Column:
        return coalesce(array_union(lineage, ancestor_lineage), lineage)

    paths = nodes.select(
        "id", array("id").alias("seen"), col("parent_id").alias("next_id")
    )
    return _traverse_ancestors(paths, merge_lineages, size("seen")).select(
        "id", col("seen").alias("lineage")
    )


def build_ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Build an ``(id, ancestor_id)`` closure table for rollups, including self-pairs."""
    return build_lineages(nodes).select("id", explode("lineage").alias("ancestor_id"))


def with_root_flag(nodes: DataFrame) -> DataFrame:
    """Add ``is_root``: true if the node's parent is null, the node itself, or not in the table."""
    parents = nodes.select(col("id").alias("known_parent"))
    join_condition = nullif("parent_id", "id") == col("known_parent")
    return (
        nodes.join(parents, join_condition, "left")
        .withColumn("is_root", col("known_parent").isNull())
        .drop("known_parent")
    )


def _lineages_with_last_node(nodes: DataFrame) -> DataFrame:
    """Return lineages with their last node as ``top``, which is a root unless there is a cycle."""
    node_lookup = with_root_flag(nodes).select(
        col("id").alias("top_id"), struct("*").alias("top")
    )
    return (
        build_lineages(nodes)
        .withColumn("top_id", element_at("lineage", -1))
        .join(node_lookup, "top_id")
    )


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's root, depth and id path from the root; all null on or below a cycle."""
    root_exprs = {
        "root_id": col("top.id"),
        "root_name": col("top.name"),
        "depth": size("lineage") - 1,
        "id_path": array_join(reverse("lineage").cast("array<string>"), "/"),
    }
    return _lineages_with_last_node(nodes).select(
        "id",
        *(
            when(col("top.is_root"), expr).alias(name)
            for name, expr in root_exprs.items()
        )
    )


def find_invalid_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``parent_id`` and ``problem`` for nodes that violate the tree structure."""
    has_parent = col("parent_id").isNotNull()
    reaches_cycle = ~col("top.is_root")
    problem = (
        when(col("parent_id") == col("id"), "self_loop")
        .when(has_parent & (size("lineage") == 1), "missing_parent")
        .when(reaches_cycle & (col("top.parent_id") == col("id")), "on_cycle")
        .when(reaches_cycle, "below_cycle")
    )
    return (
        _lineages_with_last_node(nodes)
        .join(nodes.select("id", "parent_id"), "id")
        .select("id", "parent_id", problem.alias("problem"))
        .filter(col("problem").isNotNull())
    )
