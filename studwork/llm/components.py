"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from studwork.llm.groups import with_group_aggregates
from studwork.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``parent``, the smallest id in its connected component.

    ``edges`` has two id columns. The smallest id in a component gets no row of its own.
    """
    id_cols = edges.columns
    star_edges = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    star_edges = materialize(star_edges.filter("node != parent").distinct())
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    return star_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("smallest"))
    )
    return not degrees.filter("links > 1 AND smallest < node").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among it and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges),
        "node",
        {"smallest": F.min("neighbour")},
        spread_by="neighbour",
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(smallest, node) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    edges_with_min = with_group_aggregates(
        edges, "node", {"smallest": F.min("parent")}, spread_by="parent"
    )
    return edges_with_min.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
