"""Trace each element to the sets that use it and the source files of its inventory lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, struct

from studwork.functions.aggregates import total
from studwork.operators import inventory
from studwork.operators.merges import with_source_columns
from studwork.operators.metrics import resolve_theme_licences
from studwork.operators.sizing import with_lookup_join_hint, repartition_by_keys
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize

_COUNT_COLUMNS = [
    "line_count",
    "set_count",
    "licensed_sets",
    "pieces",
    "delivered_lines",
    "source_files",
]


def build_element_lineage(catalog: Catalog) -> DataFrame:
    """One row per element, used or not, over the current lines of the catalog's sets.

    The newest file among those that delivered its lines is ``last_file_id``. Distinct sets and
    files are counted across tasks, so an element may be on any share of the lines.
    """
    sets = catalog["brick_sets"].join(
        resolve_theme_licences(catalog["themes"]), "theme_id", "left"
    )
    # Materialize so Spark can split skewed inventories; it cannot when joining to an aggregate.
    inventory_sets = materialize(
        inventory.get_current_inventories(catalog["inventories"])
        .join(sets, "set_num")
        .select("inventory_id", "set_num", "ip_dependent")
    )
    lines = inventory.exclude_spares(with_source_columns(catalog["inventory_parts"]))
    return (
        catalog["brick_parts"]
        .select("part_num")
        .join(_aggregate_usage(lines, inventory_sets), "part_num", "left")
        .join(_aggregate_deliveries(lines, inventory_sets), "part_num", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def _aggregate_usage(lines: DataFrame, inventory_sets: DataFrame) -> DataFrame:
    current_lines = lines.join(with_lookup_join_hint(inventory_sets), "inventory_id")
    return (
        repartition_by_keys(
            current_lines, "part_num", "set_num", row_count=lines.count()
        )
        .groupBy("part_num", "set_num")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("pieces"),
            bool_or("ip_dependent").alias("is_licensed"),
        )
        .groupBy("part_num")
        .agg(
            total("lines").alias("line_count"),
            count("*").alias("set_count"),
            count_if("is_licensed").alias("licensed_sets"),
            total("pieces").alias("pieces"),
        )
    )


def _aggregate_deliveries(lines: DataFrame, inventory_sets: DataFrame) -> DataFrame:
    feed_lines = lines.filter("source_file_id IS NOT NULL")
    current_lines = feed_lines.join(
        with_lookup_join_hint(inventory_sets.select("inventory_id")), "inventory_id"
    )
    latest_source = F.max(struct("source_week", "source_file_id"))
    return (
        repartition_by_keys(
            current_lines, "part_num", "source_file_id", row_count=feed_lines.count()
        )
        .groupBy("part_num", "source_file_id")
        .agg(count("*").alias("lines"), F.max("source_week").alias("source_week"))
        .groupBy("part_num")
        .agg(
            total("lines").alias("delivered_lines"),
            count("*").alias("source_files"),
            latest_source["source_file_id"].alias("last_file_id"),
            latest_source["source_week"].alias("last_feed_week"),
        )
    )
