"""Queries on the contents of each set's current inventory."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import inventory
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table


def top_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set's latest inventory version."""
    return inventory.get_latest_versions(read_table(spark, folder, "inventories"))


def latest_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inventories at each set's latest version."""
    return inventory.get_current_inventories(read_table(spark, folder, "inventories"))


def non_spare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-spare lines of all inventory versions."""
    lines = Catalog.from_folder(spark, folder)["inventory_parts"]
    return inventory.exclude_spares(lines).drop("is_spare")


def current_part_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set's bill of materials: the non-spare lines of its latest inventory."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.get_current_lines(
        catalog["inventories"], catalog["inventory_parts"]
    )


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in each set's bill of materials."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.count_lines_per_set(
        catalog["inventories"], catalog["inventory_parts"]
    )


def color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct colours in each set's bill of materials."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.sum_with_unique_colors(
        catalog["inventories"], catalog["inventory_parts"]
    )


def figure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the figures in each set's latest inventory."""
    catalog = Catalog.from_folder(spark, folder)
    sets = inventory.get_latest_versions(catalog["inventories"]).select("set_num")
    return inventory.with_total_figures(
        sets, catalog["inventories"], catalog["inventory_minifigs"]
    )


def transparent_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each set's share of transparent lines, an indicator of a premium set."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.compute_transparent_ratios(
        catalog["inventories"], catalog["inventory_parts"], catalog["colors"]
    )


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each set's pieces with and without spares."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.count_pieces_per_set(
        catalog["inventories"], catalog["inventory_parts"]
    )


def material_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each set's lines by material, and compute its non-plastic share."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.compute_material_mix(
        catalog["inventories"], catalog["inventory_parts"], catalog["brick_parts"]
    )


def premium_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Count each set's figures whose part count exceeds the premium threshold."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.count_premium_figures(
        catalog["inventories"], catalog["inventory_minifigs"], catalog["minifigs"]
    )


def inventory_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parts added, removed or changed between each set's two latest versions."""
    catalog = Catalog.from_folder(spark, folder)
    return inventory.diff_latest_versions(
        catalog["inventories"], catalog["inventory_parts"]
    )
