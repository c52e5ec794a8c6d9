"""Queries on the theme hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import hierarchy, metrics, quality, reports
from studwork.sources.catalog import Catalog


def hierarchy_propagate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each theme's nearest licensed ancestor, which may be the theme itself."""
    return metrics.resolve_theme_licences(Catalog.from_folder(spark, folder)["themes"])


def hierarchy_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each theme's root, depth and path from the root."""
    themes = Catalog.from_folder(spark, folder)["themes"]
    return hierarchy.resolve_roots(themes).withColumnRenamed("id", "theme_id")


def theme_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sets per theme, with and without its descendant themes."""
    catalog = Catalog.from_folder(spark, folder)
    return reports.build_theme_breakdown(catalog["brick_sets"], catalog["themes"])


def check_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Find self-loops, missing parents and cycles among themes, and count the affected sets."""
    catalog = Catalog.from_folder(spark, folder)
    return quality.find_hierarchy_errors(catalog["themes"], catalog["brick_sets"])
