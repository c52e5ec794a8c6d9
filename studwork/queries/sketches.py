"""Low-cost approximate queries for very large catalogs."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import inventory, metrics, sketches
from studwork.operators.features import NUMERIC_FEATURES
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_catalog_tables


def approx_catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every catalog column."""
    return sketches.estimate_column_profile(read_catalog_tables(spark, folder))


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate set metric percentiles by licence status, for comparison with segment thresholds."""
    set_features = metrics.set_traits(Catalog.from_folder(spark, folder))
    return sketches.estimate_metric_quantiles(set_features, NUMERIC_FEATURES)


def approx_theme_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct part-colour pairs per theme, including its sub-themes."""
    return sketches.estimate_theme_variety(Catalog.from_folder(spark, folder))


def approx_common_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The elements that are on at least one in two hundred current lines."""
    catalog = Catalog.from_folder(spark, folder)
    part_lines = inventory.get_current_lines(
        catalog["inventories"], catalog["inventory_parts"]
    )
    return sketches.find_frequent_parts(part_lines)
