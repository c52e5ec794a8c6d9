"""Queries for the certified metrics and the segments and chart data derived from them."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import features, metrics, reports
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table


def ip_dependency_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each set's theme belongs to a licensed franchise."""
    return metrics.ip_dependency_flags(Catalog.from_folder(spark, folder))


def set_complexity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each set by its size relative to the theme mean, weighted by colour variety."""
    return metrics.complexity_scores(Catalog.from_folder(spark, folder))


def complexity_by_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the complexity score from piece counts instead of inventory line counts."""
    return metrics.compute_complexity_by_pieces(Catalog.from_folder(spark, folder))


def figure_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each set's figures per non-spare inventory line."""
    return metrics.figure_densities(Catalog.from_folder(spark, folder))


def set_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set's standard profile: name, year and all three certified metrics."""
    return metrics.build_set_profiles(Catalog.from_folder(spark, folder))


def top_complex_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most complex sets, with their names."""
    return metrics.get_most_complex_sets(Catalog.from_folder(spark, folder))


def theme_mean_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each theme's mean number of current lines per set: the yardstick of the complexity score."""
    return metrics.compute_theme_means(
        metrics.compute_set_sizes(Catalog.from_folder(spark, folder))
    )


def set_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Flag complex, collector and transparent-heavy sets, and assign each set a segment."""
    traits = metrics.set_traits(Catalog.from_folder(spark, folder))
    return features.with_segments(traits).select(
        "set_num",
        "ip_dependent",
        "is_complex",
        "is_collector",
        "is_transparent_heavy",
        "segment",
    )


def catalog_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for three exploratory bar charts: year, licence status and complexity."""
    return reports.build_catalog_overview(Catalog.from_folder(spark, folder))


def sets_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sets released in each year."""
    return reports.count_sets_per_year(read_table(spark, folder, "brick_sets"))


def licensed_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count licensed and original sets."""
    return reports.build_licensed_breakdown(ip_dependency_flag(spark, folder))


def complexity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of complexity scores with a bin width of 0.5."""
    return reports.build_complexity_histogram(set_complexity_score(spark, folder))


def licensed_trait_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare licensed and original sets on figures, premium figures and unusual materials."""
    return reports.compare_traits_by_licence(Catalog.from_folder(spark, folder))


def spare_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much including spares would bias each set's size and complexity score."""
    return reports.compute_spare_bias(Catalog.from_folder(spark, folder))
