"""Segments and model features, both derived from ``metrics.set_traits``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from studwork.functions.dates import age_bin, age_in_years
from studwork.parameters import SegmentThresholds

NUMERIC_FEATURES = ("set_complexity_score", "figure_density", "transparent_ratio")

# The declared piece count and all names are deliberately excluded: the count includes spares,
# and names are not a reliable indicator of licence status.
FEATURES = (
    "ip_dependent",
    "set_complexity_score",
    "figure_density",
    "age_bin",
    "transparent_ratio",
)


def with_age_bin(sets: DataFrame, as_of_year: int) -> DataFrame:
    """Add ``age_bin``, derived from each set's release ``year``."""
    return sets.withColumn("age_bin", age_bin(col("year"), as_of_year))


def retirement_features(traits: DataFrame, as_of_year: int) -> DataFrame:
    """Return the five retirement-risk model features for each set. All are non-null."""
    return with_age_bin(traits, as_of_year).select("set_num", *FEATURES)


def with_segments(
    traits: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Flag complex, collector and transparent-heavy sets, and add their ``segment``.

    Collector and transparent-heavy sets have distinct retirement patterns, so the segment is one
    of ``collector``, ``transparent``, ``both`` or ``standard``.
    """
    is_collector = col("figure_density") > thresholds.figure_density
    is_transparent_heavy = col("transparent_ratio") > thresholds.transparent_ratio
    segment = (
        when(is_collector & is_transparent_heavy, "both")
        .when(is_collector, "collector")
        .when(is_transparent_heavy, "transparent")
        .otherwise("standard")
    )
    return traits.withColumns(
        {
            "is_complex": col("set_complexity_score") > thresholds.complexity,
            "is_collector": is_collector,
            "is_transparent_heavy": is_transparent_heavy,
            "segment": segment,
        }
    )


def set_ages(sets: DataFrame, as_of_year: int) -> DataFrame:
    """Return each set's ``age`` in years and its ``age_bin``."""
    sets_with_age = sets.withColumn("age", age_in_years(col("year"), as_of_year))
    return with_age_bin(sets_with_age, as_of_year).select(
        "set_num", "name", "year", "theme_id", "age", "age_bin"
    )


def retirement_candidates(
    sets: DataFrame, inventories: DataFrame, as_of_year: int, older_than_years: int = 3
) -> DataFrame:
    """Return sets past the age threshold whose inventory was never revised beyond version 1."""
    old_sets = sets.filter(col("year") < as_of_year - older_than_years)
    revised_sets = inventories.filter("version > 1").select("set_num").distinct()
    return set_ages(old_sets.join(revised_sets, "set_num", "anti"), as_of_year)
