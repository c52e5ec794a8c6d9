"""Compute the certified set metrics: licence dependency, complexity and figure density.

The metrics intentionally cover different sets. The licence flag requires a known theme, the
complexity score a non-null theme id and current lines, and the density only current lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, ln, try_divide

from studwork.functions.aggregates import total
from studwork.operators import hierarchy, inventory
from studwork.operators.sizing import with_peer_join_hint
from studwork.session import run_concurrently
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize


def complexity(size_column: str = "non_spare_parts") -> Column:
    """Return a set's size divided by ``theme_mean``, weighted by log-scaled ``unique_colors``."""
    color_weight = 1 + ln(1 + col("unique_colors"))
    return F.round(col(size_column) / col("theme_mean") * color_weight, 4)


def figure_density_expr() -> Column:
    """Return a set's ``total_figures`` per non-spare line."""
    return F.round(col("total_figures") / col("non_spare_parts"), 6)


def transparent_ratio_expr() -> Column:
    """Return ``transparent_lines`` divided by ``colored_lines``, or 0 if no colour is known."""
    return coalesce(try_divide("transparent_lines", "colored_lines"), lit(0.0))


def resolve_theme_licences(themes: DataFrame) -> DataFrame:
    """Resolve each theme's licence flag, its nearest licensed root and the hop count to it."""
    return hierarchy.find_nearest_flagged(themes, col("is_licensed_root")).select(
        col("id").alias("theme_id"),
        col("flagged_id").isNotNull().alias("ip_dependent"),
        col("flagged_id").alias("licensed_id"),
        "hops",
    )


def sets_with_licence(catalog: Catalog) -> DataFrame:
    """Return the sets that have a known theme, with ``ip_dependent`` added."""
    flags = resolve_theme_licences(catalog["themes"]).select("theme_id", "ip_dependent")
    return catalog["brick_sets"].join(flags, "theme_id")


def ip_dependency_flags(catalog: Catalog) -> DataFrame:
    """Flag whether each set's theme, or any ancestor theme, is a licensed franchise."""
    return sets_with_licence(catalog).select("set_num", "theme_id", "ip_dependent")


def compute_set_sizes(
    catalog: Catalog, *set_columns: str, **measures: Column
) -> DataFrame:
    """Each set that has a theme id and current lines, with the size of those lines.

    That is their number (``non_spare_parts``), their ``unique_colors`` and any further
    ``measures``, which must be additive aggregates.
    """
    totals = inventory.sum_with_unique_colors(
        catalog["inventories"],
        catalog["inventory_parts"],
        non_spare_parts=count("*"),
        **measures
    )
    sets = catalog["brick_sets"].select("set_num", "theme_id", *set_columns)
    return with_peer_join_hint(sets.filter("theme_id IS NOT NULL")).join(
        totals, "set_num"
    )


def compute_theme_means(
    sets: DataFrame, size_column: str = "non_spare_parts"
) -> DataFrame:
    """Average ``size_column`` per theme as ``theme_mean``, without rolling up subthemes."""
    return sets.groupBy("theme_id").agg(avg(size_column).alias("theme_mean"))


def with_theme_mean(sets: DataFrame, size_column: str = "non_spare_parts") -> DataFrame:
    """Add ``theme_mean`` using a join, since a window would put a large theme in a single task.

    The sets are read twice, so they are materialized to avoid re-aggregating their lines. The
    means are materialized so that Spark knows how small they are before it starts to shuffle the
    sets by theme.
    """
    materialized_sets = materialize(sets)
    return materialized_sets.join(
        materialize(compute_theme_means(materialized_sets, size_column)), "theme_id"
    )


def complexity_scores(catalog: Catalog) -> DataFrame:
    """Each set's number of current lines relative to its theme, weighted by colour variety."""
    return with_theme_mean(compute_set_sizes(catalog)).select(
        "set_num",
        "theme_id",
        "non_spare_parts",
        "unique_colors",
        F.round("theme_mean", 2).alias("avg_non_spare_parts_by_theme"),
        complexity().alias("set_complexity_score"),
    )


def compute_complexity_by_pieces(catalog: Catalog) -> DataFrame:
    """Compute the complexity score using total quantity instead of line count as the set size."""
    sets = compute_set_sizes(catalog, pieces=total("quantity")).filter("pieces > 0")
    return with_theme_mean(sets, "pieces").select(
        "set_num",
        "theme_id",
        "pieces",
        "unique_colors",
        col("theme_mean").alias("theme_mean_pieces"),
        complexity("pieces").alias("piece_score"),
    )


def get_most_complex_sets(catalog: Catalog, k: int = 10) -> DataFrame:
    """Return the top ``k`` sets by complexity, with names, breaking ties by lowest ``set_num``."""
    sort_order = [desc("set_complexity_score"), "set_num"]
    top_sets = complexity_scores(catalog).orderBy(*sort_order).limit(k)
    return top_sets.join(
        catalog["brick_sets"].select("set_num", "name"), "set_num"
    ).orderBy(*sort_order)


def figure_densities(catalog: Catalog) -> DataFrame:
    """Compute each set's figures per current line, a measure of its appeal to collectors."""
    line_counts = inventory.count_lines_per_set(
        catalog["inventories"], catalog["inventory_parts"]
    )
    return _with_total_figures(line_counts, catalog).select(
        "set_num",
        "total_figures",
        "non_spare_parts",
        figure_density_expr().alias("figure_density"),
    )


def compute_set_metrics(
    catalog: Catalog, *set_columns: str, **measures: Column
) -> DataFrame:
    """Extend ``compute_set_sizes`` with complexity and density, in one pass over the lines."""
    sets = _with_total_figures(
        compute_set_sizes(catalog, *set_columns, **measures), catalog
    )
    return with_theme_mean(sets).withColumns(
        {"set_complexity_score": complexity(), "figure_density": figure_density_expr()}
    )


def build_set_profiles(catalog: Catalog) -> DataFrame:
    """Return the name, year and certified metrics of each set that has all three metrics."""
    return _compute_certified_metrics(catalog, "name", "year").select(
        "set_num",
        "name",
        "year",
        "ip_dependent",
        "set_complexity_score",
        "figure_density",
    )


def set_traits(catalog: Catalog) -> DataFrame:
    """Build the segmentation and model features for each profiled set.

    These are the certified metrics, ``transparent_ratio``, ``year`` and ``theme_id``, plus the
    ``theme_mean`` and ``total_figures`` needed to rescore the set when its lines change.
    """
    lines = inventory.with_transparency(catalog["inventory_parts"], catalog["colors"])
    enriched_catalog = catalog.with_tables(inventory_parts=lines)
    return _compute_certified_metrics(
        enriched_catalog, "year", **inventory.transparency_counts()
    ).select(
        "set_num",
        "year",
        "theme_id",
        "theme_mean",
        "total_figures",
        "ip_dependent",
        "set_complexity_score",
        "figure_density",
        transparent_ratio_expr().alias("transparent_ratio"),
    )


def _with_total_figures(sets: DataFrame, catalog: Catalog) -> DataFrame:
    return inventory.with_total_figures(
        sets, catalog["inventories"], catalog["inventory_minifigs"]
    )


def _compute_certified_metrics(
    catalog: Catalog, *set_columns: str, **measures: Column
) -> DataFrame:
    """Compute all three metrics, running hierarchy traversal and line aggregation concurrently."""
    themes = catalog["themes"]
    sets, licences = run_concurrently(
        themes.sparkSession,
        lambda: compute_set_metrics(catalog, *set_columns, **measures),
        lambda: resolve_theme_licences(themes),
    )
    return sets.join(licences, "theme_id")
