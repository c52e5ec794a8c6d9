"""Aggregate tables for exploratory charts of the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, lit, when

from studwork.functions.aggregates import correlation, total
from studwork.operators import hierarchy, inventory, metrics
from studwork.operators.frames import create_metadata_df, union_all
from studwork.parameters import SegmentThresholds
from studwork.session import run_concurrently
from studwork.sources.catalog import Catalog


def _compute_distribution(sets: DataFrame, bucket: Column) -> DataFrame:
    """Compute the count and share of sets per bucket.

    The unpartitioned window is safe because it holds only one row per bucket.
    """
    counts = sets.groupBy(bucket).agg(count("*").alias("set_count"))
    total_sets = F.sum("set_count").over(Window.partitionBy())
    return counts.withColumn("share", col("set_count") / total_sets)


def count_sets_per_year(sets: DataFrame) -> DataFrame:
    """Return the count and share of sets per release ``year``, which may be null."""
    return _compute_distribution(sets, col("year"))


def build_licensed_breakdown(flags: DataFrame) -> DataFrame:
    """Return the count and share of licensed and original sets."""
    return _compute_distribution(flags, col("ip_dependent"))


def build_complexity_histogram(scores: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Return the count and share of sets per score bin, labelled by its lower edge."""
    lower_edge = floor(col("set_complexity_score") / bin_width) * bin_width
    return _compute_distribution(scores, lower_edge.alias("score_from"))


def build_catalog_overview(catalog: Catalog) -> DataFrame:
    """Union the year, licence and complexity distributions, with string bucket labels."""
    sets = catalog["brick_sets"]
    flags, scores = run_concurrently(
        sets.sparkSession,
        lambda: metrics.ip_dependency_flags(catalog),
        lambda: metrics.complexity_scores(catalog),
    )
    charts = {
        "year": (count_sets_per_year(sets), "coalesce(string(year), 'unknown')"),
        "licence": (
            build_licensed_breakdown(flags),
            "if(ip_dependent, 'licensed', 'original')",
        ),
        "complexity": (
            build_complexity_histogram(scores),
            "string(score_from::decimal(30, 1))",
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{chart}' AS chart", f"{label_expr} AS bucket", "set_count", "share"
        )
        for chart, (df, label_expr) in charts.items()
    )


def count_sets_per_theme(sets: DataFrame) -> DataFrame:
    """Count the sets directly assigned to each theme id in use, as ``own_sets``."""
    return sets.groupBy("theme_id").agg(count("*").alias("own_sets"))


def build_theme_breakdown(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Return each theme's direct set count and the count rolled up over its subtree."""
    rollup_df = (
        hierarchy.build_ancestor_pairs(themes)
        .join(
            count_sets_per_theme(sets).withColumnRenamed("theme_id", "id"), "id", "left"
        )
        .groupBy("ancestor_id")
        .agg(
            total("own_sets", col("id") == col("ancestor_id")).alias("own_sets"),
            total("own_sets").alias("subtree_sets"),
        )
    )
    return (
        hierarchy.with_root_flag(themes)
        .join(rollup_df, col("id") == col("ancestor_id"))
        .select(
            col("id").alias("theme_id"), "name", "is_root", "own_sets", "subtree_sets"
        )
    )


def compute_spare_bias(
    catalog: Catalog, thresholds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Measure how including spares would bias each set's size and complexity score.

    ``misjudged`` flags the sets that would be misclassified against the complexity threshold.
    """
    lines = catalog["inventory_parts"]
    unfiltered_catalog = catalog.with_tables(
        inventory_parts=lines.withColumn("is_spare", lit(False))
    )
    certified_df, with_spares_df = run_concurrently(
        lines.sparkSession,
        lambda: metrics.complexity_scores(catalog),
        lambda: metrics.complexity_scores(unfiltered_catalog).selectExpr(
            "set_num",
            "non_spare_parts AS all_lines",
            "set_complexity_score AS score_with_spares",
        ),
    )
    score = col("set_complexity_score")
    biased_score = col("score_with_spares")
    return certified_df.join(with_spares_df, "set_num").select(
        "set_num",
        "non_spare_parts",
        "all_lines",
        (col("all_lines") / col("non_spare_parts") - 1).alias("line_inflation"),
        score,
        biased_score,
        (
            (score > thresholds.complexity) != (biased_score > thresholds.complexity)
        ).alias("misjudged"),
    )


def compare_traits_by_licence(catalog: Catalog) -> DataFrame:
    """Compute the means of five traits by licence status, and their correlation with that status."""
    lines = inventory.with_transparency(catalog["inventory_parts"], catalog["colors"])
    lines = inventory.with_material(lines, catalog["brick_parts"])
    spark = lines.sparkSession
    flags, set_metrics = run_concurrently(
        spark,
        lambda: metrics.ip_dependency_flags(catalog),
        lambda: metrics.compute_set_metrics(
            catalog.with_tables(inventory_parts=lines),
            non_plastic_lines=count_if(inventory.is_non_plastic()),
            **inventory.transparency_counts(),
        ),
    )
    line_traits = set_metrics.selectExpr(
        "set_num",
        "set_complexity_score",
        "figure_density",
        "try_divide(transparent_lines, colored_lines) AS transparent_ratio",
        "non_plastic_lines / non_spare_parts AS non_plastic_share",
    )
    figure_traits = inventory.count_premium_figures(
        catalog["inventories"], catalog["inventory_minifigs"], catalog["minifigs"]
    ).select("set_num", "premium_share")

    trait_cols = line_traits.columns[1:] + figure_traits.columns[1:]
    unpivoted_df = union_all(
        df.unpivot("set_num", None, "trait", "value")
        for df in (line_traits, figure_traits)
    )
    placeholder_df = create_metadata_df(spark, zip(trait_cols), "trait string")
    is_licensed = col("ip_dependent")
    value = col("value")
    return (
        union_all(
            [
                unpivoted_df.filter(value.isNotNull()).join(flags, "set_num"),
                placeholder_df,
            ]
        )
        .groupBy("trait")
        .agg(
            count_if(is_licensed).alias("licensed_sets"),
            count_if(~is_licensed).alias("original_sets"),
            avg(when(is_licensed, value)).alias("licensed_mean"),
            avg(when(~is_licensed, value)).alias("original_mean"),
            correlation(value, is_licensed.cast("double")).alias("correlation"),
        )
    )
