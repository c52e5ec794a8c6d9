"""Approximate aggregates from fixed-size sketches, for when exact results need a large shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from studwork.functions.aggregates import total
from studwork.operators import hierarchy, inventory
from studwork.operators.frames import union_all
from studwork.sources.catalog import Catalog

# 2**14 registers give HyperLogLog a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
# The frequent-items sketch has a maximum error of 3.5 / 16384, or 0.02%, of the total count.
TRACKED_ITEMS = 10_000
# Table-wide sketches are merged in two stages, so no task receives one sketch per input split.
NUM_MERGE_GROUPS = 256


def _distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HLL sketch of distinct value combinations, ignoring any with a null.

    Values are hashed first, because the sketch accepts only one column and skips empty strings.
    """
    all_non_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), HLL_PRECISION)


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % NUM_MERGE_GROUPS).groupBy(
        "_group"
    )


def estimate_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column with exact row and null counts and an approximate distinct count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        partial_aggs = _group_for_merge(df).agg(
            count("*").alias("rows"),
            *(count(column).alias(f"values_{column}") for column in df.columns),
            *(
                _distinct_sketch(column).alias(f"sketch_{column}")
                for column in df.columns
            ),
        )
        row_count = total("rows")
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - total(f"values_{column}")).alias("null_count"),
                _merged_estimate(f"sketch_{column}").alias("distinct_estimate"),
            )
            for column in df.columns
        ]
        return partial_aggs.agg(array(*column_stats).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def estimate_metric_quantiles(
    sets: DataFrame,
    metric_cols: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each metric separately for licensed and original sets."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        sets.unpivot("ip_dependent", list(metric_cols), "metric", "value")
        .groupBy("metric", "ip_dependent")
        .agg(
            count("*").alias("set_count"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "metric", "ip_dependent", "set_count", inline(arrays_zip("pct", "estimate"))
        )
        .select("metric", "ip_dependent", "pct", "set_count", "estimate")
    )


def estimate_theme_variety(catalog: Catalog) -> DataFrame:
    """Estimate the number of distinct part and colour combinations in each theme's subtree.

    Lines are aggregated into one sketch per inventory, so only sketches are shuffled for the theme
    join and the hierarchy rollup.
    """
    inventory_themes = (
        inventory.get_current_inventories(catalog["inventories"])
        .join(catalog["brick_sets"], "set_num")
        .select("inventory_id", col("theme_id").alias("id"))
    )
    theme_sketches = (
        inventory.exclude_spares(catalog["inventory_parts"])
        .filter("part_num IS NOT NULL AND color_id IS NOT NULL")
        .groupBy("inventory_id")
        .agg(
            count("*").alias("lines"),
            _distinct_sketch("part_num", "color_id").alias("sketch"),
        )
        .join(inventory_themes, "inventory_id")
        .groupBy("id")
        .agg(F.sum("lines").alias("lines"), hll_union_agg("sketch").alias("sketch"))
    )
    return (
        theme_sketches.join(hierarchy.build_ancestor_pairs(catalog["themes"]), "id")
        .groupBy(col("ancestor_id").alias("theme_id"))
        .agg(
            F.sum("lines").alias("line_count"),
            _merged_estimate("sketch").alias("variety_estimate"),
        )
    )


def find_frequent_parts(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the parts on at least ``min_share`` of the lines, using a frequent-items sketch.

    To rule out false negatives, the cutoff is 10% below ``min_share``, so parts just under that
    share may also be returned.
    """
    cutoff = 0.9 * min_share
    top_k = int(2 / cutoff)
    max_items_tracked = max(TRACKED_ITEMS, int(50 / min_share))
    partial_aggs = _group_for_merge(lines.filter("part_num IS NOT NULL")).agg(
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(part_num, {max_items_tracked})").alias("sketch"),
    )
    merged_df = partial_aggs.groupBy(lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_df.select(
        top_items.alias("part_num", "line_estimate"), "total_lines"
    ).filter(col("line_estimate") >= cutoff * col("total_lines"))
