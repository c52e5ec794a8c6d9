"""Select and aggregate the current version of each set's inventory (bill of materials).

Inventory lines can be heavily skewed towards one inventory. Measures are therefore pre-aggregated
per inventory, where map-side aggregation absorbs the skew, before they are joined to their sets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    row_number,
    shiftright,
    struct,
    trim,
    try_divide,
    when,
)

from studwork.functions.aggregates import alias_expressions, sum_columns, total
from studwork.operators.sizing import with_lookup_join_hint, with_peer_join_hint
from studwork.parameters import PREMIUM_FIGURE_PIECES


def get_latest_versions(inventories: DataFrame) -> DataFrame:
    """Return each set's highest ``version``, ignoring rows with a null set number or version."""
    versioned = inventories.dropna(subset=["set_num", "version"])
    return versioned.groupBy("set_num").agg(F.max("version").alias("version"))


def get_current_inventories(inventories: DataFrame) -> DataFrame:
    """Return the inventories at each set's latest version, including ties."""
    latest_versions = with_peer_join_hint(get_latest_versions(inventories))
    return inventories.join(latest_versions, ["set_num", "version"], "semi").select(
        col("id").alias("inventory_id"), "set_num", "version"
    )


def exclude_spares(lines: DataFrame) -> DataFrame:
    """Filter out spare lines. Lines with a null ``is_spare`` are also dropped."""
    return lines.filter(~col("is_spare"))


def join_current_inventories(df: DataFrame, inventories: DataFrame) -> DataFrame:
    """Keep the rows whose ``inventory_id`` is current and add the inventory's ``set_num``."""
    return df.join(
        with_lookup_join_hint(get_current_inventories(inventories).drop("version")),
        "inventory_id",
    )


def get_current_lines(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each set's bill of materials: the non-spare lines of its current inventories."""
    return join_current_inventories(exclude_spares(lines), inventories).select(
        "set_num", "inventory_id", "part_num", "color_id", "quantity"
    )


def sum_per_set(
    inventories: DataFrame, lines: DataFrame, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate additive ``measures`` over the lines of each set's current inventories."""
    inventory_totals = lines.groupBy("inventory_id", *by).agg(
        *alias_expressions(measures)
    )
    current_totals = _join_sums_to_current_inventories(inventory_totals, inventories)
    return current_totals.groupBy("set_num", *by).agg(*sum_columns(measures))


def color_block() -> Column:
    """Return the index of the ``block`` of 64 colour ids that contains a line's colour.

    Colour ids are dense, so the colours in use are encoded as one 64-bit mask per block. Bitmasks
    support partial aggregation like sums, and shuffle far fewer rows than distinct colours would.
    """
    return shiftright("color_id", 6).alias("block")


def color_mask() -> Column:
    """Return an aggregate expression for the bitmask of colours used in one ``color_block``."""
    return expr("bit_or(shiftleft(1L, int(color_id & 63))) AS mask")


def count_colors_in_masks() -> Column:
    """Return an aggregate expression counting ``unique_colors``, given one bitmask per block."""
    return coalesce(F.sum(bit_count("mask")), lit(0)).alias("unique_colors")


def sum_with_unique_colors(
    inventories: DataFrame, lines: DataFrame, **measures: Column
) -> DataFrame:
    """Additive aggregates over each set's current lines, and its exact ``unique_colors``."""
    inventory_totals = (
        exclude_spares(lines)
        .groupBy("inventory_id", color_block())
        .agg(*alias_expressions(measures), color_mask())
    )
    return (
        _join_sums_to_current_inventories(inventory_totals, inventories)
        .groupBy("set_num", "block")
        .agg(*sum_columns(measures), bit_or("mask").alias("mask"))
        .groupBy("set_num")
        .agg(*sum_columns(measures), count_colors_in_masks())
    )


def count_lines_per_set(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Each set's ``non_spare_parts``: its number of current lines, whatever their quantity."""
    return sum_per_set(inventories, exclude_spares(lines), non_spare_parts=count("*"))


def with_total_figures(
    sets: DataFrame, inventories: DataFrame, figure_lines: DataFrame
) -> DataFrame:
    """Add ``total_figures`` from each set's current inventories, defaulting to 0."""
    totals = sum_per_set(inventories, figure_lines, total_figures=F.sum("quantity"))
    return sets.join(totals, "set_num", "left").fillna({"total_figures": 0})


def with_transparency(lines: DataFrame, colors: DataFrame) -> DataFrame:
    """Add ``is_transparent``: null for an unknown colour, false if ``is_trans`` is null."""
    flags = colors.selectExpr("id AS color_id", "is_trans IS TRUE AS is_transparent")
    return lines.join(flags, "color_id", "left")


def transparency_counts() -> dict[str, Column]:
    """Return known-colour and transparent line count aggregates for ``with_transparency`` rows."""
    return {
        "colored_lines": count("is_transparent"),
        "transparent_lines": count_if("is_transparent"),
    }


def compute_transparent_ratios(
    inventories: DataFrame, lines: DataFrame, colors: DataFrame
) -> DataFrame:
    """Each set's share of transparent lines, among its current lines in a known colour."""
    colored_lines = with_transparency(exclude_spares(lines), colors).filter(
        "is_transparent IS NOT NULL"
    )
    return sum_per_set(inventories, colored_lines, **transparency_counts()).selectExpr(
        "set_num",
        "colored_lines AS line_count",
        "transparent_lines",
        "transparent_lines / colored_lines AS transparent_ratio",
    )


def count_pieces_per_set(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Count pieces per set with and without spares; ``inflation`` is spares over non-spares."""
    is_spare = col("is_spare")
    return sum_per_set(
        inventories,
        lines,
        pieces=total("quantity", ~is_spare),
        spare_pieces=total("quantity", is_spare),
    ).withColumns(
        {
            "pieces_with_spares": col("pieces") + col("spare_pieces"),
            "inflation": try_divide("spare_pieces", "pieces"),
        }
    )


def with_material(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each line's ``material``, trimmed and lowercased, or ``unknown`` if missing or blank."""
    material = nullif(lower(trim("part_material")), lit(""))
    materials = parts.select("part_num", material.alias("material"))
    return lines.join(with_lookup_join_hint(materials), "part_num", "left").fillna(
        {"material": "unknown"}
    )


def is_non_plastic() -> Column:
    """Return whether ``material`` is known and is not plastic."""
    return ~col("material").isin("plastic", "unknown")


def compute_material_mix(
    inventories: DataFrame, lines: DataFrame, parts: DataFrame
) -> DataFrame:
    """Each set's current lines by material, and the share known not to be plastic."""
    lines_with_material = with_material(exclude_spares(lines), parts)
    material_counts = sum_per_set(
        inventories, lines_with_material, by=["material"], line_count=count("*")
    )

    set_window = Window.partitionBy("set_num")
    set_line_count = F.sum("line_count").over(set_window)
    non_plastic_count = F.sum(when(is_non_plastic(), col("line_count")).otherwise(0))
    return material_counts.withColumns(
        {
            "share": col("line_count") / set_line_count,
            "non_plastic_share": non_plastic_count.over(set_window) / set_line_count,
        }
    )


def get_dominant_categories(
    inventories: DataFrame, lines: DataFrame, parts: DataFrame
) -> DataFrame:
    """Each set's ``part_cat_id``: the one most of its current lines have; the lowest of a tie."""
    categories = parts.select("part_num", "part_cat_id").dropna()
    lines_with_category = exclude_spares(lines).join(
        with_lookup_join_hint(categories), "part_num"
    )
    category_counts = sum_per_set(
        inventories, lines_with_category, by=["part_cat_id"], line_count=count("*")
    )
    dominant_category = min_by("part_cat_id", struct(-col("line_count"), "part_cat_id"))
    return category_counts.groupBy("set_num").agg(
        dominant_category.alias("part_cat_id")
    )


def count_premium_figures(
    inventories: DataFrame,
    figure_lines: DataFrame,
    figures: DataFrame,
    piece_threshold: int = PREMIUM_FIGURE_PIECES,
) -> DataFrame:
    """Count each set's total and premium figures and compute the premium share.

    A figure is premium if it has more than ``piece_threshold`` pieces.
    """
    premium_figures = figures.filter(col("num_parts") > piece_threshold).select(
        "fig_num", lit(True).alias("is_premium")
    )
    return sum_per_set(
        inventories,
        figure_lines.join(premium_figures, "fig_num", "left"),
        total_figures=total("quantity"),
        premium_figures=total("quantity", col("is_premium")),
    ).withColumn("premium_share", try_divide("premium_figures", "total_figures"))


def diff_latest_versions(inventories: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the part-colour pairs whose quantity differs between a set's two latest versions."""
    version_window = Window.partitionBy("set_num").orderBy(desc("version"))
    latest_two_versions = (
        inventories.dropna(subset=["set_num", "version"])
        .select("set_num", "version")
        .distinct()
        .withColumn("recency", row_number().over(version_window))
        .filter("recency <= 2")
        .groupBy("set_num")
        .agg(
            F.min("version").alias("old_version"), F.max("version").alias("new_version")
        )
        .filter("old_version < new_version")
        .withColumn("version", explode(array("old_version", "new_version")))
    )
    inventories_to_compare = inventories.withColumnRenamed("id", "inventory_id").join(
        latest_two_versions, ["set_num", "version"]
    )

    def sum_version_quantity(version_column: str) -> Column:
        return F.sum(when(col("version") == col(version_column), col("quantity")))

    old_qty = col("old_quantity")
    new_qty = col("new_quantity")
    change_kind = (
        when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        exclude_spares(lines)
        .dropna(subset=["part_num", "color_id", "quantity"])
        .join(with_lookup_join_hint(inventories_to_compare), "inventory_id")
        .groupBy("set_num", "part_num", "color_id", "old_version", "new_version")
        .agg(
            sum_version_quantity("old_version").alias("old_quantity"),
            sum_version_quantity("new_version").alias("new_quantity"),
        )
        .filter(~old_qty.eqNullSafe(new_qty))
        .withColumn("change_kind", change_kind)
    )


def _join_sums_to_current_inventories(
    inventory_totals: DataFrame, inventories: DataFrame
) -> DataFrame:
    """Join like ``join_current_inventories``, but for totals, which are cheap to shuffle."""
    current_inventories = with_peer_join_hint(
        get_current_inventories(inventories).drop("version")
    )
    return inventory_totals.join(current_inventories, "inventory_id")
