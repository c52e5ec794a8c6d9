"""Point-in-time (SCD Type 2) history of each catalog set, rebuilt from the weekly feed.

Nothing is recomputed week by week. Each catalog row and each delivery starts a validity period,
and a set's metrics are computed only on days when a period of one of its inventories starts or
ends. Windows hold at most one row per feed week, regardless of inventory or set size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    struct,
    unix_date,
    when,
)

from studwork.functions.aggregates import alias_expressions, sum_columns, total
from studwork.operators import feed, inventory
from studwork.operators.frames import union_all
from studwork.operators.metrics import transparent_ratio_expr
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize

_SET_COLUMNS = ("year", "theme_id")
_INVENTORY_COLUMNS = (
    "version",
    "non_spare_parts",
    "unique_colors",
    "total_figures",
    "transparent_ratio",
)
STATE_COLUMNS = (*_SET_COLUMNS, *_INVENTORY_COLUMNS)

# Days are counted from the Unix epoch. This sentinel sorts initial catalog rows before any date.
_INITIAL_LOAD_DAY = -(2**40)
_LINE_COUNT_COLUMNS = ("non_spare_parts", "colored_lines", "transparent_lines")


def set_history(catalog: Catalog, validated_df: DataFrame) -> DataFrame:
    """Return one row per set and period in which its ``STATE_COLUMNS`` were unchanged.

    ``validated_df`` holds the validated feed records, each effective from its ``feed_week``.
    ``valid_from`` is null for a state that predates the feed. ``valid_to`` is exclusive, and null
    for the current state.
    """
    sets = _get_row_versions(catalog, validated_df, "brick_sets").select(
        "set_num", "day", struct(*_SET_COLUMNS).alias("listing")
    )
    snapshots = _forward_fill(
        "set_num", listing=sets, contents=_build_contents_history(catalog, validated_df)
    )
    states = (
        snapshots.filter("listing IS NOT NULL")
        .select("set_num", "day", "listing.*", "contents.*")
        .fillna(0, _INVENTORY_COLUMNS[1:])
    )
    set_window = Window.partitionBy("set_num").orderBy("day")
    state = struct(*STATE_COLUMNS)
    valid_from = date_from_unix_date(col("day").try_cast("int"))
    return (
        states.withColumn("is_new", ~state.eqNullSafe(lag(state).over(set_window)))
        .filter("is_new")
        .select(
            "set_num",
            row_number().over(set_window).alias("period_no"),
            valid_from.alias("valid_from"),
            lead(valid_from).over(set_window).alias("valid_to"),
            *STATE_COLUMNS,
        )
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each set's state on ``as_of_date``, excluding later deliveries."""
    has_started, has_ended = (
        (col(bound) <= as_of_date) for bound in ("valid_from", "valid_to")
    )
    is_effective = coalesce(has_started, lit(True)) & ~has_ended.eqNullSafe(True)
    return history.filter(is_effective).select("set_num", *STATE_COLUMNS)


def _effective_day() -> Column:
    return coalesce(unix_date("feed_week"), lit(_INITIAL_LOAD_DAY)).alias("day")


def _get_row_versions(
    catalog: Catalog, validated_df: DataFrame, table: str
) -> DataFrame:
    """Return initial rows and the latest record per key and week, with their effective ``day``."""
    key = feed.get_upsert_key(table)
    values = struct([name for name in catalog[table].columns if name != key])
    return (
        union_all([catalog[table], feed.get_accepted_records(validated_df, table)])
        .groupBy(key, _effective_day())
        .agg(max_by(values, struct("file_id", "line_no")).alias("row"))
        .select(key, "day", "row.*")
    )


def _forward_fill(key: str, **changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into one row per key and change day, forward-filling each named column."""
    running_window = Window.partitionBy(key).orderBy("day")
    return (
        union_all(changes.values())
        .repartition(key)
        .groupBy(key, "day")
        .agg(*(first(name, ignorenulls=True).alias(name) for name in changes))
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in changes
            }
        )
    )


def _aggregate_part_lists(catalog: Catalog, validated_df: DataFrame) -> DataFrame:
    """Aggregate non-spare parts into colour ``blocks`` per inventory and effective ``day``."""
    feed_lines = feed.get_accepted_records(validated_df, "inventory_parts")
    lines = union_all([catalog["inventory_parts"], feed_lines])
    is_non_spare = ~col("is_spare")
    lines = lines.withColumn("color_id", when(is_non_spare, col("color_id")))
    agg_exprs = {
        "non_spare_parts": count_if(is_non_spare),
        **inventory.transparency_counts(),
    }
    week_window = Window.partitionBy("inventory_id", "day")
    return (
        inventory.with_transparency(lines, catalog["colors"])
        .groupBy("inventory_id", _effective_day(), "file_id", inventory.color_block())
        .agg(*alias_expressions(agg_exprs), inventory.color_mask())
        .withColumn("newest_file", F.max("file_id").over(week_window))
        .filter("file_id <=> newest_file")
        .groupBy("inventory_id", "day")
        .agg(
            collect_list(struct("block", "mask", *_LINE_COUNT_COLUMNS)).alias("blocks")
        )
    )


def _inventory_periods(catalog: Catalog, validated_df: DataFrame) -> DataFrame:
    """Return the periods in which an inventory's set, version and part list are unchanged."""
    headers = _get_row_versions(catalog, validated_df, "inventories").select(
        col("id").alias("inventory_id"),
        "day",
        struct("set_num", "version").alias("header"),
    )
    figure_lines = catalog["inventory_minifigs"]
    figure_counts = figure_lines.groupBy("inventory_id").agg(
        F.sum("quantity").alias("figures")
    )
    period_end = lead("day").over(Window.partitionBy("inventory_id").orderBy("day"))
    return (
        _forward_fill(
            "inventory_id",
            header=headers,
            blocks=_aggregate_part_lists(catalog, validated_df),
        )
        .withColumn("closes", period_end)
        .selectExpr("inventory_id", "header.*", "blocks", "day AS opens", "closes")
        .dropna(subset=["set_num", "version"])
        .join(figure_counts, "inventory_id", "left")
    )


def _build_contents_history(catalog: Catalog, validated_df: DataFrame) -> DataFrame:
    """Compute the ``contents`` of each set's highest version at every period boundary."""
    periods = materialize(_inventory_periods(catalog, validated_df))
    boundaries = explode(array_compact(array("opens", "closes")))
    boundary_days = materialize(
        periods.select("set_num", boundaries.alias("day")).distinct()
    )
    versions = (
        periods.join(boundary_days, "set_num")
        .filter("opens <= day AND (day < closes OR closes IS NULL)")
        .select("*", posexplode_outer("blocks").alias("block_no", "sums"))
        .select("*", "sums.*")
        .groupBy("set_num", "day", "version", "block")
        .agg(
            *sum_columns(_LINE_COUNT_COLUMNS),
            bit_or("mask").alias("mask"),
            total("figures", expr("coalesce(block_no, 0) = 0")).alias("total_figures"),
        )
        .groupBy("set_num", "day", "version")
        .agg(
            *sum_columns([*_LINE_COUNT_COLUMNS, "total_figures"]),
            inventory.count_colors_in_masks(),
        )
        .withColumn("transparent_ratio", transparent_ratio_expr())
        .select("set_num", "day", struct(*_INVENTORY_COLUMNS).alias("contents"))
    )
    # A set with no inventory left gets a struct of nulls, so stale contents aren't forward-filled.
    padded_versions = union_all([versions, boundary_days])
    highest_versions = padded_versions.groupBy("set_num", "day").agg(
        F.max("contents").alias("top")
    )
    return highest_versions.select("set_num", "day", struct("top.*").alias("contents"))
