"""Data quality checks for constraints that the catalog declares but does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from studwork.functions.aggregates import total
from studwork.operators import hierarchy, inventory
from studwork.operators.frames import union_all
from studwork.operators.reports import count_sets_per_theme
from studwork.operators.sizing import with_peer_join_hint, repartition_by_keys
from studwork.sources.catalog import Catalog
from studwork.sources.schemas import PRIMARY_KEYS, FOREIGN_KEYS, PrimaryKey, ForeignKey


def _with_key_metadata(df: DataFrame, key: PrimaryKey) -> DataFrame:
    return df.select(
        lit(key.table).alias("table_name"),
        lit(",".join(key.columns)).alias("key_columns"),
        "*",
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate primary key as JSON with its row count, ignoring keys with nulls."""

    def find_duplicates(key: PrimaryKey) -> DataFrame:
        keys_df = tables[key.table].select(*key.columns)
        non_null_df = repartition_by_keys(
            keys_df.dropna(), *key.columns, row_count=keys_df.count()
        )
        key_counts = non_null_df.groupBy(*key.columns).count()
        return key_counts.filter("count > 1").select(
            to_json(struct(*key.columns)).alias("key_value"),
            col("count").alias("key_rows"),
        )

    return union_all(
        _with_key_metadata(find_duplicates(key), key) for key in PRIMARY_KEYS
    )


def summarize_keys(tables: Mapping[str, DataFrame], duplicates: DataFrame) -> DataFrame:
    """Return null and duplicate counts for each primary key.

    ``duplicates`` is the output of ``find_duplicate_keys``.
    """

    def count_rows(key: PrimaryKey) -> DataFrame:
        has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in key.columns))
        return tables[key.table].agg(
            count("*").alias("row_count"), count_if(has_null_key).alias("null_key_rows")
        )

    return (
        union_all(
            [
                duplicates,
                *(_with_key_metadata(count_rows(key), key) for key in PRIMARY_KEYS),
            ]
        )
        .groupBy("table_name", "key_columns")
        .agg(
            total("row_count").alias("row_count"),
            total("null_key_rows").alias("null_key_rows"),
            count("key_rows").alias("repeated_keys"),
            (total("key_rows") - count("key_rows")).alias("surplus_rows"),
        )
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with ``orphan_rows`` counts.

    Values are aggregated before the anti join, so a skewed key is looked up only once.
    """
    parent_keys = parent_df.select(
        col(foreign_key.parent_key).alias(foreign_key.column)
    )
    return (
        child_df.filter(col(foreign_key.column).isNotNull())
        .groupBy(foreign_key.column)
        .agg(count("*").alias("orphan_rows"))
        .join(with_peer_join_hint(parent_keys), foreign_key.column, "anti")
    )


def find_catalog_orphans(catalog: Catalog) -> DataFrame:
    """Return the orphaned values of every foreign key in the catalog, cast to strings."""
    return union_all(
        find_orphans(
            catalog[foreign_key.table], catalog[foreign_key.parent], foreign_key
        ).select(
            lit(f"{foreign_key.table}.{foreign_key.column}").alias("child_column"),
            col(foreign_key.column).cast("string").alias("missing_value"),
            "orphan_rows",
        )
        for foreign_key in FOREIGN_KEYS
    )


def find_hierarchy_errors(themes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return themes whose ancestry has a self-loop, missing parent or cycle, with set counts."""
    return (
        hierarchy.find_invalid_nodes(themes)
        .withColumnRenamed("id", "theme_id")
        .join(count_sets_per_theme(sets), "theme_id", "left")
        .fillna({"own_sets": 0})
    )


def find_version_conflicts(inventories: DataFrame) -> DataFrame:
    """Return sets with multiple inventories or a null inventory version.

    ``tied`` flags sets where several inventories share the top version; metrics combine those.
    """
    return (
        inventories.filter("set_num IS NOT NULL")
        .groupBy("set_num", "version")
        .count()
        .groupBy("set_num")
        .agg(
            F.sum("count").alias("inventory_count"),
            count("version").alias("version_count"),
            total("count", col("version").isNull()).alias("null_versions"),
            F.max("version").alias("top_version"),
            coalesce(max_by("count", "version"), lit(0)).alias("at_top"),
        )
        .filter("inventory_count > 1 OR null_versions > 0")
        .withColumn("tied", col("at_top") > 1)
    )


def find_missing_metrics(catalog: Catalog) -> DataFrame:
    """Return sets excluded from the standard profile, with the reason and available metrics."""
    line_counts = (
        catalog["inventory_parts"]
        .groupBy("inventory_id")
        .agg(count_if(~col("is_spare")).alias("usable_lines"))
    )
    inventory_stats = (
        inventory.get_current_inventories(catalog["inventories"])
        .join(line_counts, "inventory_id", "left")
        .groupBy("set_num")
        .agg(
            count("*").alias("inventories"), F.sum("usable_lines").alias("usable_lines")
        )
    )
    known_themes = catalog["themes"].select(col("id").alias("known_theme"))

    has_flag = col("known_theme").isNotNull()
    has_density = (col("usable_lines") > 0).eqNullSafe(True)
    reason = (
        when(col("theme_id").isNull(), "null_theme")
        .when(~has_flag, "unknown_theme")
        .when(col("inventories").isNull(), "no_inventory")
        .when(col("usable_lines").isNull(), "empty_inventory")
        .otherwise("only_spares")
    )
    return (
        catalog["brick_sets"]
        .join(known_themes, col("theme_id") == col("known_theme"), "left")
        .join(inventory_stats, "set_num", "left")
        .filter(~(has_flag & has_density))
        .select(
            "set_num",
            reason.alias("reason"),
            has_flag.alias("has_flag"),
            (has_density & col("theme_id").isNotNull()).alias("has_score"),
            has_density.alias("has_density"),
        )
    )


def find_lifecycle_problems(sets: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per set and problem for missing or inconsistent retirement history."""
    history_stats = (
        history.filter("set_num IS NOT NULL")
        .groupBy("set_num")
        .agg(
            count("*").alias("report_count"),
            F.min("released_on").alias("first_release"),
            F.max("released_on").alias("last_release"),
            F.min("retired_on").alias("first_retirement"),
            F.max("retired_on").alias("last_retirement"),
        )
    )
    checks = {
        "no_history": "report_count = 0",
        "unknown_set": "in_catalog IS NULL",
        "no_release": "report_count > 0 AND first_release IS NULL",
        "conflicting_dates": "first_release < last_release OR first_retirement < last_retirement",
        "retired_before_release": "last_retirement < first_release",
        "year_mismatch": "year != year(first_release)",
    }
    problems = array(
        *(when(expr(condition), name) for name, condition in checks.items())
    )
    return (
        sets.select("set_num", "year", lit(True).alias("in_catalog"))
        .join(history_stats, "set_num", "full")
        .fillna({"report_count": 0})
        .select("set_num", explode(problems).alias("problem"), "report_count")
        .filter("problem IS NOT NULL")
    )


def reconcile_piece_counts(catalog: Catalog) -> DataFrame:
    """Compare each set's declared piece count, which includes spares, with its inventory total."""
    inventory_totals = inventory.sum_per_set(
        catalog["inventories"],
        catalog["inventory_parts"],
        counted_pieces=F.sum("quantity"),
    )
    declared = col("declared_pieces")
    counted = col("counted_pieces")
    status = (
        when(counted.isNull(), "not_counted")
        .when(declared.isNull(), "not_declared")
        .when(declared == counted, "match")
        .otherwise("mismatch")
    )
    return (
        catalog["brick_sets"]
        .select("set_num", col("num_parts").alias("declared_pieces"))
        .join(inventory_totals, "set_num", "left")
        .withColumns({"difference": declared - counted, "status": status})
    )
