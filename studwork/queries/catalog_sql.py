"""DuckDB reference SQL for the catalog queries."""

from studwork.parameters import LICENSED_THEME_IDS
from studwork.queries.market_sql import SECONDARY_MARKET_PREMIUM
from studwork.queries.metrics_sql import (
    FIGURE_DENSITY,
    IP_DEPENDENCY_FLAG,
    SET_COMPLEXITY_SCORE,
)
from studwork.sources.schemas import CATALOG_TABLES

FLAG_LICENSED_ROOTS = (
    f"SELECT *, id IN {LICENSED_THEME_IDS} AS is_licensed_root FROM themes"
)

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in CATALOG_TABLES
)


def _orphan_condition(foreign_key: str, key: str, parent_table: str) -> str:
    return (
        f"{foreign_key} IS NOT NULL"
        f" AND {foreign_key} NOT IN (SELECT {key} FROM judged_{parent_table} WHERE reason IS NULL)"
    )


LAYERED_INGEST = f"""
WITH judged_themes AS (SELECT *, NULL::VARCHAR AS reason FROM themes),
judged_brick_parts AS (SELECT *, NULL::VARCHAR AS reason FROM brick_parts),
judged_minifigs AS (SELECT *, NULL::VARCHAR AS reason FROM minifigs),
judged_colors AS (SELECT *, if(is_trans NOT IN ('t', 'f'), 'flag', NULL) AS reason FROM colors),
judged_brick_sets AS (
    SELECT *, if({_orphan_condition("theme_id", "id", "themes")}, 'link', NULL) AS reason FROM brick_sets
),
judged_inventories AS (
    SELECT *, if({_orphan_condition("set_num", "set_num", "brick_sets")}, 'link', NULL) AS reason
    FROM inventories
),
judged_inventory_parts AS (
    SELECT CASE
        WHEN is_spare NOT IN ('t', 'f') THEN 'flag'
        WHEN {_orphan_condition("inventory_id", "id", "inventories")} THEN 'link'
        WHEN {_orphan_condition("part_num", "part_num", "brick_parts")} THEN 'link'
        WHEN {_orphan_condition("color_id", "id", "colors")} THEN 'link'
    END AS reason
    FROM inventory_parts
),
judged_inventory_minifigs AS (
    SELECT CASE
        WHEN {_orphan_condition("inventory_id", "id", "inventories")} THEN 'link'
        WHEN {_orphan_condition("fig_num", "fig_num", "minifigs")} THEN 'link'
    END AS reason
    FROM inventory_minifigs
)
""" + "UNION ALL".join(
    f"""
    SELECT
        '{table}' AS table_name,
        count(*) AS raw_rows,
        count(*) FILTER (reason IS NULL) AS clean_rows,
        count(*) FILTER (reason = 'flag') AS flag_rejects,
        count(*) FILTER (reason = 'link') AS link_rejects
    FROM judged_{table}
    """ for table in CATALOG_TABLES
)

PREMIUM_VIEW_PUBLISH = f"""
SELECT
    set_num, name, quote_id, premium, underperformer,
    ip_dependent, set_complexity_score, figure_density
FROM ({SECONDARY_MARKET_PREMIUM})
LEFT JOIN brick_sets USING (set_num)
LEFT JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
LEFT JOIN ({SET_COMPLEXITY_SCORE}) USING (set_num)
LEFT JOIN ({FIGURE_DENSITY}) USING (set_num)
"""
