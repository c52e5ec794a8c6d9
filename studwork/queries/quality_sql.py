"""DuckDB SQL equivalents of the data-quality checks."""

from studwork.queries.inventory_sql import LATEST_INVENTORY
from studwork.queries.metrics_sql import (
    FIGURE_DENSITY,
    IP_DEPENDENCY_FLAG,
    SET_COMPLEXITY_SCORE,
)
from studwork.sources.schemas import PRIMARY_KEYS, FOREIGN_KEYS

CHECK_KEYS = "UNION ALL".join(f"""
    SELECT
        '{table}' AS table_name,
        '{",".join(columns)}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
        count(*) FILTER (complete AND n > 1) AS repeated_keys,
        coalesce(sum(n - 1) FILTER (complete), 0)::BIGINT AS surplus_rows
    FROM (
        SELECT count(*) AS n, {" AND ".join(f"{name} IS NOT NULL" for name in columns)} AS complete
        FROM {table} GROUP BY {", ".join(columns)}
    )
    """ for table, columns in PRIMARY_KEYS)

CHECK_REFERENCES = "UNION ALL".join(f"""
    SELECT
        '{table}.{column}' AS child_column,
        {column}::VARCHAR AS missing_value,
        count(*) AS orphan_rows
    FROM {table} child
    WHERE {column} IS NOT NULL
        AND NOT EXISTS (FROM {parent} parent WHERE parent.{parent_key} = child.{column})
    GROUP BY {column}
    """ for table, column, parent, parent_key in FOREIGN_KEYS)

CHECK_VERSIONS = """
SELECT
    set_num,
    count(*) AS inventory_count,
    count(DISTINCT version) AS version_count,
    count(*) - count(version) AS null_versions,
    max(version) AS top_version,
    count(*) FILTER (version = highest) AS at_top,
    at_top > 1 AS tied
FROM (SELECT *, max(version) OVER (PARTITION BY set_num) AS highest FROM inventories)
WHERE set_num IS NOT NULL
GROUP BY set_num
HAVING inventory_count > 1 OR null_versions > 0
"""

CHECK_METRIC_COVERAGE = f"""
WITH latest AS ({LATEST_INVENTORY})
SELECT * FROM (
    SELECT
        set_num,
        CASE
            WHEN theme_id IS NULL THEN 'null_theme'
            WHEN theme_id NOT IN (SELECT id FROM themes) THEN 'unknown_theme'
            WHEN set_num NOT IN (SELECT set_num FROM latest) THEN 'no_inventory'
            WHEN set_num NOT IN (
                SELECT set_num FROM latest JOIN inventory_parts USING (inventory_id)
            ) THEN 'empty_inventory'
            ELSE 'only_spares'
        END AS reason,
        set_num IN (SELECT set_num FROM ({IP_DEPENDENCY_FLAG})) AS has_flag,
        set_num IN (SELECT set_num FROM ({SET_COMPLEXITY_SCORE})) AS has_score,
        set_num IN (SELECT set_num FROM ({FIGURE_DENSITY})) AS has_density
    FROM brick_sets
)
WHERE NOT (has_flag AND has_score AND has_density)
"""

CHECK_LIFECYCLE = """
WITH problems AS (
    SELECT set_num, 'no_history' AS problem FROM brick_sets ANTI JOIN set_lifecycle USING (set_num)
    UNION
    SELECT set_num, 'unknown_set' FROM set_lifecycle ANTI JOIN brick_sets USING (set_num)
    UNION
    SELECT set_num, 'no_release' FROM set_lifecycle GROUP BY set_num HAVING count(released_on) = 0
    UNION
    SELECT set_num, 'conflicting_dates' FROM set_lifecycle GROUP BY set_num
    HAVING count(DISTINCT released_on) > 1 OR count(DISTINCT retired_on) > 1
    UNION
    SELECT set_num, 'retired_before_release' FROM set_lifecycle GROUP BY set_num
    HAVING max(retired_on) < min(released_on)
    UNION
    SELECT set_num, 'year_mismatch' FROM set_lifecycle JOIN brick_sets USING (set_num)
    GROUP BY set_num, year HAVING year <> year(min(released_on))
)
SELECT
    set_num, problem,
    (SELECT count(*) FROM set_lifecycle WHERE set_num = problems.set_num) AS report_count
FROM problems WHERE set_num IS NOT NULL
"""

CHECK_DECLARED_PARTS = f"""
SELECT
    set_num,
    num_parts AS declared_pieces,
    sum(quantity)::BIGINT AS counted_pieces,
    num_parts - counted_pieces AS difference,
    CASE
        WHEN counted_pieces IS NULL THEN 'not_counted'
        WHEN num_parts IS NULL THEN 'not_declared'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM brick_sets
LEFT JOIN ({LATEST_INVENTORY}) USING (set_num)
LEFT JOIN inventory_parts USING (inventory_id)
GROUP BY set_num, num_parts
"""
