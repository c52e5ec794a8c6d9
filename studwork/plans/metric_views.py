"""Spark SQL definitions of the certified metrics, since permanent views must be defined in SQL.

Each query returns the same rows as the corresponding operator. ``{db}`` is the database name.
"""

# A view cannot traverse a hierarchy of unbounded depth, so this table stores each theme's result.
THEME_LICENCES_TABLE = "theme_licences"

_CURRENT_INVENTORIES_CTE = """
current_inventories AS (
    SELECT id AS inventory_id, set_num
    FROM {db}.inventories
    SEMI JOIN (SELECT set_num, max(version) AS version FROM {db}.inventories GROUP BY set_num)
        USING (set_num, version)
)"""

_IP_DEPENDENCY_FLAG_QUERY = f"""
SELECT set_num, theme_id, ip_dependent
FROM {{db}}.brick_sets JOIN {{db}}.{THEME_LICENCES_TABLE} USING (theme_id)
"""

_SET_COMPLEXITY_SCORE_QUERY = f"""
WITH {_CURRENT_INVENTORIES_CTE},
color_usage AS (
    SELECT inventory_id, color_id, count(*) AS lines
    FROM {{db}}.inventory_parts WHERE NOT is_spare GROUP BY ALL
),
sized_sets AS (
    SELECT set_num, theme_id, sum(lines) AS lines, count(DISTINCT color_id) AS colors
    FROM {{db}}.brick_sets
    JOIN current_inventories USING (set_num)
    JOIN color_usage USING (inventory_id)
    GROUP BY ALL
)
SELECT
    set_num,
    theme_id,
    lines AS non_spare_parts,
    colors AS unique_colors,
    round(theme_mean, 2) AS avg_non_spare_parts_by_theme,
    round(lines / theme_mean * (1 + ln(1 + colors)), 4) AS set_complexity_score
FROM sized_sets
JOIN (SELECT theme_id, avg(lines) AS theme_mean FROM sized_sets GROUP BY ALL) USING (theme_id)
"""

_FIGURE_DENSITY_QUERY = f"""
WITH {_CURRENT_INVENTORIES_CTE},
contents AS (
    SELECT inventory_id, count(*) AS lines, 0 AS figures
    FROM {{db}}.inventory_parts WHERE NOT is_spare GROUP BY inventory_id
    UNION ALL
    SELECT inventory_id, 0, sum(quantity) FROM {{db}}.inventory_minifigs GROUP BY inventory_id
)
SELECT
    set_num,
    sum(figures) AS total_figures,
    sum(lines) AS non_spare_parts,
    round(try_divide(sum(figures), sum(lines)), 6) AS figure_density
FROM contents JOIN current_inventories USING (inventory_id)
GROUP BY set_num
HAVING non_spare_parts > 0
"""

VIEWS = {
    "ip_dependency_flag": _IP_DEPENDENCY_FLAG_QUERY,
    "set_complexity_score": _SET_COMPLEXITY_SCORE_QUERY,
    "figure_density": _FIGURE_DENSITY_QUERY,
}

# The fourth metric depends on the resale quotes, so a separate job publishes it.
PREMIUM_VIEW = "secondary_market_premium"
PREMIUM_QUERY = """
WITH latest_quotes AS (
    SELECT set_num, max(struct(quoted_at, quote_id, original_rrp, secondary_price)) AS quote
    FROM {db}.set_prices
    WHERE set_num IS NOT NULL AND quoted_at IS NOT NULL AND original_rrp > 0 AND secondary_price > 0
    GROUP BY set_num
)
SELECT
    set_num,
    quote.quote_id,
    quote.quoted_at,
    quote.original_rrp,
    quote.secondary_price,
    double(quote.secondary_price - quote.original_rrp) / double(quote.original_rrp) AS premium,
    quote.secondary_price < quote.original_rrp AS underperformer
FROM latest_quotes
"""
