"""DuckDB SQL equivalents of the retirement queries."""

from studwork.queries.inventory_sql import TRANSPARENT_RATIO
from studwork.queries.metrics_sql import IP_DEPENDENCY_FLAG, SET_PROFILE, SET_SEGMENTS


def age_bin(as_of_year: int) -> str:
    age = f"{as_of_year} - year::BIGINT"
    return f"""CASE
        WHEN {age} BETWEEN 0 AND 1 THEN '0-1'
        WHEN {age} BETWEEN 2 AND 3 THEN '2-3'
        WHEN {age} BETWEEN 4 AND 5 THEN '4-5'
        WHEN {age} BETWEEN 6 AND 10 THEN '6-10'
        WHEN {age} > 10 THEN '11+'
        ELSE 'unknown'
    END"""


LIFESPANS = """
SELECT * FROM (
    SELECT set_num, min(released_on) AS released_on, max(retired_on) AS retired_on
    FROM set_lifecycle WHERE set_num IS NOT NULL GROUP BY set_num
)
WHERE released_on IS NOT NULL AND (retired_on IS NULL OR retired_on >= released_on)
"""

SET_AGES = f"""
SELECT set_num, name, year, theme_id, 2026 - year::BIGINT AS age, {age_bin(2026)} AS age_bin
FROM brick_sets
"""

RETIREMENT_CANDIDATES = f"""
SELECT * FROM ({SET_AGES}) aged
WHERE age > 3 AND NOT EXISTS (FROM inventories WHERE set_num = aged.set_num AND version > 1)
"""

RETIREMENT_FEATURES = f"""
SELECT
    set_num, ip_dependent, set_complexity_score, figure_density,
    {age_bin(2026)} AS age_bin,
    coalesce(transparent_ratio, 0) AS transparent_ratio
FROM ({SET_PROFILE}) LEFT JOIN ({TRANSPARENT_RATIO}) USING (set_num)
"""

RETIREMENT_LABELS = f"""
SELECT *, CASE WHEN retired_on <= DATE '2025-07-01' THEN 1 ELSE 0 END AS label
FROM ({LIFESPANS})
WHERE released_on <= DATE '2024-01-01' AND (retired_on IS NULL OR retired_on > DATE '2024-01-01')
"""

ON_SALE = f"""
SELECT set_num FROM ({LIFESPANS})
WHERE released_on <= DATE '2026-01-01' AND (retired_on IS NULL OR retired_on > DATE '2026-01-01')
"""

LABELLED_SETS = f"""
SELECT set_num, ip_dependent, {age_bin(2024)} AS age_bin, label
FROM brick_sets
JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
JOIN ({RETIREMENT_LABELS}) USING (set_num)
"""

LICENSED_UPLIFT = f"""
SELECT
    coalesce(labelled.age_bin, 'all') AS age_bin,
    count(*) FILTER (ip_dependent) AS licensed_sets,
    count(*) FILTER (ip_dependent AND label = 1) AS licensed_retired,
    count(*) FILTER (NOT ip_dependent) AS original_sets,
    count(*) FILTER (NOT ip_dependent AND label = 1) AS original_retired,
    CASE WHEN licensed_sets > 0 AND original_retired > 0
        THEN (licensed_retired / licensed_sets) / (original_retired / original_sets)
    END AS rate_ratio
FROM ({LABELLED_SETS}) labelled GROUP BY ROLLUP (labelled.age_bin)
"""

UPLIFT_BASELINE_RISK = f"""
WITH originals AS (SELECT * FROM ({LABELLED_SETS}) WHERE NOT ip_dependent),
selling AS (
    SELECT set_num, ip_dependent, {age_bin(2026)} AS age_bin
    FROM brick_sets JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num) JOIN ({ON_SALE}) USING (set_num)
),
rated AS (
    SELECT *, coalesce(
        (SELECT avg(label) FROM originals WHERE age_bin = selling.age_bin),
        (SELECT avg(label) FROM originals)
    ) AS base_rate
    FROM selling
)
SELECT *, CASE
    WHEN ip_dependent AND base_rate IS NOT NULL THEN least(1.3 * base_rate, 1) ELSE base_rate
END AS risk
FROM rated
"""

DURATIONS = f"""
SELECT
    segments.*,
    retired_on IS NULL OR retired_on > DATE '2025-12-31' AS censored,
    date_diff('month', released_on, if(censored, DATE '2025-12-31', retired_on))::INTEGER
        AS duration_months
FROM ({SET_SEGMENTS}) segments JOIN ({LIFESPANS}) USING (set_num)
WHERE released_on <= DATE '2025-12-31'
"""

SURVIVAL_CURVES = f"""
WITH lives AS ({DURATIONS}),
steps AS (
    SELECT
        ip_dependent, segment, step AS duration_months,
        count(*) AS at_risk,
        count(*) FILTER (lives.duration_months = step AND NOT lives.censored) AS retired,
        count(*) FILTER (lives.duration_months = step AND lives.censored) AS censored
    FROM (SELECT DISTINCT ip_dependent, segment, duration_months AS step FROM lives)
    JOIN lives USING (ip_dependent, segment)
    WHERE lives.duration_months >= step
    GROUP BY ip_dependent, segment, step
)
SELECT *, product(1 - retired / at_risk) OVER (
    PARTITION BY ip_dependent, segment ORDER BY duration_months
) AS survival
FROM steps
"""

SURVIVAL_SEGMENT_TEST = f"WITH lives AS ({DURATIONS})" + "UNION ALL".join(f"""
    SELECT trait, trait_sets, observed, expected, pow(observed - expected, 2) / v AS chi_square
    FROM (
        SELECT
            '{flag_column}' AS trait,
            (SELECT count(*) FROM lives WHERE {flag_column}) AS trait_sets,
            (SELECT count(*) FROM lives WHERE {flag_column} AND NOT censored) AS observed,
            coalesce(sum(d * p), 0) AS expected,
            nullif(sum(d * p * (1 - p) * (n - d) / nullif(n - 1, 0)), 0) AS v
        FROM (
            SELECT
                count(*) AS n,
                avg({flag_column}::INTEGER) AS p,
                count(*) FILTER (duration_months = step AND NOT censored) AS d
            FROM (SELECT DISTINCT duration_months AS step FROM lives)
            JOIN lives ON duration_months >= step
            GROUP BY step
        )
    )
    """ for flag_column in ("ip_dependent", "is_collector", "is_transparent_heavy"))
