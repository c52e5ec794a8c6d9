"""DuckDB SQL equivalents of the metric queries."""

from studwork.queries.hierarchy_sql import HIERARCHY_PROPAGATE
from studwork.queries.inventory_sql import (
    CURRENT_PART_LINES,
    FIGURE_TOTALS,
    LINE_COUNTS,
    MATERIAL_MIX,
    PREMIUM_FIGURES,
    TRANSPARENT_RATIO,
)


def _rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Build SQL that rounds an integer ratio half away from zero, without floating-point error."""
    scale = 10**places
    return (
        f"sign({dividend}) * ((2 * abs({dividend})::HUGEINT * {scale} + {divisor})"
        f" // (2 * {divisor})) / {scale}"
    )


IP_DEPENDENCY_FLAG = f"""
SELECT set_num, theme_id, ip_dependent FROM brick_sets JOIN ({HIERARCHY_PROPAGATE}) USING (theme_id)
"""

_SET_SIZES = f"""
SELECT
    set_num, theme_id,
    count(*) AS non_spare_parts,
    sum(quantity)::BIGINT AS pieces,
    count(DISTINCT color_id) AS unique_colors
FROM brick_sets JOIN ({CURRENT_PART_LINES}) USING (set_num)
WHERE theme_id IS NOT NULL
GROUP BY set_num, theme_id
"""

THEME_MEAN_SIZES = f"""
SELECT theme_id, avg(non_spare_parts) AS theme_mean FROM ({_SET_SIZES}) GROUP BY theme_id
"""

SET_COMPLEXITY_SCORE = f"""
SELECT
    set_num, theme_id, non_spare_parts, unique_colors,
    {_rounded_ratio("sum(non_spare_parts) OVER theme", "count(*) OVER theme", 2)}
        AS avg_non_spare_parts_by_theme,
    round(non_spare_parts / avg(non_spare_parts) OVER theme * (1 + ln(1 + unique_colors)), 4)
        AS set_complexity_score
FROM ({_SET_SIZES})
WINDOW theme AS (PARTITION BY theme_id)
"""

COMPLEXITY_BY_PIECES = f"""
SELECT
    set_num, theme_id, pieces, unique_colors,
    avg(pieces) OVER (PARTITION BY theme_id) AS theme_mean_pieces,
    round(pieces / theme_mean_pieces * (1 + ln(1 + unique_colors)), 4) AS piece_score
FROM ({_SET_SIZES}) WHERE pieces > 0
"""

FIGURE_DENSITY = f"""
SELECT
    set_num,
    coalesce(figures.total_figures, 0) AS total_figures,
    non_spare_parts,
    {_rounded_ratio("coalesce(figures.total_figures, 0)", "non_spare_parts", 6)} AS figure_density
FROM ({LINE_COUNTS}) LEFT JOIN ({FIGURE_TOTALS}) figures USING (set_num)
"""

SET_PROFILE = f"""
SELECT set_num, name, year, ip_dependent, set_complexity_score, figure_density
FROM brick_sets
JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
JOIN ({SET_COMPLEXITY_SCORE}) USING (set_num)
JOIN ({FIGURE_DENSITY}) USING (set_num)
"""

TOP_COMPLEX_SETS = f"""
SELECT scores.*, name FROM ({SET_COMPLEXITY_SCORE}) scores JOIN brick_sets USING (set_num)
ORDER BY set_complexity_score DESC, scores.set_num LIMIT 10
"""

SET_SEGMENTS = f"""
SELECT
    set_num, ip_dependent,
    set_complexity_score > 1.5 AS is_complex,
    figure_density > 0.05 AS is_collector,
    coalesce(transparent_ratio > 0.25, false) AS is_transparent_heavy,
    CASE
        WHEN is_collector AND is_transparent_heavy THEN 'both'
        WHEN is_collector THEN 'collector'
        WHEN is_transparent_heavy THEN 'transparent'
        ELSE 'standard'
    END AS segment
FROM ({SET_PROFILE}) LEFT JOIN ({TRANSPARENT_RATIO}) USING (set_num)
"""

_COUNT_AND_SHARE = "count(*) AS set_count, count(*) / sum(count(*)) OVER () AS share"

SETS_PER_YEAR = f"SELECT year, {_COUNT_AND_SHARE} FROM brick_sets GROUP BY year"

LICENSED_BREAKDOWN = f"""
SELECT ip_dependent, {_COUNT_AND_SHARE} FROM ({IP_DEPENDENCY_FLAG}) GROUP BY ip_dependent
"""

COMPLEXITY_HISTOGRAM = f"""
SELECT floor(set_complexity_score * 2) / 2 AS score_from, {_COUNT_AND_SHARE}
FROM ({SET_COMPLEXITY_SCORE}) GROUP BY score_from
"""

CATALOG_OVERVIEW = f"""
SELECT 'year' AS chart, coalesce(year::VARCHAR, 'unknown') AS bucket, set_count, share
FROM ({SETS_PER_YEAR})
UNION ALL
SELECT 'licence', if(ip_dependent, 'licensed', 'original'), set_count, share
FROM ({LICENSED_BREAKDOWN})
UNION ALL
SELECT 'complexity', printf('%.1f', score_from), set_count, share FROM ({COMPLEXITY_HISTOGRAM})
"""

_TRAITS = {
    "set_complexity_score": SET_COMPLEXITY_SCORE,
    "figure_density": FIGURE_DENSITY,
    "transparent_ratio": TRANSPARENT_RATIO,
    "non_plastic_share": MATERIAL_MIX,
    "premium_share": PREMIUM_FIGURES,
}

LICENSED_TRAIT_COMPARISON = "UNION ALL".join(f"""
    SELECT
        '{trait}' AS trait,
        count(*) FILTER (ip_dependent) AS licensed_sets,
        count(*) FILTER (NOT ip_dependent) AS original_sets,
        avg({trait}) FILTER (ip_dependent) AS licensed_mean,
        avg({trait}) FILTER (NOT ip_dependent) AS original_mean,
        nullif(corr({trait}, ip_dependent::INTEGER), 'NaN'::DOUBLE) AS correlation
    FROM (SELECT DISTINCT set_num, {trait} FROM ({subquery}) WHERE {trait} IS NOT NULL)
    JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
    """ for trait, subquery in _TRAITS.items())

SPARE_BIAS = f"""
WITH unfiltered AS (SELECT * REPLACE ('f' AS is_spare) FROM inventory_parts)
SELECT
    set_num,
    certified.non_spare_parts,
    careless.non_spare_parts AS all_lines,
    (all_lines - certified.non_spare_parts) / certified.non_spare_parts AS line_inflation,
    certified.set_complexity_score,
    careless.set_complexity_score AS score_with_spares,
    (certified.set_complexity_score > 1.5) <> (score_with_spares > 1.5) AS misjudged
FROM ({SET_COMPLEXITY_SCORE}) certified
JOIN (
    WITH inventory_parts AS (FROM unfiltered) SELECT * FROM ({SET_COMPLEXITY_SCORE})
) careless USING (set_num)
"""
