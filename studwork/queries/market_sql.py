"""DuckDB reference SQL for the market queries."""

from studwork.queries.metrics_sql import IP_DEPENDENCY_FLAG, SET_SEGMENTS
from studwork.queries.retirement_sql import LIFESPANS

USABLE_QUOTES = """
SELECT DISTINCT *, (secondary_price - original_rrp)::DOUBLE / original_rrp::DOUBLE AS premium
FROM set_prices
WHERE set_num IS NOT NULL AND quoted_at IS NOT NULL AND original_rrp > 0 AND secondary_price > 0
"""

SECONDARY_MARKET_PREMIUM = f"""
SELECT
    set_num, quote_id, quoted_at, original_rrp, secondary_price, premium,
    premium < 0 AS underperformer
FROM ({USABLE_QUOTES})
QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

PREMIUM_BY_SEGMENT = f"""
SELECT
    ip_dependent, segment,
    count(*) AS set_count,
    count(*) FILTER (underperformer) AS underperformers,
    avg(premium) AS mean_premium,
    median(premium) AS median_premium
FROM ({SET_SEGMENTS}) JOIN ({SECONDARY_MARKET_PREMIUM}) USING (set_num)
GROUP BY ip_dependent, segment
"""

_LEVELS = f"""
SELECT
    set_num, theme_id, ip_dependent,
    date_trunc('month', quoted_at)::DATE AS month_start,
    count(*) AS quotes,
    median(secondary_price::DOUBLE / original_rrp::DOUBLE) AS level
FROM ({USABLE_QUOTES}) JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
GROUP BY ALL
"""

PRICE_VOLATILITY = f"""
WITH levels AS ({_LEVELS}),
volatilities AS (
    SELECT
        set_num, later.theme_id, later.ip_dependent,
        count(*) AS moves,
        stddev_samp(ln(later.level / earlier.level)) AS volatility
    FROM levels later JOIN levels earlier USING (set_num)
    WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start
    GROUP BY ALL HAVING moves >= 2
)
SELECT
    ip_dependent,
    coalesce(theme_id::VARCHAR, 'all') AS bucket,
    count(*) AS set_count,
    sum(moves)::BIGINT AS move_count,
    avg(volatility) AS mean_volatility,
    median(volatility) AS median_volatility
FROM volatilities GROUP BY ip_dependent, ROLLUP (theme_id)
"""

PRICE_INDEX_MONTHLY = f"""
WITH levels AS ({_LEVELS}),
months AS (
    SELECT
        month_start, ip_dependent,
        sum(quotes)::BIGINT AS quote_count,
        count(*) AS set_count,
        100 * geomean(level) AS price_index
    FROM levels GROUP BY month_start, ip_dependent
)
SELECT months.*, months.price_index / earlier.price_index - 1 AS monthly_change
FROM months LEFT JOIN months earlier
    ON earlier.ip_dependent = months.ip_dependent
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
"""

PREMIUM_AROUND_RETIREMENT = f"""
SELECT
    ip_dependent, months_since_retirement,
    sum(quotes)::BIGINT AS quote_count,
    count(*) AS set_count,
    avg(set_premium) AS mean_premium
FROM (
    SELECT
        set_num, ip_dependent,
        date_diff('month', retired_on, quoted_at::DATE)::INTEGER AS months_since_retirement,
        count(*) AS quotes,
        avg(premium) AS set_premium
    FROM ({USABLE_QUOTES})
    JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
    JOIN ({LIFESPANS}) USING (set_num)
    WHERE retired_on IS NOT NULL
    GROUP BY ALL
)
GROUP BY ip_dependent, months_since_retirement
"""

THEME_YEAR_CONTEXT = f"""
WITH cohorts AS (
    SELECT
        theme_id, year, ip_dependent,
        count(*) AS set_count,
        count(*) FILTER (retired_on <= DATE '2025-12-31') AS retired_sets,
        count(premium) AS quoted_sets,
        avg(premium) AS mean_premium
    FROM brick_sets
    JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num, theme_id)
    LEFT JOIN ({LIFESPANS}) USING (set_num)
    LEFT JOIN ({SECONDARY_MARKET_PREMIUM}) USING (set_num)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.theme_id, c.year, c.ip_dependent, c.set_count,
    coalesce(earlier.set_count, 0) AS previous_year_sets,
    c.retired_sets, c.quoted_sets, c.mean_premium
FROM cohorts c
LEFT JOIN cohorts earlier ON earlier.theme_id = c.theme_id AND earlier.year = c.year::BIGINT - 1
"""

REPORTER_RELIABILITY = f"""
WITH deviations AS (
    SELECT quote_id, ratio / median(ratio) OVER (PARTITION BY set_num) AS deviation
    FROM (SELECT *, secondary_price::DOUBLE / original_rrp::DOUBLE AS ratio FROM ({USABLE_QUOTES}))
)
SELECT
    reporter_id,
    count(*) AS quote_count,
    count(*) FILTER (deviation IS NULL) AS unusable_quotes,
    count(*) FILTER (received_at - quoted_at > INTERVAL 168 HOURS) AS late_quotes,
    count(*) FILTER (deviation > 10 OR deviation < 0.1) AS outliers,
    count(*) FILTER (deviation BETWEEN 0.1 AND 10) / count(*) AS sound_share
FROM (SELECT DISTINCT * FROM set_prices) LEFT JOIN deviations USING (quote_id)
GROUP BY reporter_id
"""
