"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from studwork.queries.feed_sql import (
    ACCEPTED_PART_LINES,
    CHECKED_RECORDS,
    WEEKLY_PARTS_REFRESH,
)
from studwork.queries.inventory_sql import LATEST_INVENTORY
from studwork.queries.market_sql import SECONDARY_MARKET_PREMIUM, USABLE_QUOTES
from studwork.queries.metrics_sql import (
    FIGURE_DENSITY,
    IP_DEPENDENCY_FLAG,
    THEME_MEAN_SIZES,
)
from studwork.queries.recordings_sql import LOG_VALIDATE, REDACTED_TEXTS

STREAM_FEED_INGEST = f"""
SELECT
    table_name, feed_week,
    count(DISTINCT file_id) AS file_count,
    count(*) FILTER (line_no IS NULL) AS empty_files,
    count(line_no) FILTER (reason IS NULL) AS accepted_records,
    count(reason) AS rejected_records
FROM (SELECT DISTINCT file_id, table_name, feed_week FROM supplier_files)
LEFT JOIN ({CHECKED_RECORDS}) USING (file_id, table_name, feed_week)
WHERE table_name IN ('brick_sets', 'inventories', 'inventory_parts')
GROUP BY table_name, feed_week
"""

STREAM_PARTS_REFRESH = f"""
SELECT
    inventory_id, source_file_id,
    count(*) AS line_count,
    count(*) FILTER (NOT is_spare) AS non_spare_lines,
    coalesce(sum(quantity) FILTER (NOT is_spare), 0)::BIGINT AS pieces
FROM ({WEEKLY_PARTS_REFRESH}) WHERE inventory_id IS NOT NULL
GROUP BY inventory_id, source_file_id
"""

STREAM_LATEST_PREMIUM = f"""
SELECT set_num, quote_count, quote_id, quoted_at, premium
FROM ({SECONDARY_MARKET_PREMIUM})
JOIN (SELECT set_num, count(*) AS quote_count FROM ({USABLE_QUOTES}) GROUP BY ALL) USING (set_num)
"""

STREAM_PRICE_WINDOWS = f"""
SELECT
    date_trunc('week', quoted_at)::DATE AS week_start,
    ip_dependent,
    count(*) AS quote_count,
    count(*) FILTER (received_at - quoted_at > INTERVAL 168 HOURS) AS late_quotes,
    count(*) FILTER (secondary_price < original_rrp) AS below_list,
    avg(premium) AS mean_premium
FROM ({USABLE_QUOTES}) JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
GROUP BY week_start, ip_dependent
"""

STREAM_RECORDING_INTAKE = f"""
SELECT
    received_at::DATE AS received_on,
    count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status <> 'ok') AS rejected,
    coalesce(sum(event_count) FILTER (status = 'ok'), 0)::BIGINT AS event_count,
    coalesce(sum(masked) FILTER (status = 'ok'), 0)::BIGINT AS redacted_events,
    coalesce(sum(duration_ms) FILTER (status = 'ok'), 0)::BIGINT AS duration_ms
FROM (SELECT DISTINCT recording_id, received_at FROM recordings)
JOIN ({LOG_VALIDATE}) USING (recording_id)
LEFT JOIN (
    SELECT recording_id, count(*) AS masked FROM ({REDACTED_TEXTS}) WHERE changed GROUP BY ALL
) USING (recording_id)
GROUP BY received_on
"""

DELIVERY_FEATURES = f"""
SELECT
    file_id, inventory_id, set_num,
    round(count(*) / theme_mean * (1 + ln(1 + count(DISTINCT color_id))), 4)
        AS set_complexity_score,
    round(total_figures * 1e6 / count(*)) / 1e6 AS figure_density,
    coalesce(count(*) FILTER (is_trans = 't') / nullif(count(colors.id), 0), 0) AS transparent_ratio
FROM ({ACCEPTED_PART_LINES})
JOIN ({LATEST_INVENTORY}) USING (inventory_id)
JOIN ({IP_DEPENDENCY_FLAG}) USING (set_num)
JOIN (SELECT set_num, total_figures FROM ({FIGURE_DENSITY})) USING (set_num)
JOIN ({THEME_MEAN_SIZES}) USING (theme_id)
LEFT JOIN colors ON colors.id = color_id
WHERE NOT is_spare
GROUP BY file_id, inventory_id, set_num, theme_mean, total_figures
"""
