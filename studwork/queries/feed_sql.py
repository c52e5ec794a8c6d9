"""DuckDB reference SQL for the feed queries."""

from studwork.queries.hierarchy_sql import HIERARCHY_PROPAGATE
from studwork.queries.metrics_sql import SET_COMPLEXITY_SCORE

_COLUMNS = {
    "brick_sets": ["set_num", "name", "year", "theme_id", "num_parts"],
    "inventories": ["id", "version", "set_num"],
    "inventory_parts": ["inventory_id", "part_num", "color_id", "quantity", "is_spare"],
}
_INTEGER_TYPES = {
    **dict.fromkeys(["year", "num_parts", "version", "quantity"], "INTEGER"),
    **dict.fromkeys(["theme_id", "id", "inventory_id", "color_id"], "BIGINT"),
}

_FILES = r"""
SELECT *, string_split(replace(csv_text, E'\r\n', E'\n'), E'\n') AS lines
FROM (SELECT DISTINCT * FROM supplier_files)
"""


def _fields(line: str) -> str:
    """Build SQL that parses a CSV line into unquoted fields, or null if the line is malformed."""
    matches = f"""regexp_extract_all({line} || ',', '("([^"]|"")*"|[^",]*),')"""
    unquoted = (
        """if(field[1] = '"', replace(field[2:-3], '""', '"'), left(field, -1))"""
    )
    return f"""CASE WHEN array_to_string({matches}, '') = {line} || ','
        THEN [nullif({unquoted}, '') FOR field IN {matches}] END"""


FEED_TIMELINESS = f"""
SELECT
    table_name, feed_week,
    count(DISTINCT file_id) AS file_count,
    count(*) - file_count AS redeliveries,
    count(DISTINCT file_id) FILTER (received_at >= feed_week + 7) AS late_files,
    (max(received_at)::DATE - feed_week)::INTEGER AS longest_delay_days,
    coalesce((
        SELECT (min(files.feed_week - feed_week) - 1) // 7 FROM supplier_files
        WHERE table_name = files.table_name AND feed_week < files.feed_week
    ), 0) AS weeks_skipped
FROM supplier_files files WHERE table_name IN {tuple(_COLUMNS)}
GROUP BY table_name, feed_week
"""

FEED_RAW_LAYER = f"""
SELECT * FROM (
    SELECT
        file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, table_name, feed_week,
        lines[1] AS header_line, unnest(lines) AS record_line
    FROM ({_FILES})
)
WHERE line_no > 1 AND record_line <> ''
"""

FEED_HEADER_CHECK = "UNION ALL".join(f"""
    SELECT
        file_id, table_name,
        coalesce(array_to_string([c FOR c IN {columns} IF NOT list_contains(header, c)], ','), '')
            AS missing_columns,
        len([h FOR h IN header IF h IS NULL OR NOT list_contains({columns}, h)])::INTEGER
            AS extra_columns,
        places <> list_sort(places) AS reordered,
        {" AND ".join(f"len([h FOR h IN header IF h = '{c}']) = 1" for c in columns)} AS loadable
    FROM (
        SELECT *, [list_position(header, c) FOR c IN {columns} IF list_contains(header, c)]
            AS places
        FROM (
            SELECT *, coalesce({_fields("nullif(lines[1], '')")}, []) AS header
            FROM ({_FILES}) WHERE table_name = '{table}'
        )
    )
    """ for table, columns in _COLUMNS.items())


def _checked_records_sql(table: str) -> str:
    """Build SQL for a table's feed records, with typed columns and a rejection reason if any."""
    columns = _COLUMNS[table]
    raw_exprs = {name: f"fields[list_position(header, '{name}')]" for name in columns}
    cast_exprs = {
        name: f"try_cast({raw_exprs[name]} AS {_INTEGER_TYPES.get(name, 'VARCHAR')})"
        for name in columns
    }
    invalid_header = " OR ".join(
        f"len([h FOR h IN header IF h = '{name}']) <> 1" for name in columns
    )
    invalid_number = " OR ".join(
        f"{raw_exprs[name]} IS NOT NULL"
        f" AND (NOT regexp_full_match({raw_exprs[name]}, '-?[0-9]+') OR {cast_exprs[name]} IS NULL)"
        for name in columns
        if name in _INTEGER_TYPES
    )
    return f"""
    SELECT
        file_id, line_no, table_name, feed_week, record_line,
        {", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())},
        CASE
            WHEN header IS NULL OR {invalid_header} THEN 'header'
            WHEN fields IS NULL OR len(fields) <> len(header) THEN 'shape'
            WHEN {raw_exprs[columns[0]]} IS NULL THEN 'key'
            WHEN {invalid_number} THEN 'number'
            WHEN {raw_exprs.get("is_spare", "NULL")} NOT IN ('t', 'f') THEN 'flag'
        END AS reason
    FROM (
        SELECT *, {_fields("header_line")} AS header, {_fields("record_line")} AS fields
        FROM ({FEED_RAW_LAYER}) WHERE table_name = '{table}'
    )
    """


def _upsert_sql(table: str) -> str:
    columns = _COLUMNS[table]
    return f"""
    SELECT {", ".join(columns)}, file_id AS source_file_id
    FROM (FROM {table} UNION ALL BY NAME FROM ({_checked_records_sql(table)}) WHERE reason IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY {columns[0]} ORDER BY feed_week DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1
    """


CHECKED_RECORDS = "UNION ALL BY NAME".join(
    _checked_records_sql(table) for table in _COLUMNS
)

FEED_QUARANTINE = f"""
SELECT file_id, line_no, table_name, reason, record_line
FROM ({CHECKED_RECORDS}) WHERE reason IS NOT NULL
"""

ACCEPTED_PART_LINES = f"""
SELECT
    file_id, line_no, feed_week, inventory_id, part_num, color_id, quantity,
    is_spare = 't' AS is_spare
FROM ({_checked_records_sql("inventory_parts")}) WHERE reason IS NULL
"""

FEED_CLEAN_PARTS = f"""
SELECT
    *,
    EXISTS (FROM brick_parts WHERE part_num = accepted.part_num) AS known_part,
    EXISTS (FROM colors WHERE id = accepted.color_id) AS known_color
FROM ({ACCEPTED_PART_LINES}) accepted
"""

FEED_SETS_UPSERT = f"""
SELECT merged.*, CASE
    WHEN given.set_num IS NULL THEN 'inserted'
    WHEN merged.name IS DISTINCT FROM given.name
        OR merged.year IS DISTINCT FROM given.year
        OR merged.theme_id IS DISTINCT FROM given.theme_id
        OR merged.num_parts IS DISTINCT FROM given.num_parts THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM ({_upsert_sql("brick_sets")}) merged LEFT JOIN brick_sets given ON given.set_num = merged.set_num
"""

WEEKLY_PARTS_REFRESH = f"""
WITH accepted AS ({ACCEPTED_PART_LINES})
SELECT inventory_id, part_num, color_id, quantity, is_spare, file_id AS source_file_id
FROM accepted
QUALIFY rank() OVER (PARTITION BY inventory_id ORDER BY feed_week DESC, file_id DESC) = 1
UNION ALL
SELECT inventory_id, part_num, color_id, quantity, is_spare = 't', NULL
FROM inventory_parts ANTI JOIN accepted USING (inventory_id)
"""

WEEKLY_METRICS_REFRESH = f"""
WITH new_sets AS ({_upsert_sql("brick_sets")}),
new_inventories AS ({_upsert_sql("inventories")}),
new_parts AS ({WEEKLY_PARTS_REFRESH})
SELECT
    set_num,
    earlier.non_spare_parts AS old_lines,
    later.non_spare_parts AS new_lines,
    earlier.set_complexity_score AS old_score,
    later.set_complexity_score AS new_score
FROM ({SET_COMPLEXITY_SCORE}) earlier
FULL JOIN (
    WITH brick_sets AS (FROM new_sets),
    inventories AS (FROM new_inventories),
    inventory_parts AS (SELECT * REPLACE (left(is_spare::VARCHAR, 1) AS is_spare) FROM new_parts)
    SELECT * FROM ({SET_COMPLEXITY_SCORE})
) later USING (set_num)
"""

ELEMENT_LINEAGE = f"""
WITH current_inventories AS (
    SELECT id AS inventory_id, set_num FROM ({_upsert_sql("inventories")})
    QUALIFY version = max(version) OVER (PARTITION BY set_num)
),
lines AS (
    SELECT part_num, quantity, set_num, ip_dependent, file_id, feed_week
    FROM ({WEEKLY_PARTS_REFRESH}) line
    JOIN current_inventories USING (inventory_id)
    JOIN ({_upsert_sql("brick_sets")}) USING (set_num)
    LEFT JOIN ({HIERARCHY_PROPAGATE}) USING (theme_id)
    LEFT JOIN (SELECT DISTINCT file_id, feed_week FROM supplier_files)
        ON file_id = line.source_file_id
    WHERE NOT is_spare
)
SELECT
    part_num,
    count(set_num) AS line_count,
    count(DISTINCT set_num) AS set_count,
    count(DISTINCT set_num) FILTER (ip_dependent) AS licensed_sets,
    coalesce(sum(quantity), 0)::BIGINT AS pieces,
    count(file_id) AS delivered_lines,
    count(DISTINCT file_id) AS source_files,
    first(file_id ORDER BY feed_week DESC NULLS LAST, file_id DESC) AS last_file_id,
    max(feed_week) AS last_feed_week
FROM brick_parts LEFT JOIN lines USING (part_num)
GROUP BY part_num
"""


def _daily_snapshots_sql(table: str, tie_breaker: str) -> str:
    """Build SQL for a full snapshot of the table as of each date in the ``days`` CTE."""
    columns = _COLUMNS[table]
    return f"""
    SELECT day, {", ".join(columns)}
    FROM days, (FROM {table} UNION ALL BY NAME FROM ({_checked_records_sql(table)}) WHERE reason IS NULL)
    WHERE feed_week IS NULL OR feed_week <= day
    QUALIFY rank() OVER (
        PARTITION BY day, {columns[0]} ORDER BY feed_week DESC NULLS LAST, {tie_breaker}
    ) = 1
    """


SET_HISTORY = f"""
WITH days AS (SELECT feed_week AS day FROM supplier_files UNION SELECT DATE '-infinity'),
current_inventories AS (
    SELECT day, id AS inventory_id, set_num, version
    FROM ({_daily_snapshots_sql("inventories", "file_id DESC, line_no DESC")})
    QUALIFY version = max(version) OVER (PARTITION BY day, set_num)
),
figures AS (
    SELECT day, set_num, version, sum(quantity) AS figures
    FROM current_inventories LEFT JOIN inventory_minifigs USING (inventory_id) GROUP BY ALL
),
sizes AS (
    SELECT
        day, set_num,
        count(*) AS lines,
        count(DISTINCT color_id) AS hues,
        count(*) FILTER (is_trans = 't') / nullif(count(colors.id), 0) AS ratio
    FROM current_inventories
    JOIN ({_daily_snapshots_sql("inventory_parts", "file_id DESC")}) USING (day, inventory_id)
    LEFT JOIN colors ON colors.id = color_id
    WHERE is_spare <> 't'
    GROUP BY ALL
),
changes AS (
    SELECT set_num, day, struct_pack(
        year, theme_id, version,
        non_spare_parts := coalesce(lines, 0),
        unique_colors := coalesce(hues, 0),
        total_figures := coalesce(figures.figures, 0)::BIGINT,
        transparent_ratio := coalesce(ratio, 0)
    ) AS state
    FROM ({_daily_snapshots_sql("brick_sets", "file_id DESC, line_no DESC")})
    LEFT JOIN figures USING (day, set_num)
    LEFT JOIN sizes USING (day, set_num)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY set_num ORDER BY day)
)
SELECT
    set_num,
    (row_number() OVER in_time)::INTEGER AS period_no,
    nullif(day, DATE '-infinity') AS valid_from,
    lead(day) OVER in_time AS valid_to,
    state.*
FROM changes WINDOW in_time AS (PARTITION BY set_num ORDER BY day)
"""
