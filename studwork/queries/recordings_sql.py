"""DuckDB SQL equivalents of the recording queries, using range joins instead of a sweep line."""


def _json_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(element, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(element, '{path}') AS BIGINT) END"""


def _redact_sql(expr: str) -> str:
    """Build SQL that redacts email addresses, tokens and card numbers in ``expr``.

    DuckDB regexes do not support lookaround, so digit sequences are wrapped in temporary
    delimiters before card numbers are matched.
    """
    substitutions = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[REDACTED]"),
        (r"(tok|key)_[A-Za-z0-9]{16,}", "[REDACTED]"),
        (r"[0-9]+", r"⟦\0⟧"),
        (r"⟦[0-9]{4}((⟧[ -]⟦)?[0-9]{4}){3}⟧", "[REDACTED]"),
        (r"⟦([0-9]+)⟧", r"\1"),
    ]
    for pattern, replacement in substitutions:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


_RECORDINGS = """
SELECT DISTINCT ON (recording_id)
    *,
    CASE WHEN json_valid(events_json) THEN
        CASE WHEN json_type(events_json) = 'ARRAY' THEN json_extract(events_json, '$[*]') END
    END AS elements
FROM recordings
"""

_EVENTS = f"""
SELECT
    *,
    stamp - min(stamp) OVER (PARTITION BY recording_id) AS t_ms,
    try_cast(kind AS INTEGER) AS event_type,
    try_cast({_json_integer_sql("$.data.source")} AS INTEGER) AS source,
    {_json_integer_sql("$.data.id")} AS node_id,
    json_extract_string(element, '$.data.text') AS text,
    json_extract_string(element, '$.data.href') AS href
FROM (
    SELECT *, {_json_integer_sql("$.type")} AS kind, {_json_integer_sql("$.timestamp")} AS stamp
    FROM (
        SELECT
            recording_id,
            (generate_subscripts(elements, 1) - 1)::INTEGER AS pos,
            unnest(elements) AS element
        FROM ({_RECORDINGS})
    )
)
WHERE kind IS NOT NULL AND stamp IS NOT NULL
"""

_EDITS = f"""
SELECT recording_id, generate_subscripts(edits, 1) AS edit_no, unnest(edits, recursive := true)
FROM ({_RECORDINGS})
"""

_ANNOTATIONS = f"""
SELECT
    recording_id,
    (generate_subscripts(annotations, 1) - 1)::INTEGER AS annotation_pos,
    unnest(annotations, recursive := true)
FROM ({_RECORDINGS})
"""

_SPEED_INTERVALS = f"""
WITH speeds AS (
    SELECT * FROM ({_EDITS})
    WHERE action = 'speed' AND from_ms >= 0 AND from_ms < to_ms AND factor > 0 AND isfinite(factor)
),
bounds AS (
    SELECT *, lead(low) OVER (PARTITION BY recording_id ORDER BY low) AS high
    FROM (
        SELECT recording_id, from_ms AS low FROM speeds UNION SELECT recording_id, to_ms FROM speeds
    )
)
SELECT recording_id, low, high, max(factor) AS factor
FROM bounds JOIN speeds USING (recording_id)
WHERE from_ms <= low AND high <= to_ms
GROUP BY ALL
"""


def _retime_sql(subquery: str) -> str:
    """Build SQL that adds ``new_t_ms``: ``t_ms`` minus the time saved so far by speed intervals."""
    return f"""
    SELECT *, t_ms - coalesce((
        SELECT sum((least(high, t_ms) - low) * (1 - 1 / factor)) FROM ({_SPEED_INTERVALS}) stretch
        WHERE stretch.recording_id = timed.recording_id AND low < t_ms
    ), 0) AS new_t_ms
    FROM ({subquery}) timed
    """


_EVENT_ORDER_WINDOW = "OVER (PARTITION BY recording_id ORDER BY t_ms, pos)"

LOG_SCAN = f"""
SELECT
    recording_id, pos, (row_number() {_EVENT_ORDER_WINDOW})::INTEGER AS seq,
    t_ms, event_type, source, node_id, text, href
FROM ({_EVENTS})
"""

LOG_VALIDATE = f"""
SELECT
    recording_id,
    CASE
        WHEN size IS NULL THEN 'malformed'
        WHEN count(pos) = 0 THEN 'empty'
        WHEN count(*) FILTER (kind = 2) = 0 THEN 'no_snapshot'
        ELSE 'ok'
    END AS status,
    if(size IS NULL, NULL, count(pos)) AS event_count,
    size - count(pos) AS bad_elements,
    if(size IS NULL, NULL, count(*) FILTER (stamp < previous)) AS backward_steps,
    max(t_ms) AS duration_ms
FROM (SELECT recording_id, len(elements) AS size FROM ({_RECORDINGS}))
LEFT JOIN (
    SELECT *, lag(stamp) OVER (PARTITION BY recording_id ORDER BY pos) AS previous FROM ({_EVENTS})
) USING (recording_id)
GROUP BY recording_id, size
"""

REDACTED_TEXTS = f"""
SELECT
    recording_id, pos, new_text AS text, new_href AS href,
    new_text IS DISTINCT FROM old_text OR new_href IS DISTINCT FROM old_href AS changed
FROM (
    SELECT
        recording_id, pos, text AS old_text, href AS old_href,
        CASE WHEN json_extract_string(element, '$.data.inputType') = 'password' AND text IS NOT NULL
            THEN '***' ELSE {_redact_sql("text")}
        END AS new_text,
        {_redact_sql("href")} AS new_href
    FROM ({_EVENTS})
)
"""

LOG_CUT = f"""
SELECT recording_id, pos, (row_number() {_EVENT_ORDER_WINDOW})::INTEGER AS seq, t_ms, event_type
FROM ({_EVENTS}) event
WHERE NOT EXISTS (
    FROM ({_EDITS}) edit
    WHERE edit.recording_id = event.recording_id
        AND action = 'cut' AND t_ms BETWEEN from_ms AND to_ms
)
"""

LOG_INJECT = f"""
WITH recorded AS ({_EVENTS})
SELECT
    recording_id,
    (row_number() OVER (PARTITION BY recording_id ORDER BY t_ms, injected, pos))::INTEGER AS seq,
    t_ms, event_type, source, node_id, injected
FROM (
    SELECT recording_id, pos, t_ms, event_type, source, node_id, false AS injected FROM recorded
    UNION ALL
    SELECT recording_id, edit_no, from_ms, 3, 2, node, true
    FROM ({_EDITS}) SEMI JOIN recorded USING (recording_id)
    WHERE action = 'click' AND node IS NOT NULL AND from_ms >= 0
)
"""

LOG_RETIME = _retime_sql(f"SELECT recording_id, pos, t_ms FROM ({_EVENTS})")

LOG_COMPRESS_IDLE = f"""
SELECT *, coalesce(
    compact_ms * 600000 / nullif(max(compact_ms) OVER (PARTITION BY recording_id), 0), 0
) AS fitted_ms
FROM (
    SELECT recording_id, pos, t_ms, (sum(least(gap, 2000)) {_EVENT_ORDER_WINDOW})::BIGINT AS compact_ms
    FROM (SELECT *, t_ms - lag(t_ms, 1, 0) {_EVENT_ORDER_WINDOW} AS gap FROM ({_EVENTS}))
)
"""

KEY_MOMENTS = f"""
SELECT
    recording_id, pos,
    (row_number() {_EVENT_ORDER_WINDOW})::INTEGER AS bookmark_no,
    (count(*) FILTER (moment = 'navigation') {_EVENT_ORDER_WINDOW})::INTEGER AS section_no,
    t_ms, moment AS kind
FROM (
    SELECT *, json_extract_string(element, '$.data.tag') AS tag, CASE
        WHEN kind = 4 THEN 'navigation'
        WHEN kind = 3 AND source = 2 AND {_json_integer_sql("$.data.type")} = 2 THEN 'click'
        WHEN kind = 5 AND tag IN ('submit', 'modal', 'error', 'success') THEN tag
    END AS moment
    FROM ({_EVENTS})
)
WHERE moment IS NOT NULL
"""

LOG_ANNOTATE = f"""
SELECT
    event.recording_id, pos, event.t_ms, annotation_pos, section, title, color,
    if(annotation_pos IS NULL, NULL, coalesce(autopause, false)) AS autopause
FROM ({_EVENTS}) event
LEFT JOIN ({_ANNOTATIONS}) cue ON cue.recording_id = event.recording_id AND cue.t_ms <= event.t_ms
QUALIFY row_number() OVER (
    PARTITION BY event.recording_id, pos ORDER BY cue.t_ms DESC, annotation_pos DESC
) = 1
"""

LOG_CONTENTS = f"""
SELECT
    recording_id, annotation_pos, (row_number() OVER entries)::INTEGER AS entry_no,
    section, title, t_ms,
    new_t_ms AS start_ms,
    coalesce(lead(new_t_ms) OVER entries, greatest(new_t_ms, last_ms)) AS end_ms,
    coalesce(covered, 0) AS event_count
FROM ({_retime_sql(f"SELECT * FROM ({_ANNOTATIONS}) WHERE t_ms >= 0")})
JOIN (
    SELECT recording_id, max(new_t_ms) AS last_ms FROM ({LOG_RETIME}) GROUP BY ALL
) USING (recording_id)
LEFT JOIN (
    SELECT recording_id, annotation_pos, count(*) AS covered FROM ({LOG_ANNOTATE}) GROUP BY ALL
) USING (recording_id, annotation_pos)
WINDOW entries AS (PARTITION BY recording_id ORDER BY t_ms, annotation_pos)
"""
