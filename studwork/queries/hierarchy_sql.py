"""DuckDB reference SQL for the hierarchy queries, traversing one level per recursive CTE step."""

from studwork.parameters import LICENSED_THEME_IDS

# Transitive closure: each theme paired with itself and all of its ancestors.
THEME_ANCESTORS = """
WITH RECURSIVE walk AS (
    SELECT id AS theme_id, id AS ancestor_id, parent_id AS next_id, [id] AS path FROM themes
    UNION ALL
    SELECT theme_id, id, parent_id, list_prepend(id, path)
    FROM walk JOIN themes ON id = next_id
    WHERE NOT list_contains(path, id)
)
SELECT *, (len(path) - 1)::INTEGER AS hops FROM walk
"""

_ROOTS = """
SELECT id, name FROM themes
WHERE parent_id IS NULL OR parent_id = id OR parent_id NOT IN (SELECT id FROM themes)
"""

HIERARCHY_PROPAGATE = f"""
SELECT
    id AS theme_id,
    count(ancestor_id) > 0 AS ip_dependent,
    arg_min(ancestor_id, hops) AS licensed_id,
    min(hops) AS hops
FROM themes LEFT JOIN ({THEME_ANCESTORS}) above
    ON above.theme_id = id AND ancestor_id IN {LICENSED_THEME_IDS}
GROUP BY id
"""

HIERARCHY_ROOTS = f"""
SELECT themes.id AS theme_id, root_id, root_name, depth, id_path
FROM themes LEFT JOIN (
    SELECT
        theme_id, id AS root_id, name AS root_name, hops AS depth,
        array_to_string(path, '/') AS id_path
    FROM ({THEME_ANCESTORS}) JOIN ({_ROOTS}) ON id = ancestor_id
) rooted ON rooted.theme_id = themes.id
"""

THEME_BREAKDOWN = f"""
SELECT
    id AS theme_id,
    themes.name,
    id IN (SELECT id FROM ({_ROOTS})) AS is_root,
    count(set_num) FILTER (hops = 0) AS own_sets,
    count(set_num) AS subtree_sets
FROM themes
JOIN ({THEME_ANCESTORS}) below ON ancestor_id = id
LEFT JOIN brick_sets ON brick_sets.theme_id = below.theme_id
GROUP BY id, themes.name
"""

CHECK_HIERARCHY = f"""
WITH above AS ({THEME_ANCESTORS}),
cyclic AS (SELECT theme_id FROM above WHERE next_id = theme_id AND hops > 0),
judged AS (
    SELECT id, parent_id, CASE
        WHEN parent_id = id THEN 'self_loop'
        WHEN parent_id NOT IN (SELECT id FROM themes) THEN 'missing_parent'
        WHEN id IN (FROM cyclic) THEN 'on_cycle'
        WHEN id IN (SELECT theme_id FROM above WHERE ancestor_id IN (FROM cyclic))
            THEN 'below_cycle'
    END AS problem
    FROM themes
)
SELECT
    id AS theme_id, parent_id, problem,
    (SELECT count(*) FROM brick_sets WHERE brick_sets.theme_id = id) AS own_sets
FROM judged WHERE problem IS NOT NULL
"""
