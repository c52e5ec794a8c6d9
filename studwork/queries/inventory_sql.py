"""DuckDB reference SQL for the inventory queries."""

LATEST_INVENTORY = """
SELECT id AS inventory_id, set_num, version FROM inventories
WHERE set_num IS NOT NULL
QUALIFY version = max(version) OVER (PARTITION BY set_num)
"""

TOP_VERSIONS = f"SELECT DISTINCT set_num, version FROM ({LATEST_INVENTORY})"

NON_SPARE_LINES = """
SELECT inventory_id, part_num, color_id, quantity FROM inventory_parts WHERE is_spare <> 't'
"""

CURRENT_PART_LINES = f"""
SELECT set_num, inventory_id, part_num, color_id, quantity
FROM ({LATEST_INVENTORY}) JOIN ({NON_SPARE_LINES}) USING (inventory_id)
"""

LINE_COUNTS = f"""
SELECT set_num, count(*) AS non_spare_parts FROM ({CURRENT_PART_LINES}) GROUP BY set_num
"""

COLOR_COUNTS = f"""
SELECT set_num, count(DISTINCT color_id) AS unique_colors
FROM ({CURRENT_PART_LINES}) GROUP BY set_num
"""

FIGURE_TOTALS = f"""
SELECT set_num, coalesce(sum(quantity), 0)::BIGINT AS total_figures
FROM ({LATEST_INVENTORY}) LEFT JOIN inventory_minifigs USING (inventory_id)
GROUP BY set_num
"""

TRANSPARENT_RATIO = f"""
SELECT
    set_num,
    count(*) AS line_count,
    count(*) FILTER (is_trans = 't') AS transparent_lines,
    transparent_lines / line_count AS transparent_ratio
FROM ({CURRENT_PART_LINES}) JOIN colors ON color_id = colors.id
GROUP BY set_num
"""

PIECE_COUNTS = f"""
SELECT
    set_num,
    coalesce(sum(quantity) FILTER (is_spare <> 't'), 0)::BIGINT AS pieces,
    coalesce(sum(quantity) FILTER (is_spare = 't'), 0)::BIGINT AS spare_pieces,
    pieces + spare_pieces AS pieces_with_spares,
    spare_pieces / nullif(pieces, 0) AS inflation
FROM ({LATEST_INVENTORY}) JOIN inventory_parts USING (inventory_id)
GROUP BY set_num
"""

MATERIAL_MIX = f"""
WITH lines AS (
    SELECT set_num, coalesce(nullif(lower(trim(part_material, ' ')), ''), 'unknown') AS material
    FROM ({CURRENT_PART_LINES}) LEFT JOIN brick_parts USING (part_num)
),
totals AS (
    SELECT
        set_num,
        count(*) AS set_lines,
        count(*) FILTER (material NOT IN ('plastic', 'unknown')) / count(*) AS non_plastic_share
    FROM lines GROUP BY set_num
)
SELECT set_num, material, count(*) AS line_count, count(*) / set_lines AS share, non_plastic_share
FROM lines JOIN totals USING (set_num)
GROUP BY set_num, material, set_lines, non_plastic_share
"""

PREMIUM_FIGURES = f"""
SELECT
    set_num,
    coalesce(sum(quantity), 0)::BIGINT AS total_figures,
    coalesce(sum(quantity) FILTER (num_parts > 10), 0)::BIGINT AS premium_figures,
    premium_figures / nullif(total_figures, 0) AS premium_share
FROM ({LATEST_INVENTORY})
JOIN inventory_minifigs USING (inventory_id)
LEFT JOIN minifigs USING (fig_num)
GROUP BY set_num
"""

INVENTORY_VERSION_DIFF = f"""
WITH revised AS (
    SELECT set_num, max(older.version) AS old_version, newest.version AS new_version
    FROM ({TOP_VERSIONS}) newest JOIN inventories older USING (set_num)
    WHERE older.version < newest.version
    GROUP BY set_num, newest.version
),
contents AS (
    SELECT set_num, old_version, new_version, version, part_num, color_id, sum(quantity) AS pieces
    FROM revised
    JOIN inventories USING (set_num)
    JOIN ({NON_SPARE_LINES}) ON inventory_id = inventories.id
    WHERE part_num IS NOT NULL AND color_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT
    set_num, part_num, color_id, old_version, new_version,
    earlier.pieces::BIGINT AS old_quantity,
    later.pieces::BIGINT AS new_quantity,
    CASE
        WHEN earlier.pieces IS NULL THEN 'added'
        WHEN later.pieces IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind
FROM (SELECT * FROM contents WHERE version = old_version) earlier
FULL JOIN (SELECT * FROM contents WHERE version = new_version) later
    USING (set_num, part_num, color_id, old_version, new_version)
WHERE earlier.pieces IS DISTINCT FROM later.pieces
"""
