"""DuckDB SQL equivalents of the model queries that need no model fitting."""

from studwork.models.signals import SIGNALS
from studwork.queries.inventory_sql import CURRENT_PART_LINES
from studwork.queries.metrics_sql import SET_SEGMENTS
from studwork.queries.retirement_sql import LIFESPANS, age_bin


def _signal_values_sql(year: int) -> str:
    value_exprs = ", ".join(
        f"coalesce({signal}::VARCHAR, 'none')" for signal in SIGNALS
    )
    return f"""
    SELECT
        unnest({list(SIGNALS)}) AS signal,
        unnest([{value_exprs}]) AS value,
        coalesce(retired_on <= DATE '{year + 1}-07-01', false)::INTEGER AS label
    FROM (SELECT *, {age_bin(year)} AS age_bin FROM described_sets)
    WHERE released_on <= DATE '{year}-01-01' AND (retired_on <= DATE '{year}-01-01') IS NOT TRUE
    """


RETIREMENT_SIGNAL_SCREEN = f"""
WITH categories AS (
    SELECT set_num, part_cat_id FROM ({CURRENT_PART_LINES}) JOIN brick_parts USING (part_num)
    WHERE part_cat_id IS NOT NULL
    GROUP BY set_num, part_cat_id
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY count(*) DESC, part_cat_id) = 1
),
described_sets AS (
    FROM ({SET_SEGMENTS})
    JOIN brick_sets USING (set_num)
    JOIN ({LIFESPANS}) USING (set_num)
    LEFT JOIN categories USING (set_num)
),
training AS ({_signal_values_sql(2022)}),
scored AS (
    SELECT
        *,
        (SELECT avg(label) FROM training WHERE signal = test.signal AND value = test.value) AS rate,
        (SELECT avg(label) FROM training) AS overall_rate
    FROM ({_signal_values_sql(2024)}) test
),
test AS (SELECT *, coalesce(rate, overall_rate) AS score FROM scored)
SELECT
    signal,
    (SELECT count(DISTINCT value) FROM training WHERE signal = s.signal) AS train_values,
    (SELECT count(*) FROM test WHERE signal = s.signal) AS test_sets,
    (SELECT count(*) FROM test WHERE signal = s.signal AND rate IS NULL) AS unseen_sets,
    (
        SELECT avg((sign(retired.score - stayed.score) + 1) / 2)
        FROM test retired JOIN test stayed USING (signal)
        WHERE signal = s.signal AND retired.label > stayed.label
    ) AS auc,
    (SELECT avg((score - label) ** 2) FROM test WHERE signal = s.signal) AS brier
FROM unnest({list(SIGNALS)}) s(signal)
"""
