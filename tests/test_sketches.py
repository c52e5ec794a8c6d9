"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from studwork.queries import hierarchy_sql, inventory_sql, retirement_sql, sketches
from tests.helpers import run_sql, as_tuples


@pytest.fixture(params=["large_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    profile = sketches.approx_catalog_profile(spark, folder).collect()
    assert len(profile) == 30
    for table, column, row_count, null_count, estimate in profile:
        exact_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(total_count, non_null_count, distinct_count)] = as_tuples(
            run_sql(folder, exact_sql)
        )
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert estimate == pytest.approx(distinct_count, rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    sets = run_sql(folder, retirement_sql.RETIREMENT_FEATURES).to_pylist()
    quantiles = sketches.approx_metric_quantiles(spark, folder).collect()
    assert len(quantiles) == 3 * 6 * len({row["ip_dependent"] for row in sets})
    for metric, licensed, percent, set_count, estimate in quantiles:
        values = sorted(row[metric] for row in sets if row["ip_dependent"] == licensed)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * len(values) + 1
        assert set_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * percent / 100 <= max_rank + tolerance
        )


def test_theme_variety_rollup_does_not_double_count_elements(spark, folder):
    exact_sql = f"""
        SELECT ancestor_id, count(*), count(DISTINCT (part_num, color_id))
        FROM ({inventory_sql.CURRENT_PART_LINES})
        JOIN brick_sets USING (set_num) JOIN ({hierarchy_sql.THEME_ANCESTORS}) USING (theme_id)
        WHERE part_num IS NOT NULL AND color_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    assert sorted(as_tuples(sketches.approx_theme_variety(spark, folder))) == [
        (theme_id, line_count, pytest.approx(distinct_count, rel=0.05))
        for theme_id, line_count, distinct_count in as_tuples(
            run_sql(folder, exact_sql)
        )
    ]


def test_approx_common_parts_includes_frequent_and_excludes_rare_parts(spark, folder):
    exact_sql = f"""SELECT part_num, count(*) FROM ({inventory_sql.CURRENT_PART_LINES})
        WHERE part_num IS NOT NULL GROUP BY ALL"""
    counts = dict(as_tuples(run_sql(folder, exact_sql)))
    total = sum(counts.values())
    result = sketches.approx_common_parts(spark, folder).collect()
    assert {part for part in counts if counts[part] >= 0.005 * total} <= {
        row[0] for row in result
    }
    for part, estimate, total_lines in result:
        assert total_lines == total and counts[part] >= 0.004 * total
        assert estimate == pytest.approx(counts[part], abs=0.001 * total)
