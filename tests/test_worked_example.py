"""Test each query against manually calculated results for a small sample catalog."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

import pytest

from studwork.queries import feed, inventory, market, metrics, quality, retirement
from tests.helpers import assert_same_rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_quote(
    quote_id, set_num, reporter, list_price, resale_price, observed, received=None
):
    timestamps = (
        datetime(2025, *month_day) for month_day in (observed, received or observed)
    )
    return (
        quote_id,
        set_num,
        reporter,
        Decimal(list_price),
        Decimal(resale_price),
        *timestamps,
    )


TABLES = {
    "themes": [(18, "Licensed", None), (4, "Original", None), (5, "Orphan", 99)],
    "brick_sets": [
        ("L1", "Revised", 2020, 18, 9),
        ("L2", "Small", 2021, 18, 5),
        ("O1", "Tied versions", 2020, 4, None),
        ("O2", "Only spares", 2020, 4, 1),
        ("O3", "Empty", 2023, 4, 3),
        ("N", "No theme", 2020, None, 1),
        ("U", "Unknown theme", 2020, 77, 1),
        ("X", "No version", None, 4, 1),
    ],
    "brick_parts": [("p", "Plate", 1, "Plastic"), ("r", "Tyre", 2, " Rubber ")],
    "colors": [(1, "Black", "000000", "f"), (2, "Clear", "ffffff", "t")],
    "inventories": [
        *[(1, 1, "L1"), (2, 2, "L1"), (3, 1, "L2"), (4, 1, "O1"), (5, 1, "O1")],
        *[(6, 1, "O2"), (7, 1, "O3"), (8, None, "X")],
    ],
    "inventory_parts": [
        *[(1, "p", 1, 5, "f"), (1, "r", 1, 1, "f")],
        *[
            (2, "p", 1, 2, "f"),
            (2, "p", 1, 2, "f"),
            (2, "r", 2, 3, "f"),
            (2, "gone", 1, 1, "f"),
        ],
        *[(2, "p", 1, 1, "t"), (3, "p", 1, 4, "f"), (4, "p", 1, 1, "f")],
        *[(5, "r", 2, 2, "f"), (5, "p", None, 7, None), (6, "p", 1, 2, "t")],
    ],
    "minifigs": [("big", "Pilot", 11), ("small", "Cook", 10)],
    "inventory_minifigs": [
        (1, "big", 9),
        (2, "big", 1),
        (2, "small", 3),
        (3, "lost", 2),
    ],
    "set_lifecycle": [
        ("L1", date(2020, 1, 1), None),
        ("L1", date(2020, 3, 1), date(2025, 2, 15)),
        ("L2", date(2021, 1, 1), None),
        ("O1", date(2020, 1, 1), date(2024, 12, 31)),
        ("O2", date(2019, 6, 1), None),
        ("O3", date(2023, 1, 1), None),
        ("N", None, date(2021, 1, 1)),
        ("U", date(2020, 5, 1), date(2020, 1, 1)),
        ("Z", date(2020, 1, 1), None),
    ],
    # Monthly resale-to-list price ratios are 2, 4 and 2 for L1, 0.5 for L2 and 1.5 for O1.
    "set_prices": [
        make_quote(1, "L1", 1, 10, 10, (1, 5)),
        make_quote(2, "L1", 1, 10, 30, (1, 20)),
        *[make_quote(3, "L1", 1, 10, 40, (2, 10))] * 2,
        make_quote(4, "L1", 2, 10, 20, (3, 10), received=(4, 1)),
        make_quote(5, "L2", 2, 10, 5, (1, 7)),
        make_quote(6, "O1", None, 10, 15, (1, 1)),
        make_quote(7, "O1", None, 10, 15, (1, 2)),
        make_quote(8, "O1", 2, 10, 1500, (1, 1)),
        make_quote(9, "O1", 1, 0, 5, (3, 1)),
    ],
    "supplier_files": [
        *[(1, "brick_sets", date(2025, 1, 6), datetime(2025, 1, 7), "")] * 2,
        (2, "brick_sets", date(2025, 1, 27), datetime(2025, 2, 3), ""),
        (3, "notes", date(2025, 1, 13), datetime(2025, 1, 13), ""),
    ],
}

EXPECTED = {
    market.secondary_market_premium: [
        (
            "L1",
            4,
            datetime(2025, 3, 10),
            Decimal("10.00"),
            Decimal("20.00"),
            1.0,
            False,
        ),
        ("L2", 5, datetime(2025, 1, 7), Decimal("10.00"), Decimal("5.00"), -0.5, True),
        ("O1", 7, datetime(2025, 1, 2), Decimal("10.00"), Decimal("15.00"), 0.5, False),
    ],
    market.premium_by_segment: [
        (True, "collector", 2, 1, 0.25, 0.25),
        (False, "transparent", 1, 0, 0.5, 0.5),
    ],
    market.price_index_monthly: [
        (JANUARY, True, 3, 2, 100.0, None),
        (FEBRUARY, True, 1, 1, 400.0, 3.0),
        (MARCH, True, 1, 1, 200.0, -0.5),
        (JANUARY, False, 3, 1, 150.0, None),
    ],
    market.price_volatility: [
        (True, bucket, 1, 2, sqrt(2) * log(2), sqrt(2) * log(2))
        for bucket in ("18", "all")
    ],
    market.premium_around_retirement: [
        (True, -1, 2, 1, 1.0),
        (True, 0, 1, 1, 3.0),
        (True, 1, 1, 1, 1.0),
        (False, 1, 3, 1, 50.0),
    ],
    market.theme_year_context: [
        (18, 2020, True, 1, 0, 1, 1, 1.0),
        (18, 2021, True, 1, 1, 0, 1, -0.5),
        (4, 2020, False, 2, 0, 1, 1, 0.5),
        (4, 2023, False, 1, 0, 0, 0, None),
    ],
    market.reporter_reliability: [
        (1, 4, 1, 0, 0, 0.75),
        (2, 3, 0, 1, 1, 2 / 3),
        (None, 2, 0, 0, 0, 1.0),
    ],
    quality.check_keys: [
        ("brick_sets", "set_num", 8, 0, 0, 0),
        ("themes", "id", 3, 0, 0, 0),
        ("brick_parts", "part_num", 2, 0, 0, 0),
        ("colors", "id", 2, 0, 0, 0),
        ("minifigs", "fig_num", 2, 0, 0, 0),
        ("inventories", "id", 8, 0, 0, 0),
        ("inventories", "set_num,version", 8, 1, 1, 1),
        ("inventory_parts", "inventory_id,part_num,color_id,is_spare", 12, 1, 1, 1),
        ("inventory_minifigs", "inventory_id,fig_num", 4, 0, 0, 0),
    ],
    quality.check_references: [
        ("brick_sets.theme_id", "77", 1),
        ("themes.parent_id", "99", 1),
        ("inventory_parts.part_num", "gone", 1),
        ("inventory_minifigs.fig_num", "lost", 1),
    ],
    quality.check_versions: [
        ("L1", 2, 2, 0, 2, 1, False),
        ("O1", 2, 1, 0, 1, 2, True),
        ("X", 1, 0, 1, None, 0, False),
    ],
    quality.check_metric_coverage: [
        ("O2", "only_spares", True, False, False),
        ("O3", "empty_inventory", True, False, False),
        ("N", "null_theme", False, False, False),
        ("U", "unknown_theme", False, False, False),
        ("X", "no_inventory", True, False, False),
    ],
    quality.check_lifecycle: [
        ("L1", "conflicting_dates", 2),
        ("O2", "year_mismatch", 1),
        ("N", "no_release", 1),
        ("U", "retired_before_release", 1),
        ("Z", "unknown_set", 1),
        ("X", "no_history", 0),
    ],
    quality.check_declared_parts: [
        ("L1", 9, 9, 0, "match"),
        ("L2", 5, 4, 1, "mismatch"),
        ("O1", None, 10, None, "not_declared"),
        ("O2", 1, 2, -1, "mismatch"),
        ("O3", 3, None, None, "not_counted"),
        *[(set_num, 1, None, None, "not_counted") for set_num in "NUX"],
    ],
    inventory.piece_counts: [
        ("L1", 8, 1, 9, 0.125),
        ("L2", 4, 0, 4, 0.0),
        ("O1", 3, 0, 3, 0.0),
        ("O2", 0, 2, 2, None),
    ],
    inventory.material_mix: [
        ("L1", "plastic", 2, 0.5, 0.25),
        ("L1", "rubber", 1, 0.25, 0.25),
        ("L1", "unknown", 1, 0.25, 0.25),
        ("L2", "plastic", 1, 1.0, 0.0),
        ("O1", "plastic", 1, 0.5, 0.5),
        ("O1", "rubber", 1, 0.5, 0.5),
    ],
    inventory.premium_figures: [("L1", 4, 1, 0.25), ("L2", 2, 0, 0.0)],
    inventory.inventory_version_diff: [
        ("L1", "p", 1, 1, 2, 5, 4, "changed"),
        ("L1", "r", 1, 1, 2, 1, None, "removed"),
        ("L1", "r", 2, 1, 2, None, 3, "added"),
        ("L1", "gone", 1, 1, 2, None, 1, "added"),
    ],
    retirement.licensed_uplift: [
        ("0-1", 0, 0, 1, 0, None),
        ("2-3", 1, 0, 0, 0, None),
        ("4-5", 1, 1, 2, 1, 2.0),
        ("all", 2, 1, 3, 1, 1.5),
    ],
    retirement.uplift_baseline_risk: [
        ("L2", True, "4-5", 0.5, 0.65),
        ("O2", False, "6-10", 1 / 3, 1 / 3),
        ("O3", False, "2-3", 1 / 3, 1 / 3),
    ],
    feed.feed_timeliness: [
        ("brick_sets", date(2025, 1, 6), 1, 1, 0, 1, 0),
        ("brick_sets", date(2025, 1, 27), 1, 0, 1, 7, 2),
    ],
    # Mean line count: licensed theme 2.5 (3 with spares); original theme 2 with or without spares.
    metrics.spare_bias: [
        ("L1", 4, 5, 0.25, 3.3578, 3.4977, False),
        ("L2", 1, 1, 0.0, 0.6773, 0.5644, False),
        ("O1", 2, 3, 0.5, 2.0986, 3.1479, False),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])
