"""Test the certified metrics against hand-calculated values and check their invariants."""

import pytest

from studwork.operators import features, metrics
from studwork.parameters import SegmentThresholds
from studwork.sources.catalog import Catalog
from tests.awkward_tables import TABLES
from tests.helpers import assert_same_rows, make_catalog

PROFILES = [
    ("A", True, 3.1479, 1.0),
    ("B", True, 0.8466, 0.0),
    ("C", False, 1.6931, 0.0),
    ("D", True, 2.0986, 0.5),
    ("0013-2", False, 3.1972, -2.222222),
]


@pytest.fixture
def catalog(spark, awkward_folder):
    return Catalog.from_folder(spark, awkward_folder)


def test_ip_flag_propagates_to_descendants_and_through_cycles_but_not_to_ancestors(
    catalog,
):
    flags = metrics.ip_dependency_flags(catalog).collect()
    assert {row.set_num for row in flags if row.ip_dependent} == {"A", "B", "D", "I"}
    assert {row.set_num for row in flags if not row.ip_dependent} == {
        "C",
        "E",
        "H",
        "0013-2",
    }


def test_licensed_ids_are_configurable(spark, awkward_folder):
    flags_df = metrics.ip_dependency_flags(
        Catalog.from_folder(spark, awkward_folder, [4])
    )
    assert_same_rows(
        flags_df.filter("ip_dependent").select("set_num"), [("C",), ("D",)]
    )


def test_complexity_counts_current_non_spare_lines(catalog):
    assert_same_rows(
        metrics.complexity_scores(catalog),
        [
            ("A", 3, 3, 2, 2.0, 3.1479),
            ("B", 3, 1, 1, 2.0, 0.8466),
            ("C", 4, 2, 1, 2.0, 1.6931),
            ("D", 6, 2, 2, 2.0, 2.0986),
            ("F", 42, 1, 1, 1.0, 1.6931),
            ("0013-2", 20, 9, 8, 9.0, 3.1972),
        ],
    )


def test_profiles_include_only_sets_with_all_three_metrics(catalog):
    assert_same_rows(metrics.build_set_profiles(catalog).drop("name", "year"), PROFILES)


def test_ranking_breaks_ties_by_set_number(catalog):
    top_sets = metrics.get_most_complex_sets(catalog, k=4).collect()
    assert [row.set_num for row in top_sets] == ["0013-2", "A", "D", "C"]


def test_metrics_ignore_spares_and_superseded_versions(spark):
    superseded_row = (900, "x", 2, 1, "f")
    spare_row = (3, "x", 65, 9, "t")
    tables = TABLES | {
        "inventories": [*TABLES["inventories"], (900, 0, "B")],
        "inventory_parts": [*TABLES["inventory_parts"], superseded_row, spare_row],
        "inventory_minifigs": [*TABLES["inventory_minifigs"], (900, "fig-1", 5)],
    }
    assert_same_rows(
        metrics.build_set_profiles(make_catalog(spark, tables)).drop("name", "year"),
        PROFILES,
    )


def test_density_rounds_half_away_from_zero(spark):
    tables = {
        "inventories": [(1, 1, "A")],
        "inventory_parts": [(1, "x", 1, 1, "f")] * 128,
        "inventory_minifigs": [(1, "fig-1", 1)],
    }
    assert (
        metrics.figure_densities(make_catalog(spark, tables)).first().figure_density
        == 0.007813
    )


def test_segment_thresholds_are_exclusive(catalog):
    thresholds = SegmentThresholds(
        complexity=2.0986, figure_density=0.5, transparent_ratio=0.5
    )
    segments_df = features.with_segments(metrics.set_traits(catalog), thresholds)
    assert_same_rows(
        segments_df.filter("set_num IN ('A', 'D')").select(
            "set_num", "is_complex", "segment"
        ),
        [("A", True, "both"), ("D", False, "standard")],
    )
