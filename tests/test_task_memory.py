"""Test that the inventory lines sorted or grouped per task stay bounded as the table grows."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from studwork.models.examples import build_labelled_examples
from studwork.operators import lineage, merges, sizing
from studwork.operators.features import NUMERIC_FEATURES
from studwork.operators.inventory import get_current_lines, count_lines_per_set
from studwork.operators.metrics import compute_set_sizes
from studwork.operators.quality import find_orphans, find_duplicate_keys
from studwork.parameters import RiskCalendar
from studwork.plans import risk_run
from studwork.queries.catalog import layered_ingest
from studwork.session import session_settings, unsorted_writes
from studwork.sources.catalog import Catalog
from studwork.sources.schemas import ForeignKey
from studwork.sources.scratch import materialize
from tests.helpers import make_catalog, as_tuples


@pytest.fixture
def large(spark, monkeypatch):
    """Yield a catalog planned as if it were large, with half its lines skewed to one inventory."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    tables = {
        "inventory_parts": [
            (n % 2 or n % 10, f"p{n % 3}", n, 1, "f") for n in range(1_200)
        ],
        "inventories": [(n, 1, f"s{n}") for n in range(10)],
        "brick_sets": [(f"s{n}", "Set", 2020, 1, 1) for n in range(10)],
        "brick_parts": [(f"p{n}", "Brick", 1, "Plastic") for n in range(3)],
        "themes": [(1, "Town", None)],
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield make_catalog(spark, tables)


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_lineage_partition_count_scales_with_line_count(large, capsys):
    lineage_df = lineage.build_element_lineage(large)
    plan = capture_plan(lineage_df, capsys)
    assert re.search(r"hashpartitioning\(part_num#\w+, set_num#\w+, 12\)", plan)
    assert "Expand" not in plan and "Sort [inventory_id" not in plan
    assert (
        as_tuples(lineage_df.select("line_count", "set_count", "source_files"))
        == [(400, 6, 0)] * 3
    )


def test_replace_lists_does_not_sort_lines(large, capsys):
    lines = large["inventory_parts"]
    updates_df = lines.limit(1).selectExpr(
        "*", "DATE '2025-01-06' AS feed_week", "1L AS file_id"
    )
    merged_df = merges.replace_lists(lines, updates_df, "inventory_id")
    assert "Sort [inventory_id" not in capture_plan(merged_df, capsys)


def test_current_lines_are_not_sorted(spark, large, capsys):
    tables = large["inventories"], large["inventory_parts"]
    assert "Sort [inventory_id" not in capture_plan(get_current_lines(*tables), capsys)
    assert get_current_lines(*tables).count() == 1_200
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "BroadcastHashJoin [inventory_id" in capture_plan(
            get_current_lines(*tables), capsys
        )


def test_duplicate_key_check_repartitions_before_counting(large, capsys):
    plan = capture_plan(find_duplicate_keys(large), capsys)
    assert re.search(
        r"hashpartitioning\(inventory_id.*is_spare#\w+, 12\), REPARTITION", plan
    )


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record the open-file limit that triggers a sort for each write partitioned by verdict."""
    partition_by = DataFrameWriter.partitionBy
    limits = []

    def partition_by_spy(writer, *columns):
        if columns == ("verdict",):
            limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    return limits


def test_ingest_does_not_sort_rows_by_verdict(spark, awkward_folder, open_files):
    layered_ingest(spark, awkward_folder)
    assert min(open_files) > len(["clean", "flag", "link"])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_overlapping_unsorted_writes_restore_settings_on_last_exit(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "8"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert spark.conf.get("spark.sql.optimizer.plannedWrite.enabled") == "true"


def test_risk_run_cleans_without_sorting(
    spark, awkward_folder, store, open_files, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    monkeypatch.setattr(risk_run, "set_traits", interrupt)
    with pytest.raises(InterruptedError):
        risk_run.run_retirement_risk(spark, awkward_folder, store.root)
    assert min(open_files) > len(["clean", "flag", "link"])


@pytest.fixture(scope="module")
def key_joins(spark):
    """Return join builders for 50,000 keys: under 1 MB on disk, but several MB as a hash table."""

    def materialize_keys(*columns: str) -> DataFrame:
        keys = spark.range(50_000, numPartitions=1)
        return materialize(keys.selectExpr("string(id) AS set_num", *columns))

    features = [f"0D AS {name}" for name in NUMERIC_FEATURES]
    sets = materialize_keys(
        "1L AS theme_id", "2000 AS year", "true AS ip_dependent", *features
    )
    inventories = materialize_keys("id", "1 AS version")
    lines = materialize_keys(
        "id AS inventory_id", "1L AS color_id", "false AS is_spare"
    ).drop("set_num")
    history = materialize_keys(
        "DATE '2000-01-01' AS released_on", "date(NULL) AS retired_on"
    )
    tables = {"brick_sets": sets, "inventories": inventories, "inventory_parts": lines}
    orphans_df = sets.selectExpr("set_num || '?' AS set_num")
    foreign_key = ForeignKey("inventories", "set_num", "brick_sets", "set_num")
    return {
        "links": lambda: find_orphans(orphans_df, sets, foreign_key),
        "sums": lambda: count_lines_per_set(inventories, lines),
        "sizes": lambda: compute_set_sizes(Catalog.from_tables(tables.get)),
        "labels": lambda: build_labelled_examples(sets, history, RiskCalendar()),
    }


@pytest.mark.parametrize("join", ["links", "sums", "sizes", "labels"])
def test_broadcast_depends_on_in_memory_size_not_file_size(
    spark, key_joins, join, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "Broadcast" not in capture_plan(key_joins[join](), capsys)
        assert key_joins[join]().count() == 50_000
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100m"}):
        assert "BroadcastHashJoin" in capture_plan(key_joins[join](), capsys)
