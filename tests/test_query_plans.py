"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from studwork.operators import feed as feed_operators
from studwork.operators import inventory as inventory_operators
from studwork.operators import lineage, merges, reports
from studwork.operators import market as market_operators
from studwork.operators.ranking import with_row_numbers
from studwork.plans.feed_layers import check_files
from studwork.plans.layered_ingest import with_verdict
from studwork.queries import (
    catalog,
    feed,
    inventory,
    market,
    metrics,
    quality,
    recordings,
    sketches,
)
from studwork.session import session_settings
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table
from tests.awkward_tables import make_annotation, event, recording
from tests.helpers import write_tables

# These settings make Spark plan a few megabytes of data as it would plan terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.toArrow()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


@pytest.fixture
def all_plans(final_plan, monkeypatch):
    """Return a helper that captures the plans of a query's intermediate writes and final result."""
    original_parquet = DataFrameWriter.parquet
    write_plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        writer._df.toArrow()
        write_plans.append(execution.executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    def collect_plans(build_query) -> str:
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
            result = build_query()
        return "\n".join(map(operator_tree, [*write_plans, final_plan(result)]))

    return collect_plans


def operator_tree(plan: str) -> str:
    return plan.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        metrics.figure_density,
        metrics.catalog_overview,
        inventory.material_mix,
        quality.check_references,
        market.price_index_monthly,
        sketches.approx_common_parts,
        catalog.layered_ingest,
        feed.set_history,
        feed.element_lineage,
    ],
)
def test_queries_avoid_python_udfs_and_use_equi_joins(
    spark, sample_folder, all_plans, query
):
    plans = all_plans(lambda: query(spark, sample_folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("query", [recordings.log_cut, recordings.log_contents])
def test_timeline_edits_use_python_udf_only_for_parsing(
    spark, sample_folder, all_plans, query
):
    plans = all_plans(lambda: query(spark, sample_folder))
    expensive_operators = re.findall(
        r"\w*(?:Python|Pandas|Arrow|Cartesian|NestedLoop)\w*", plans
    )
    assert expensive_operators == ["ArrowEvalPython"]


def test_line_scan_pushes_down_spare_filter_and_prunes_columns(
    spark, sample_folder, final_plan
):
    plan = final_plan(metrics.theme_mean_line_counts(spark, sample_folder))
    assert "Not(EqualTo(is_spare,t))" in plan
    assert (
        "ReadSchema: struct<inventory_id:bigint,color_id:bigint,is_spare:string>"
        in plan
    )
    assert plan.count("inventory_parts.parquet") == 1


def test_recordings_are_shuffled_and_parsed_once(spark, sample_folder, final_plan):
    plan = final_plan(recordings.log_compress_idle(spark, sample_folder))
    assert operator_tree(plan).count("Exchange") == 1
    assert operator_tree(plan).count("ArrowEvalPython") == 1


def test_page_replay_shuffles_only_page_changes_up_to_a_cue(
    spark, tmp_path, final_plan
):
    # A synthetic session: a snapshot, mouse moves before the cue and inputs after it.
    moves = [event(3, t_ms, source=1, id=1, x=t_ms, y=0) for t_ms in range(1, 500)]
    inputs = [event(3, t_ms, source=5, id=1, text="late") for t_ms in range(501, 999)]
    session_events = [event(2, 0, node={"id": 1}), *moves, *inputs]
    uploads = [
        recording(1, session_events, [make_annotation("Here", 500)]),
        recording(2, session_events, []),
    ]
    folder = write_tables(
        tmp_path, {"recordings": uploads, "nested_recordings": uploads}
    )
    plan = operator_tree(final_plan(recordings.log_page_replay(spark, folder)))
    shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    assert 0 < sum(map(float, shuffle_row_counts)) < 10
    assert not re.search(r"Sort \(\d+\)\n.*Window", plan)


def test_publishing_reads_and_parses_the_raw_json_once(spark, sample_folder, all_plans):
    plans = all_plans(lambda: recordings.recording_edit_publish(spark, sample_folder))
    readers = re.findall(r"(FileScan|ArrowEvalPython) .*events_json", plans)
    assert sorted(readers) == ["ArrowEvalPython", "FileScan"]


def test_ingestion_scans_raw_lines_twice(spark, sample_folder, all_plans):
    plans = all_plans(lambda: catalog.layered_ingest(spark, sample_folder))
    foreign_key_scans = re.findall(
        r"FileScan parquet \[inventory_id#\w+,part_num#\w+,color_id", plans
    )
    assert len(foreign_key_scans) == len(
        ["the input", "the links' values", "the verdicts"]
    )


def test_feed_files_are_shuffled_once(spark, sample_folder, final_plan):
    validated = check_files(read_table(spark, sample_folder, "supplier_files"))
    plan = final_plan(feed_operators.get_rejected_records(validated))
    assert operator_tree(plan).count("Exchange") == 1


@pytest.fixture
def skewed(spark):
    """Yield query builders over skewed lines: a third share an inventory, another third a part."""
    lines = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 4001) AS inventory_id",
        "string(if(id % 3 = 1, 1, id % 3001)) AS part_num",
        "id % 200 AS color_id",
        "hash(id) AS quantity",
        "false AS is_spare",
    )
    keys = spark.range(4_001)
    inventories = keys.selectExpr(
        "id", "int(id % 2) AS version", "string(id DIV 2) AS set_num"
    )
    parts = keys.selectExpr("string(id) AS part_num", "'Plastic' AS part_material")
    updates = lines.where("inventory_id > 3000").selectExpr(
        "*", "DATE '2025-01-06' AS feed_week", "1L AS file_id"
    )
    colors = spark.range(200).selectExpr("id", "false AS is_trans")
    sets = keys.selectExpr(
        "string(id) AS set_num", "1L AS theme_id", "2020 AS year", "'' AS name"
    )
    figures = keys.selectExpr("string(id) AS fig_num", "11 AS num_parts")
    figure_lines = lines.selectExpr("inventory_id", "part_num AS fig_num", "quantity")
    tables = {
        "inventory_parts": lines,
        "inventories": inventories,
        "brick_parts": parts,
        "colors": colors,
        "brick_sets": sets,
        "themes": spark.range(1, 2).selectExpr("id", "'' AS name", "id AS parent_id"),
        "minifigs": figures,
        "inventory_minifigs": figure_lines.limit(10),
    }
    partial_tables = {name: df.limit(99) for name, df in tables.items()}
    full_catalog = Catalog.from_tables(tables.get)
    quotes = lines.selectExpr(
        "quantity AS quote_id",
        "string(inventory_id) AS set_num",
        "color_id AS reporter_id",
        *(f"10.0 AS {name}" for name in ("original_rrp", "secondary_price")),
        *(
            f"TIMESTAMP_NTZ '2025-01-01' AS {name}"
            for name in ("quoted_at", "received_at")
        ),
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield {
            "current lines": lambda: inventory_operators.get_current_lines(
                inventories, lines
            ),
            "materials": lambda: inventory_operators.compute_material_mix(
                inventories, lines, parts
            ),
            "version changes": lambda: inventory_operators.diff_latest_versions(
                inventories, lines
            ),
            "replaced lists": lambda: merges.replace_lists(
                lines, updates, "inventory_id"
            ),
            "linked lines": lambda: feed_operators.with_catalog_match_flags(
                lines, parts, colors
            ),
            "licensed traits": lambda: reports.compare_traits_by_licence(full_catalog),
            "reporters": lambda: market_operators.compute_reporter_reliability(quotes),
            "verdicts": lambda: with_verdict(
                lines, "inventory_parts", partial_tables.get
            ),
            "figures": lambda: inventory_operators.count_premium_figures(
                inventories, figure_lines, figures
            ),
            "lineage": lambda: lineage.build_element_lineage(full_catalog),
        }


@pytest.mark.parametrize(
    "operator",
    [
        *[
            "current lines",
            "materials",
            "version changes",
            "replaced lists",
            "linked lines",
        ],
        *["licensed traits", "reporters", "verdicts", "figures", "lineage"],
    ],
)
def test_line_level_joins_split_skewed_partitions(skewed, all_plans, operator):
    assert "skew=true" in all_plans(skewed[operator])


def test_row_numbering_distributes_large_group_across_partitions(spark):
    df = spark.range(50_000).withColumn("kind", lit("only"))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        numbered = with_row_numbers(df, ["id"], within=["kind"])
        partition_sizes = (
            numbered.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes.agg(F.max("count")).first()[0] < 10_000
