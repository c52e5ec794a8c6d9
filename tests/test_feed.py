"""Tests for feed parsing, idempotency and file arrival order. All files are synthetic."""

import csv
import io
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studwork.operators import feed, history
from studwork.plans import feed_layers, semantic_layer, weekly_refresh
from studwork.queries import feed_sql
from studwork.sources.catalog import Catalog
from studwork.sources.database import column_description
from studwork.sources.parquet import read_catalog_tables
from tests.awkward_tables import (
    PARTS_HEADER,
    SETS_HEADER,
    SUPPLIER_FILES,
    supplier_file,
)
from tests.helpers import assert_matches_sql, assert_same_rows, make_df

NAMES = st.text(alphabet='ab ,"\\\t風', min_size=1, max_size=6)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


def make_supplier_files_df(spark, rows=SUPPLIER_FILES):
    return make_df(spark, "supplier_files", rows)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(names=st.lists(NAMES, min_size=30), quoting=QUOTING)
def test_csv_writer_output_round_trips(spark, names, quoting):
    rows = [(f"s{i}", name, -i, None, 1) for i, name in enumerate(names)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([SETS_HEADER.split(","), *rows])
    files_df = make_supplier_files_df(
        spark, [supplier_file(1, "brick_sets", 1, buffer.getvalue())]
    )
    accepted_df = feed.get_accepted_records(
        feed.validate_records(files_df), "brick_sets"
    )
    assert_same_rows(accepted_df.drop("file_id", "line_no", "feed_week"), rows)


def test_long_quoted_field_is_not_truncated(spark):
    name = 'long, "quoted" ' * 50_000
    escaped = name.replace('"', '""')
    text = f'{SETS_HEADER}\nA,"{escaped}",1,1,1\nB,"{escaped},1,1,1'
    validated_df = feed.validate_records(
        make_supplier_files_df(spark, [supplier_file(1, "brick_sets", 1, text)])
    )
    assert feed.get_accepted_records(validated_df, "brick_sets").first().name == name
    assert feed.get_rejected_records(validated_df).first().reason == "shape"


def test_rejection_reason_is_first_failed_check(spark):
    rejected = feed.get_rejected_records(
        feed_layers.check_files(make_supplier_files_df(spark))
    ).collect()
    reasons = {row.record_line: row.reason for row in rejected}
    assert reasons["1,1,A,1"] == "header"
    assert reasons['N4,stray"quote,2025,4,1'] == "shape"
    assert reasons['"",no key,x,4,1'] == "key"
    assert reasons["N8,,2147483648,4,1"] == "number"
    assert reasons["4,48,1,1,True"] == "flag"


def test_raw_layer_skips_already_ingested_files(spark, store, awkward_folder):
    feed_layers.land_files(make_supplier_files_df(spark, SUPPLIER_FILES[:3]), store)
    feed_layers.land_files(make_supplier_files_df(spark), store)
    raw_df = feed_layers.land_files(make_supplier_files_df(spark), store)
    assert_matches_sql(raw_df, awkward_folder, feed_sql.FEED_RAW_LAYER)

    week_df = feed_layers.read_raw(store, "inventory_parts", date(2025, 1, 6))
    assert {row.file_id for row in week_df.collect()} == {14}
    assert {row.file_id for row in feed_layers.read_raw(store, "").collect()} == {13}


@pytest.mark.parametrize("step", [1, -1], ids=["late files last", "late files first"])
def test_incremental_refresh_matches_full_refresh(spark, store, awkward_folder, step):
    catalog = Catalog.from_folder(spark, awkward_folder)
    batches = [SUPPLIER_FILES[:4], SUPPLIER_FILES[4:]][::step]
    for files in [*batches, batches[0]]:
        tables = weekly_refresh.refresh_tables(
            make_supplier_files_df(spark, files), catalog, store
        )

    parts_df, sets_df = (
        tables[name].drop("source_week") for name in ("inventory_parts", "brick_sets")
    )
    merged_sets_sql = f"SELECT * EXCLUDE (outcome) FROM ({feed_sql.FEED_SETS_UPSERT})"
    assert_matches_sql(parts_df, awkward_folder, feed_sql.WEEKLY_PARTS_REFRESH)
    assert_matches_sql(sets_df, awkward_folder, merged_sets_sql)
    assert_matches_sql(
        feed_layers.read_quarantine(store), awkward_folder, feed_sql.FEED_QUARANTINE
    )


def test_weekly_refresh_updates_published_views(spark, awkward_folder):
    database = semantic_layer.publish(
        spark, read_catalog_tables(spark, awkward_folder), "weekly"
    )
    changes_df = weekly_refresh.run_weekly_refresh(
        make_supplier_files_df(spark), Catalog(database.read), database
    )
    assert_matches_sql(changes_df, awkward_folder, feed_sql.WEEKLY_METRICS_REFRESH)
    assert_same_rows(
        database.table("set_complexity_score"),
        database.table(weekly_refresh.SCORES_TABLE),
    )
    metadata = database.describe("inventory_parts")
    assert metadata.description and all(map(column_description, metadata.schema))


def test_incremental_refresh_parses_only_new_files_and_writes_only_affected_inventories(
    spark, store, awkward_folder, monkeypatch
):
    catalog = Catalog.from_folder(spark, awkward_folder)
    parsed_file_ids = []

    def check_files_spy(files, tables):
        parsed_file_ids.append({row.file_id for row in files.collect()})
        return feed_layers.check_files(files, tables)

    def refresh(files):
        existing_paths = set(Path(store.root).rglob("*.parquet"))
        files = make_supplier_files_df(spark, files)
        tables = weekly_refresh.refresh_tables(
            files, catalog, store, ["inventory_parts"]
        )
        written = map(
            pq.read_table, set(Path(store.root).rglob("*.parquet")) - existing_paths
        )
        rows_written = sum(
            len(table) for table in written if "part_num" in table.column_names
        )
        return tables["inventory_parts"].drop("source_week").collect(), rows_written

    monkeypatch.setattr(weekly_refresh, "check_files", check_files_spy)
    new_file = supplier_file(0, "inventory_parts", 9, f"{PARTS_HEADER}\n1,x,1,5,f")
    all_files = [*SUPPLIER_FILES, new_file]
    initial_rows, _ = refresh(SUPPLIER_FILES)
    expected = [
        *(row for row in initial_rows if row.inventory_id != 1),
        (1, "x", 1, 5, False, 0),
    ]
    for expected_rows_written in (1, 0):
        rows, rows_written = refresh(all_files)
        assert_same_rows(rows, expected)
        assert rows_written == expected_rows_written

    store.replace("inventory_parts", catalog["inventory_parts"])
    assert_same_rows(refresh(all_files)[0], expected)
    assert parsed_file_ids == [{3, 4, 14}, {0}, set(), {0, 3, 4, 14}]


def test_point_in_time_history_excludes_later_deliveries(spark, store, awkward_folder):
    reassignment_files = [
        supplier_file(20, "inventories", 7, "id,version,set_num\n9,1,other"),
        supplier_file(21, "inventories", 8, "id,version,set_num\n9,1,G"),
    ]
    files_df = make_supplier_files_df(spark, SUPPLIER_FILES + reassignment_files)
    catalog = Catalog.from_folder(spark, awkward_folder)
    history_df = weekly_refresh.write_set_history(files_df, catalog, store)
    week = {number: date.fromisocalendar(2025, number, 1) for number in range(1, 9)}
    assert_same_rows(
        history_df.filter("set_num IN ('A', 'G')"),
        [
            ("A", 1, None, week[2], 2020, 3, 2, 3, 2, 3, 2 / 3),
            ("A", 2, week[2], week[5], 2020, 3, 2, 1, 1, 3, 0.0),
            ("A", 3, week[5], None, 2020, 3, 2, 2, 1, 3, 0.0),
            ("G", 1, None, week[7], None, None, 1, 1, 1, 0, 0.0),
            ("G", 2, week[7], week[8], None, None, None, 0, 0, 0, 0.0),
            ("G", 3, week[8], None, None, None, 1, 1, 1, 0, 0.0),
        ],
    )
    snapshot_df = history.as_of(history_df, week[2]).filter("set_num IN ('A', 'N1')")
    assert_same_rows(snapshot_df.select("set_num", "non_spare_parts"), [("A", 1)])
