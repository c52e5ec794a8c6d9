"""Tests for the catalog load, publish, documentation and cleaning jobs."""

import csv
import gzip
import json
from collections import Counter
from itertools import product
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from studwork.operators.market import get_latest_premiums
from studwork.operators.metrics import (
    complexity_scores,
    figure_densities,
    ip_dependency_flags,
)
from studwork.plans import (
    data_guide,
    descriptions,
    key_audit,
    layered_ingest,
    semantic_layer,
)
from studwork.plans.catalog_load import load_catalog, load_tables, read_landing
from studwork.session import session_settings
from studwork.sources.catalog import Catalog
from studwork.sources.csv_files import read_csv, write_csv
from studwork.sources.database import Database, column_description
from studwork.sources.parquet import read_catalog_tables
from studwork.sources.schemas import CATALOG_SCHEMAS
from tests.awkward_tables import TABLES
from tests.helpers import assert_same_rows, make_df, as_tuples

METRICS = {
    "ip_dependency_flag": ip_dependency_flags,
    "set_complexity_score": complexity_scores,
    "figure_density": figure_densities,
}


@pytest.fixture
def name() -> str:
    return f"test_{uuid4().hex}"


@pytest.fixture
def landing(tmp_path) -> Path:
    for table, schema in CATALOG_SCHEMAS.items():
        with open(tmp_path / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([schema.names, *TABLES[table]])
    return tmp_path


@pytest.fixture
def published(spark, awkward_folder, name) -> Database:
    return semantic_layer.publish(
        spark, read_catalog_tables(spark, awkward_folder), name
    )


def test_load_catalog_is_idempotent(spark, landing, name):
    first_result = as_tuples(load_catalog(spark, str(landing), name))
    assert_same_rows(load_catalog(spark, str(landing), name), first_result)
    assert ("colors", "is_trans", "boolean", 4, 1, 1) in first_result
    assert_same_rows(spark.table(f"{name}.inventories"), TABLES["inventories"])


def test_validation_job_count_does_not_grow_with_input_count(spark, tmp_path):
    sc = spark.sparkContext
    for table, schema in CATALOG_SCHEMAS.items():
        (tmp_path / f"{table}.csv").write_text(",".join(schema.names) + "\n")

    def count_jobs(tables) -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
        try:
            read_landing(spark, str(tmp_path), tables)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(list(CATALOG_SCHEMAS)) <= count_jobs(["colors"])
    assert count_jobs([]) == 0


def test_batch_validation_keeps_headers_and_rows_separate_per_table(spark, tmp_path):
    # Synthetic files covering nulls, duplicates, another table's header as a name,
    # an embedded newline and empty input.
    (tmp_path / "minifigs.csv").write_text(
        'name,fig_num,num_parts\n"id,name,parent_id",a,1\n,,\n,,\n\nx,a,2\n'
    )
    (tmp_path / "themes.csv.gz").write_bytes(
        gzip.compress(b'id,name,parent_id\n1,"a\nb",\n')
    )
    (tmp_path / "colors.csv").write_text("id,name,rgb,is_trans\n")
    (tmp_path / "inventories.csv").write_text("")
    expected = {
        "minifigs": [
            ("a", "id,name,parent_id", 1),
            *[(None, None, None)] * 2,
            ("a", "x", 2),
        ],
        "themes": [(1, "a\nb", None)],
        "colors": [],
        "inventories": [],
    }
    inputs = read_landing(spark, str(tmp_path), list(expected))
    for table, rows in expected.items():
        assert_same_rows(inputs[table].drop("source_file"), rows)


LINES_HEADER = "inventory_id,part_num,color_id,quantity,is_spare"


def load_lines(spark, landing, name):
    return load_tables(Database(spark, name), str(landing), ["inventory_parts"])[
        "inventory_parts"
    ]


def test_inventory_parts_are_scanned_once(spark, tmp_path, name):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    text = f"{LINES_HEADER}\n" + "1,3001,4,2,f\n" * 40_000
    (folder := tmp_path / "inventory_parts").mkdir()
    for file_name in ("one two.csv", "three.csv"):
        (folder / file_name).write_text(text)
    bytes_before = get_bytes_read()
    loaded_df = load_lines(spark, tmp_path, name)
    assert 1 <= (get_bytes_read() - bytes_before) / (2 * len(text)) < 1.5
    assert loaded_df.count() == 80_000


def test_session_remains_serializable_after_loading_inventory_parts(
    spark, tmp_path, name
):
    (tmp_path / "inventory_parts.csv").write_text(f"{LINES_HEADER}\n1,3001,4,2,f\n")
    session = spark.newSession()
    io = spark._jvm.java.io
    assert load_lines(session, tmp_path, name).sparkSession is session
    # The session may be serialized along with a model.
    io.ObjectOutputStream(io.ByteArrayOutputStream()).writeObject(
        session._jsparkSession
    )


# Synthetic edge-case files, each loaded alongside a regular file.
@pytest.mark.parametrize(
    ("file_name", "text", "rows"),
    [
        (
            "dirty.csv.gz",
            f'\ufeff{LINES_HEADER}\n,,,,\n,"",,,\n\n1," 0,""7",-1,0,True\r\n1,a,1,1,t',
            [*[(None,) * 5] * 2, (1, ' 0,"7', -1, 0, False), (1, "a", 1, 1, True)],
        ),
        (
            "line_breaks.csv",
            f'{LINES_HEADER}\n2,"b\n3,c,3,3,t\nd",2,2,f\n',
            [(2, "b\n3,c,3,3,t\nd", 2, 2, False)],
        ),
        (
            "like_header.csv",
            f'{LINES_HEADER}\n2,"{LINES_HEADER}",2,2,f\n',
            [(2, LINES_HEADER, 2, 2, False)],
        ),
        (
            "reordered.csv",
            "inventory_id,part_num,quantity,color_id,is_spare\n2,b,3,4,f\n",
            [(2, "b", 4, 3, False)],
        ),
        ("header_only.csv", f"{LINES_HEADER}\n", []),
        ("empty.csv", "", []),
    ],
)
def test_loads_inventory_parts_csv_edge_cases(
    spark, tmp_path, name, file_name, text, rows
):
    (folder := tmp_path / "inventory_parts").mkdir()
    (folder / "ordinary.csv").write_text(f"{LINES_HEADER}\n1,a,1,1,t\n")
    maybe_compress = gzip.compress if file_name.endswith(".gz") else bytes
    (folder / file_name).write_bytes(maybe_compress(text.encode()))
    assert_same_rows(load_lines(spark, tmp_path, name), [(1, "a", 1, 1, True), *rows])


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "complaint", "loaded"),
    [
        ("inventory_id,part_num,quantity,is_spare\n1,a,1,t\n", "lacks .* color_id", []),
        (f'{LINES_HEADER}\n1,"open,1,1,t\n2,b,2,2,f\n', "unclosed quote", []),
        (
            f"{LINES_HEADER}\n1,a,1,1,t\n{LINES_HEADER}\n",
            "must be (big)?int",
            ["colors"],
        ),
        (f"{LINES_HEADER}\n1,a,1,1.5,t\n", "quantity must be int", ["colors"]),
    ],
)
def test_malformed_inventory_parts_file_is_reported_and_not_loaded(
    spark, landing, name, text, complaint, loaded
):
    (landing / "inventory_parts.csv").write_text(text)
    database = Database(spark, name)
    tables = ["colors", "inventory_parts"]
    with pytest.raises(
        (ValueError, PySparkException), match=f"{complaint}.*inventory_parts.csv"
    ):
        load_tables(database, str(landing), tables)
    assert list(filter(database.exists, tables)) == loaded


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_gzip_load_preserves_string_values(spark, tmp_path, name, line_end):
    names = ['a,"b"', " c ", "d\\", '\\"', "e\nf", "g\r\nh", "i\rj", "#k", '""', "null"]
    names.append("風" * 9_000)
    with gzip.open(
        tmp_path / "sets.csv.gz", "wt", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["num_parts", "theme_id", "year", "name", "set_num", "img_url"])
        writer.writerows(
            [None, 1, 2020, text, f"00{n}", "x"] for n, text in enumerate(names)
        )
    sets_df = load_tables(Database(spark, name), str(tmp_path), ["brick_sets"])[
        "brick_sets"
    ]
    assert_same_rows(
        sets_df, [(f"00{n}", text, 2020, 1, None) for n, text in enumerate(names)]
    )


@pytest.mark.parametrize(
    "line_breaks", ["", "\r\n"], ids=["on one line", "with line breaks"]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    alphabet = "a ,\"'\\#\t\x00\x1a\x85\u2028\ufeff🚀" + line_breaks
    keys = ["".join(chars) for n in (1, 2, 3) for chars in product(alphabet, repeat=n)]
    rows = [(key, key, 1, key) for key in keys]
    write_csv(make_df(spark, "brick_parts", rows), str(tmp_path / "parts"))
    loaded_df = read_csv(spark, str(tmp_path / "parts"), "brick_parts")
    assert_same_rows(loaded_df.drop("source_file"), rows)


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ('a,"open,1\nb,x,2\nc,y,3\n', "unclosed quote"),
        ('a,12" doll,1\nb,x,2\nc,8" doll,3\n', "is misquoted"),
        ('a,"closed"early,1\n', "is misquoted"),
        ("a,short\n", "has 2 fields instead of 3"),
        ('a,"two\nlines",1,surplus\n', "has 4 fields instead of 3"),
        ("a,x,1\nfig_num,name,num_parts\n", "num_parts must be int"),
    ],
)
def test_malformed_file_is_reported_and_table_unchanged(
    spark, landing, name, records, complaint
):
    database = Database(spark, name)
    load_tables(database, str(landing), ["minifigs"])
    (landing / "minifigs.csv").write_text(f"fig_num,name,num_parts\n{records}")
    with pytest.raises((ValueError, PySparkException), match=complaint) as exc_info:
        load_tables(database, str(landing), ["minifigs"])
    assert "minifigs.csv" in str(exc_info.value)
    assert_same_rows(database.table("minifigs"), TABLES["minifigs"])


def test_read_csv_resolves_columns_per_file(spark, tmp_path):
    (tmp_path / "one two.csv").write_text(
        '\ufefffig_num,name,num_parts\r\na,"x\nx",1\r\n\r\n'
    )
    reordered = b'num_parts,extra,"name",fig_num\n2,,y,b'
    (tmp_path / "three.csv.gz").write_bytes(gzip.compress(reordered))
    loaded_df = read_csv(spark, str(tmp_path), "minifigs").drop("source_file")
    assert_same_rows(loaded_df, [("a", "x\nx", 1), ("b", "y", 2)])

    (tmp_path / "one two.csv").write_text("fig_num,title,num_parts\n")
    with pytest.raises(ValueError, match="name, in .*one%20two.csv"):
        read_csv(spark, str(tmp_path), "minifigs")


@pytest.mark.parametrize(
    ("file_name", "opener"), [("m.csv", open), ("m.csv.gz", gzip.open)]
)
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, monkeypatch, file_name, opener
):
    names = ["plain"] * 300 + [
        'say "a"\n\n"b"',
        "x,\n" * 9_000,
        "fig_num,name,num_parts\r\n",
    ]
    rows = [
        (f"fig-{n}", names[n % 303] if n < 1_000 else "plain", n) for n in range(20_000)
    ]
    with opener(tmp_path / file_name, "wt", newline="") as file:
        csv.writer(file).writerows([["fig_num", "name", "num_parts"], *rows])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr("studwork.sources.csv_records.LINES_PER_BLOCK", 2_000)
    with session_settings(spark, small_partition_conf):
        loaded_df = read_csv(spark, str(tmp_path / file_name), "minifigs").drop(
            "source_file"
        )
        rows_with_partition = loaded_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert_same_rows([row[:3] for row in rows_with_partition], rows)
    assert (
        max(Counter(row.task for row in rows_with_partition).values()) < len(rows) / 4
    )
    assert_same_rows(loaded_df, rows)


def test_missing_column_is_reported_before_any_table_is_written(spark, landing, name):
    (landing / "inventories.csv").write_text("id,Version,set_num\n1,1,A\n")
    with pytest.raises(ValueError, match="inventories lacks .* version"):
        load_catalog(spark, str(landing), name)
    assert spark.catalog.listTables(name) == []


@pytest.mark.parametrize("value", ["abc", "1.5", " 1", "2147483648"])
def test_invalid_integer_fails_load_and_preserves_existing_table(
    spark, landing, name, value
):
    database = Database(spark, name)
    load_tables(database, str(landing), ["inventories"])
    (landing / "inventories.csv").write_text(f"id,version,set_num\n1,{value},A\n")
    with pytest.raises(PySparkException, match="inventories.version must be int"):
        load_tables(database, str(landing), ["inventories"])
    assert_same_rows(database.table("inventories"), TABLES["inventories"])


def test_rejects_missing_and_ambiguous_inputs(spark, landing, name):
    with pytest.raises(FileNotFoundError, match="colors"):
        load_tables(Database(spark, name), str(landing / "elsewhere"), ["colors"])
    (landing / "sets.csv").write_text("set_num\n")
    with pytest.raises(ValueError, match="several"):
        load_tables(Database(spark, name), str(landing), ["brick_sets"])


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_views_match_metric_operators(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    database = semantic_layer.publish(spark, read_catalog_tables(spark, folder), name)
    for view, metric in METRICS.items():
        expected_df = metric(Catalog.from_folder(spark, folder))
        assert database.table(view).dtypes == expected_df.dtypes
        assert_same_rows(database.table(view), expected_df)


def test_republish_and_reload_preserve_metadata(
    spark, published, awkward_folder, landing, name
):
    listing = semantic_layer.list_published(published).collect()
    assert {
        row.object_name: row.description for row in listing
    } == descriptions.OBJECT_DESCRIPTIONS
    assert sum(row.described_columns or 0 for row in listing) == 31
    assert {row.object_name for row in listing if row.object_kind == "view"} == set(
        METRICS
    )

    semantic_layer.publish(spark, read_catalog_tables(spark, awkward_folder), name)
    assert_same_rows(semantic_layer.list_published(published), listing)
    load_catalog(spark, str(landing), name)
    assert_same_rows(semantic_layer.list_published(published), listing)


def test_descriptions_survive_failure_between_drop_and_create_table(
    spark, published, landing, name, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    listing = semantic_layer.list_published(published).collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark.catalog, "createTable", raise_interrupted)
        published.replace("inventories", spark.range(1))
    assert not published.has("inventories")

    load_catalog(spark, str(landing), name)
    assert_same_rows(semantic_layer.list_published(published), listing)


def test_premium_view_has_description_and_reflects_reloaded_quotes(
    spark, published, name
):
    listing = semantic_layer.list_published(published).collect()
    initial_quotes_df = make_df(spark, "set_prices", TABLES["set_prices"][:2])
    semantic_layer.publish_premiums(spark, initial_quotes_df, name)
    quotes_df = published.replace(
        "set_prices", make_df(spark, "set_prices", TABLES["set_prices"])
    )

    view_df = spark.table(f"{name}.secondary_market_premium")
    assert view_df.dtypes == get_latest_premiums(quotes_df).dtypes
    assert_same_rows(view_df, get_latest_premiums(quotes_df))
    assert (
        "underperformer" in published.describe("secondary_market_premium").description
    )
    assert all(map(column_description, published.describe("set_prices").schema))
    assert_same_rows(semantic_layer.list_published(published), listing)


def test_set_licensed_roots_overwrites_flags_and_updates_view(published):
    themes_df = semantic_layer.set_licensed_roots(published, [4, 12345])
    assert_same_rows(themes_df.filter("is_licensed_root").select("id"), [(4,)])
    assert_same_rows(themes_df.drop("is_licensed_root"), TABLES["themes"])
    licensed_df = (
        published.table("ip_dependency_flag").filter("ip_dependent").select("set_num")
    )
    assert_same_rows(licensed_df, [("C",), ("D",)])


def test_data_guide_profiles_and_describes_every_column(published):
    profile = data_guide.write_data_guide(published).collect()
    guide = Path(data_guide.guide_path(published).removeprefix("file:")).read_text()
    tables = {
        name: published.table(name).toArrow()
        for name in descriptions.OBJECT_DESCRIPTIONS
    }
    assert len(profile) == 44
    for column in profile:
        values = tables[column.object_name][column.column_name].to_pylist()
        actual_counts = (column.row_count, column.null_count, column.distinct_count)
        assert actual_counts == (
            len(values),
            values.count(None),
            len(set(values) - {None}),
        )
        assert column.description in guide


def test_ingest_cascades_rejections_and_is_idempotent(spark, awkward_folder, store):
    tables = read_catalog_tables(spark, awkward_folder)
    first_result = as_tuples(layered_ingest.ingest(tables, store))
    assert_same_rows(layered_ingest.ingest(tables, store), first_result)

    rejected = store.read(layered_ingest.QUARANTINE_TABLE).collect()
    reasons = {
        (row.table_name, *json.loads(row.record).values()): row.reason
        for row in rejected
    }
    assert reasons["brick_sets", "F", "Unknown theme 風", 0, 42, 1] == "link"
    assert reasons["inventories", 8, 1, "F"] == "link"
    assert reasons["inventory_parts", 8, "48", 1, -1, "f"] == "link"
    assert reasons["inventory_parts", 3, "48", 1, 10, "True"] == "flag"
    assert all(
        row.source_file.endswith(f"{row.table_name}.parquet") for row in rejected
    )
    assert ("is_spare", "boolean") in layered_ingest.read_clean(
        store, "inventory_parts"
    ).dtypes


def test_key_audit_stores_duplicate_keys_with_counts(spark, awkward_folder, store):
    key_audit.audit_keys(read_catalog_tables(spark, awkward_folder), store)
    assert_same_rows(
        store.read(key_audit.DUPLICATE_KEYS_TABLE).filter("table_name = 'inventories'"),
        [("inventories", "set_num,version", '{"set_num":"D","version":1}', 2)],
    )
