from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from studwork.session import run_concurrently, session_settings
from studwork.sources.database import Database, column_description
from studwork.sources.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)
from studwork.sources.store import TableStore
from studwork.streaming.live_table import LiveTable
from tests.helpers import assert_same_rows


def make_failing_df(spark):
    numbers = spark.range(0, 8, numPartitions=4)
    return numbers.selectExpr("if(id = 7, raise_error('stop'), id) AS id")


def test_replace_can_read_from_target_table(spark, store):
    store.replace("numbers", spark.range(2))
    store.replace("numbers", store.read("numbers").selectExpr("string(id + 1) AS text"))
    assert_same_rows(store.read("numbers"), [("1",), ("2",)])


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException, match="stop"):
        store.replace("numbers", make_failing_df(spark))
    assert_same_rows(store.read("numbers"), [(0,)])


def test_rows_failing_validation_are_not_committed(spark, store):
    def failing_check(written_df):
        raise ValueError(f"{written_df.count()} rows are too many")

    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="5 rows"):
        store.replace("numbers", spark.range(5), check=failing_check)
    assert_same_rows(store.read("numbers"), [(0,)])


def test_append_is_idempotent_for_failed_or_repeated_batches(spark, store):
    store.append("log", spark.range(0, 2), batch_id=0)
    with pytest.raises(PySparkException, match="stop"):
        store.append("log", make_failing_df(spark), batch_id=1)
    store.append("log", spark.range(2, 3), batch_id=1)
    store.append("log", spark.range(2, 3), batch_id=1)
    assert_same_rows(store.read_appended("log"), [(0,), (1,), (2,)])


def test_batches_are_compacted_without_losing_or_duplicating_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr("studwork.sources.store.BATCHES_PER_MERGE", 3)
    for batch_id in [*range(9), 8, *range(9, 13)]:
        batch = spark.range(batch_id, batch_id + 1, numPartitions=1)
        store.append(
            "log", batch.selectExpr("id", "int(id % 2) AS odd"), batch_id, ["odd"]
        )
    assert_same_rows(store.read_appended("log"), [(n, n % 2) for n in range(13)])
    assert sorted(store.commits("log")) == [8, 11, 12]
    assert len(list(Path(store.root, "log").iterdir())) == 6


def test_live_table_deletes_stale_folders_from_current_run_only(spark, store):
    def apply_batches(target_store, batch_ids):
        table = LiveTable(
            target_store,
            "ids",
            lambda old, new: materialize(old.union(new)),
            snapshot_every=2,
        )
        table.start_from(spark.range(0))
        for batch_id in batch_ids:
            table.apply(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        return table.read(), set(Path(store.root).glob("ids_*/*"))

    _, first_run_folders = apply_batches(store, range(1))
    df, folders = apply_batches(TableStore(spark, store.root), range(1, 10))
    assert_same_rows(df, zip(range(10)))
    assert first_run_folders < folders and len(folders - first_run_folders) == 4


def test_patch_replaces_rows_by_key_and_compacts_at_limit(spark, tmp_path, monkeypatch):
    def values_df(*values):
        return spark.sql(f"FROM VALUES {', '.join(values)} AS t(key, value, note)")

    monkeypatch.setattr("studwork.sources.store.MAX_PATCHES", 3)
    database = Database(spark, "patched", str(tmp_path / "it's `here`"))
    base_df = values_df(
        "(1, 'a', 0)", "(1, 'b', 0)", "(2, 'c', 0)", "(NULL, 'd', 0)"
    ).drop("note")
    database.replace(
        "lists", base_df.withMetadata("key", {"comment": "The key"}), "Lists"
    )
    steps = [
        (
            ["(1, 'e', 1)", "(3, 'f', 1)"],
            "view",
            [(1, "e", 1), (2, "c", None), (3, "f", 1)],
        ),
        (
            ["(3, 'g', 2)"] * 2,
            "view",
            [(1, "e", 1), (2, "c", None), (3, "g", 2), (3, "g", 2)],
        ),
        (
            ["(2, 'h', 3)"],
            "table",
            [(1, "e", 1), (2, "h", 3), (3, "g", 2), (3, "g", 2)],
        ),
    ]
    for patch, kind, expected in steps:
        patched_df = database.patch("lists", "key", values_df(*patch))
        assert_same_rows(patched_df, [*expected, (None, "d", None)])
        assert_same_rows(spark.table("patched.lists"), database.read("lists"))
        table = database.describe("lists")
        assert (*table[1:3], column_description(table.schema["key"])) == (
            kind,
            "Lists",
            "The key",
        )


def test_materialize_result_deletes_intermediate_files(spark):
    intermediates = []

    def build():
        intermediates.extend(
            run_concurrently(spark, lambda: materialize(spark.range(3)))
        )
        return intermediates[0].filter("id > 0")

    result = materialize_result(spark, build)
    assert not Path(intermediates[0].inputFiles()[0].removeprefix("file://")).exists()
    assert_same_rows(result, [(1,), (2,)])


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        store.read("nothing_here")
    assert store.read_appended("nothing_here", "id bigint").count() == 0


def test_folder_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "run [1] {a,b}"))
    store.append("log", spark.range(1))
    store.append("log", spark.range(1))
    assert store.read_appended("log").count() == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert materialize(spark.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark, store):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: store.replace("numbers", spark.range(1))
        )
    assert store.exists("numbers")


def test_schema_change_preserves_table_and_column_descriptions(spark, tmp_path):
    database = Database(spark, "kept_descriptions", str(tmp_path / "it's here"))
    text = 'It\'s "quoted" \\ twice'
    database.replace(
        "numbers", spark.range(1).withMetadata("id", {"comment": text}), text
    )
    database.replace("numbers", spark.range(5, 6).selectExpr("id", "'new' AS extra"))
    database.replace_view(
        "doubled", f"SELECT id * 2 AS id FROM {database.name}.numbers", text
    )

    table = database.describe("numbers")
    assert table.description == column_description(table.schema["id"]) == text
    assert database.describe("doubled")[1:3] == ("view", text)
    assert_same_rows(spark.table("kept_descriptions.doubled"), [(10,)])


def test_replace_does_not_drop_managed_table(spark):
    database = Database(spark, "with_managed_table")
    spark.range(2).write.saveAsTable("with_managed_table.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        database.replace("numbers", spark.range(1).toDF("other"))
    assert database.table("numbers").count() == 2
