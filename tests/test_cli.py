import inspect
import os

import pytest

from studwork.cli import main
from studwork.queries.index import all_queries
from studwork.sources.csv_files import write_csv
from studwork.sources.parquet import read_catalog_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr("studwork.cli.build_session", lambda: spark)

    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_query_with_its_docstring(run):
    output = run("list")
    for name, query in all_queries().items():
        assert name in output and inspect.getdoc(query) in output


def test_query_saves_result_as_parquet(spark, run, awkward_folder, tmp_path):
    run(
        "query",
        "set_profile",
        "--input",
        awkward_folder,
        "--save",
        tmp_path / "profile",
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 5


def test_loads_publishes_and_refreshes_database(spark, run, awkward_folder, tmp_path):
    for table, df in read_catalog_tables(spark, awkward_folder).items():
        write_csv(df, str(tmp_path / "landing" / table))
    relative_folder = os.path.relpath(tmp_path / "database")
    db_args = ["--database", "from_the_command_line", "--location", relative_folder]

    assert "is_spare" in run("load", "--landing", tmp_path / "landing", *db_args)
    assert "guide.md" in run("publish", *db_args, "--licensed-ids", 4)
    assert len(list((tmp_path / "database" / "inventory_parts").iterdir())) == 1
    assert spark.catalog.getTable("from_the_command_line.inventory_parts").description
    assert "N1" in run("refresh", "--input", awkward_folder, *db_args)
    flags_df = spark.table("from_the_command_line.ip_dependency_flag")
    assert flags_df.filter("set_num = 'N1'").first().ip_dependent

    assert "underperformer" in run(
        "publish-premiums", "--input", awkward_folder, *db_args
    )
    assert "N1" in run("publish-risk", "--input", awkward_folder, *db_args)


def test_trained_risk_model_scores_stream(run, awkward_folder, tmp_path):
    io_args = ["--input", awkward_folder, "--output", tmp_path]
    assert "risk_rank" in run("risk", *io_args, "--horizon-months", 12)
    assert "retirement_risk" in run("runs", "--output", tmp_path)
    run("stream", "scores", *io_args)
    assert list(tmp_path.glob("delivery_scores/*/_SUCCESS"))


@pytest.mark.parametrize(
    "stream", ["feed", "parts", "premiums", "price-weeks", "recordings"]
)
def test_stream_processes_available_input_and_terminates(
    run, awkward_folder, tmp_path, stream
):
    run("stream", stream, "--input", awkward_folder, "--output", tmp_path)
    assert list(tmp_path.glob("checkpoints/*/commits/0"))


def test_imports_redacts_and_exports_recordings(run, tmp_path):
    # The email address is synthetic.
    recording_json = (
        '[\n{"data": {"text": "ann@mail.example"}, "timestamp": 1, "type": 2}\n]'
    )
    (tmp_path / "first demo.json").write_text(recording_json)
    (tmp_path / "broken.json").write_text(recording_json[:-1])

    assert "first demo.json" in run(
        "import-recordings", "--files", tmp_path, "--input", tmp_path
    )
    run(
        "recordings",
        "--input",
        tmp_path,
        "--output",
        tmp_path,
        "--export",
        tmp_path / "site",
    )
    [out_file] = (tmp_path / "site").glob("events/*/*.json")
    assert (
        out_file.read_text()
        == '[{"data": {"text": "[REDACTED]"}, "timestamp": 1, "type": 2}]'
    )


def test_writes_bookmarks_and_history(run, awkward_folder, tmp_path):
    assert "bookmark_count" in run(
        "bookmarks", "--input", awkward_folder, "--output", tmp_path
    )
    assert list(tmp_path.glob("bookmark_files/*/001/1.annotations.md"))
    assert "valid_from" in run(
        "history", "--input", awkward_folder, "--output", tmp_path
    )
