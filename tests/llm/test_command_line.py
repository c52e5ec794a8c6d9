from studwork.llm import __main__ as command_line
from tests.helpers import assert_same_rows
from tests.llm.corpus import write_corpus_tables, documents_from_texts


def test_saves_and_prints_query_result(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    folder = write_corpus_tables(
        tmp_path, documents=documents_from_texts(spark, ["Under the MIT License."])
    )
    command_line.main(
        ["license_findings", "--input", folder, "--save", f"{folder}/found"]
    )
    assert "first_word" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{folder}/found")["first_word", "labels"], [(2, "mit")]
    )
