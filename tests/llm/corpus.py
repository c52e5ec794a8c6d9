"""Helpers for building small test corpora. All prose is synthetic, generated from syllables."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er ing on an re ed wh ly st the and of ould".split(),
    "de": "sch ung ei ch ge keit ver ü ä ß pf der und lich".split(),
    "es": "ción ado ñ ll os as que ue í ó rr de la mente".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "风 🚀 é",
    "a" * 200_000,
    "same",
    "same",
]


def random_text(num_words: int, seed: object, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"changed{rng.random()}"
    return " ".join(words)


def document_row(doc_id, text, lang="en", source="site.example") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_metadata_df(
        spark, [document_row(*row) for row in rows], DOCUMENT_SCHEMA
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with operator output or temp columns, and one that needs quoting."""
    extra_columns = [*names, "Lane", "fields", "row", "count", "a.b c"]
    return df.select(
        "*", *(lit("mine").alias(name) for name in dict.fromkeys(extra_columns))
    )


def write_corpus_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def assert_matches_statement(
    result_df: DataFrame, folder: str, table: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected: pa.Table = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
