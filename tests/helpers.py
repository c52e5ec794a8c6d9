"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from studwork.sources.catalog import Catalog
from studwork.sources.schemas import SCHEMAS


def arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), SCHEMAS[table])


def make_catalog(
    spark: SparkSession, tables: Mapping[str, Iterable[Sequence]]
) -> Catalog:
    return Catalog.from_tables(
        lambda table: make_df(spark, table, tables.get(table, []))
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that two row collections are equal, ignoring order and with a float tolerance."""

    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(as_tuples(actual), key=sort_key)
    expected = sorted(as_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(folder, query)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    try:
        assert_same_rows(actual, expected)
    except AssertionError as error:
        error.add_note(f"Tables: {folder}")
        raise
