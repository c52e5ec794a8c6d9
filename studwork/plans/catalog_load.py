"""Load the catalog's CSV files into typed tables."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from studwork.operators.profiling import summarize_load
from studwork.parameters import LICENSED_THEME_IDS
from studwork.plans.semantic_layer import is_published, replace_themes
from studwork.session import map_concurrently
from studwork.sources.catalog import decode_flags
from studwork.sources.csv_files import find_csv, read_csv
from studwork.sources.csv_records import (
    AmbiguousHeaderError,
    SinglePass,
    prescan_inputs,
)
from studwork.sources.database import Database
from studwork.sources.schemas import CATALOG_SCHEMAS, CATALOG_TABLES
from studwork.sources.scratch import scratch_scope
from studwork.sources.store import Check

# By far the largest input. It has no free-text columns, so multiline records are rare.
_SINGLE_PASS_TABLE = "inventory_parts"


def read_landing(
    spark: SparkSession,
    landing_folder: str,
    tables: Sequence[str] = CATALOG_TABLES,
    single_pass: SinglePass | None = None,
) -> dict[str, DataFrame]:
    """Read each table's CSV input from the landing folder, validating all headers."""
    paths = map_concurrently(spark, partial(find_csv, spark, landing_folder), tables)
    columns_by_path = {
        path: CATALOG_SCHEMAS[table].names for table, path in paths.items()
    }
    prescan_results = prescan_inputs(spark, columns_by_path, single_pass)

    def read_table(table: str) -> DataFrame:
        return read_csv(spark, paths[table], table, prescan_results[paths[table]])

    return map_concurrently(spark, read_table, tables)


def load_tables(
    database: Database,
    landing_folder: str,
    tables: Sequence[str] = CATALOG_TABLES,
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
) -> dict[str, DataFrame]:
    """Overwrite tables with their CSV input, preserving every row, and return the written tables.

    All headers are validated before any table is modified. If the metric views are already
    published, the new themes are written with their licence flag so that the views keep working.

    The inventory lines are validated during the write and re-read only if that fails. They are
    written first, so an unclosed quote in them also aborts the load before any table changes.
    """
    spark = database.spark

    def write_table(table: str, check: Check | None = None) -> DataFrame:
        df = decode_flags(inputs[table].drop("source_file"))
        if table == "themes" and is_published(database):
            return replace_themes(database, df, licensed_ids)
        return database.replace(table, df, check=check)

    loaded, single_pass = {}, None
    if _SINGLE_PASS_TABLE in tables:
        single_pass = SinglePass.over(
            spark, find_csv(spark, landing_folder, _SINGLE_PASS_TABLE)
        )
    with scratch_scope(spark):
        inputs = read_landing(spark, landing_folder, tables, single_pass)
        if single_pass:
            try:
                loaded[_SINGLE_PASS_TABLE] = write_table(
                    _SINGLE_PASS_TABLE, check=lambda _: single_pass.confirm()
                )
            except (SparkRuntimeException, AmbiguousHeaderError):
                inputs |= read_landing(spark, landing_folder, [_SINGLE_PASS_TABLE])
        loaded |= map_concurrently(
            spark, write_table, [table for table in tables if table not in loaded]
        )
    return {table: loaded[table] for table in tables}


def load_catalog(
    spark: SparkSession,
    landing_folder: str,
    database_name: str,
    location: str | None = None,
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
) -> DataFrame:
    """Load all eight tables into a database and return their row and null counts."""
    database = Database(spark, database_name, location)
    loaded = load_tables(database, landing_folder, licensed_ids=licensed_ids)
    return summarize_load(
        {
            table: df.select(*CATALOG_SCHEMAS[table].names)
            for table, df in loaded.items()
        }
    )
