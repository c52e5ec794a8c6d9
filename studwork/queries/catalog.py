"""Queries that publish, clean and document the catalog."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators.profiling import count_table_rows
from studwork.plans import data_guide, semantic_layer
from studwork.plans.layered_ingest import ingest
from studwork.queries.workspace import (
    scratch_database,
    scratch_store,
    unique_database_name,
)
from studwork.sources.database import Database
from studwork.sources.parquet import read_catalog_tables, read_table
from studwork.sources.scratch import create_scratch_folder


def semantic_layer_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the documented tables and metric views, and list the database's contents."""
    return semantic_layer.list_published(_publish_scratch_database(spark, folder))


def premium_view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the resale premium as a fourth metric view, and join it to the other three."""
    database_name = unique_database_name()
    location = create_scratch_folder(spark)
    semantic_layer.publish(
        spark, read_catalog_tables(spark, folder), database_name, location
    )
    prices = read_table(spark, folder, "set_prices")
    database = semantic_layer.publish_premiums(spark, prices, database_name, location)
    return semantic_layer.read_premiums_with_metrics(database)


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the data guide, and return every published column's type, description and profile."""
    return data_guide.write_data_guide(_publish_scratch_database(spark, folder))


def flag_licensed_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the themes table, then add a column that flags licensed franchises."""
    database = scratch_database(spark)
    database.replace("themes", read_table(spark, folder, "themes"))
    return semantic_layer.set_licensed_roots(database)


def layered_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw, clean and quarantine layers, and return their row counts per table."""
    return ingest(read_catalog_tables(spark, folder), scratch_store(spark))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each catalog table as a sanity check on a delivery."""
    return count_table_rows(read_catalog_tables(spark, folder))


def _publish_scratch_database(spark: SparkSession, folder: str) -> Database:
    tables = read_catalog_tables(spark, folder)
    return semantic_layer.publish(
        spark, tables, unique_database_name(), create_scratch_folder(spark)
    )
