"""Queries that validate the weekly supplier feed and apply it to the catalog."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import feed, lineage, merges
from studwork.plans import feed_layers, weekly_refresh
from studwork.queries.workspace import scratch_store
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each supplier file's header with its table's schema."""
    files = read_table(spark, folder, "supplier_files")
    return feed.build_header_report(files).distinct()


def feed_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Report late files, redeliveries and skipped weeks per table and feed week."""
    return feed.delivery_timeliness(read_table(spark, folder, "supplier_files"))


def feed_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write unmodified feed records with source metadata to the raw layer, and return it."""
    return feed_layers.land_files(
        read_table(spark, folder, "supplier_files"), scratch_store(spark)
    )


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid feed records with their rejection reasons, and return them."""
    checked_records = feed_layers.check_files(
        read_table(spark, folder, "supplier_files")
    )
    return feed_layers.quarantine(checked_records, scratch_store(spark))


def feed_clean_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed's inventory lines as typed rows, flagging whether part and colour exist."""
    return feed_layers.write_linked_part_lines(
        read_table(spark, folder, "supplier_files"),
        Catalog.from_folder(spark, folder),
        scratch_store(spark),
    )


def feed_sets_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert feed sets into the catalog, and label each set as inserted, updated or unchanged."""
    existing_sets = read_table(spark, folder, "brick_sets")
    return merges.classify_upsert_outcomes(
        existing_sets, _refresh_table(spark, folder, "brick_sets"), "set_num"
    )


def weekly_parts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each delivered inventory's lines with its latest delivery, and return all lines."""
    return _refresh_table(spark, folder, "inventory_parts")


def weekly_metrics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full feed, and return each set's complexity score before and after."""
    return weekly_refresh.run_weekly_refresh(
        read_table(spark, folder, "supplier_files"),
        Catalog.from_folder(spark, folder),
        scratch_store(spark),
    )


def set_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 set history, used to rebuild point-in-time features."""
    files = read_table(spark, folder, "supplier_files")
    catalog = Catalog.from_folder(spark, folder)
    return weekly_refresh.write_set_history(files, catalog, scratch_store(spark))


def element_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed, and trace every element to its sets and source files."""
    files = read_table(spark, folder, "supplier_files")
    catalog = Catalog.from_folder(spark, folder)
    refreshed = weekly_refresh.refresh_tables(files, catalog, scratch_store(spark))
    return lineage.build_element_lineage(catalog.with_tables(**refreshed))


def _refresh_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    files = read_table(spark, folder, "supplier_files")
    catalog = Catalog.from_folder(spark, folder)
    tables = weekly_refresh.refresh_tables(
        files, catalog, scratch_store(spark), [table]
    )
    return tables[table].drop("source_week")
