"""Data-quality checks for the catalog and the retirement history."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import quality
from studwork.plans.key_audit import audit_keys
from studwork.queries.workspace import scratch_store
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_catalog_tables, read_table


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate primary keys per table, and write the duplicates to the store."""
    return audit_keys(read_catalog_tables(spark, folder), scratch_store(spark))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign key values with their row counts."""
    return quality.find_catalog_orphans(Catalog.from_folder(spark, folder))


def check_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets with multiple inventories, or with an ambiguous or missing latest version."""
    return quality.find_version_conflicts(read_table(spark, folder, "inventories"))


def check_metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets missing from the standard profile, with the reason for each."""
    return quality.find_missing_metrics(Catalog.from_folder(spark, folder))


def check_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and inconsistent records in the retirement history used to build labels."""
    return quality.find_lifecycle_problems(
        read_table(spark, folder, "brick_sets"),
        read_table(spark, folder, "set_lifecycle"),
    )


def check_declared_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each set's declared piece count with its current inventory."""
    return quality.reconcile_piece_counts(Catalog.from_folder(spark, folder))
