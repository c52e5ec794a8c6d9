"""Read input tables from a folder with one ``<table>.parquet`` file or subfolder per table."""

from pyspark.sql import DataFrame, SparkSession

from studwork.sources.files import escape_glob
from studwork.sources.schemas import CATALOG_TABLES, SCHEMAS


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw input table, leaving any flag columns as strings."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{escape_glob(folder)}/{table}.parquet"
    )


def read_catalog_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the eight raw catalog tables, keyed by table name."""
    return {table: read_table(spark, folder, table) for table in CATALOG_TABLES}


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=max_files_per_batch
    )
    # A literal path must be a folder, whereas a glob can match either a folder or a single file.
    return reader.parquet(f"{escape_glob(folder)}/{{{table}.parquet}}")
