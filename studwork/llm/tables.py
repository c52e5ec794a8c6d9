"""Read corpus tables from a folder with one ``<table>.parquet`` file or subfolder per table.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html;
``embeddings`` has vec_id and embedding. Any table may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession

from studwork.sources.files import escape_glob


def read_corpus_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all columns if none are specified."""
    df = spark.read.parquet(f"{escape_glob(folder)}/{table}.parquet")
    return df.select(*columns) if columns else df
