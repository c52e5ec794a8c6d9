"""Audit the catalog's keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studwork.operators.quality import summarize_keys, find_duplicate_keys
from studwork.sources.store import TableStore

DUPLICATE_KEYS_TABLE = "repeated_keys"


def audit_keys(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Write each duplicate key value with its count, and return one summary row per key."""
    return summarize_keys(
        tables, store.replace(DUPLICATE_KEYS_TABLE, find_duplicate_keys(tables))
    )
