"""The raw, clean and quarantine layers of the supplier feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from studwork.operators import feed
from studwork.session import run_concurrently
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize
from studwork.sources.store import TableStore

RAW_TABLE = "feed_raw"
QUARANTINE_TABLE = "feed_quarantine"
LINKED_PART_LINES_TABLE = "feed_linked_part_lines"

_RAW_SCHEMA = (
    "file_id bigint, line_no int, table_name string, header_line string, record_line string,"
    " feed_table string, feed_week date"
)
_QUARANTINE_SCHEMA = (
    "file_id bigint, line_no int, table_name string, reason string, record_line string"
)


def append_raw(
    files: DataFrame, store: TableStore, batch_id: int | None = None
) -> None:
    """Append new, deduplicated files' records to the raw layer, partitioned by table and week."""
    # Rebalancing merges small partitions and splits large ones, so output files are evenly sized.
    records = feed.extract_raw_records(
        files.hint("rebalance", "table_name", "feed_week")
    )
    raw_df = records.withColumn("feed_table", _table_partition_value(col("table_name")))
    store.append(RAW_TABLE, raw_df, batch_id, partition_by=["feed_table", "feed_week"])


def read_raw(
    store: TableStore, table: str | None = None, week: date | None = None
) -> DataFrame:
    """Read the raw layer, optionally pruning partitions by table, week or both."""
    raw_df = store.read_appended(RAW_TABLE, _RAW_SCHEMA)
    if table is not None:
        partition_filter = col("feed_table") == _table_partition_value(lit(table))
        raw_df = raw_df.filter(partition_filter & (col("table_name") == table))
    if week is not None:
        raw_df = raw_df.filter(col("feed_week") == week)
    return raw_df.select(
        "file_id", "line_no", "table_name", "feed_week", "header_line", "record_line"
    )


def land_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Append files not yet ingested to the raw layer, and return the whole layer."""
    append_raw(
        feed.deduplicate_files(_filter_to_new_files(files, store, RAW_TABLE)), store
    )
    return read_raw(store)


def read_quarantine(store: TableStore) -> DataFrame:
    """Read all quarantined records with their rejection reasons."""
    return store.read_appended(QUARANTINE_TABLE, _QUARANTINE_SCHEMA)


def quarantine(checked: DataFrame, store: TableStore) -> DataFrame:
    """Append rejected records from files not yet quarantined, and return the whole table."""
    store.append(
        QUARANTINE_TABLE,
        _filter_to_new_files(
            feed.get_rejected_records(checked), store, QUARANTINE_TABLE
        ),
    )
    return read_quarantine(store)


def check_files(
    files: DataFrame, tables: Sequence[str] = feed.FEED_TABLES
) -> DataFrame:
    """Deduplicate the files for the given tables and validate their records."""
    return feed.validate_records(
        feed.deduplicate_files(feed.filter_files_by_table(files, tables)), tables
    )


def write_linked_part_lines(
    files: DataFrame, catalog: Catalog, store: TableStore
) -> DataFrame:
    """Write the feed's valid inventory lines with catalog match flags, and quarantine the rest."""
    validated_df = materialize(check_files(files, ["inventory_parts"]))
    lines = feed.with_catalog_match_flags(
        feed.get_accepted_records(validated_df, "inventory_parts"),
        catalog["brick_parts"],
        catalog["colors"],
    )
    stored_df, _ = run_concurrently(
        store.spark,
        lambda: store.replace(LINKED_PART_LINES_TABLE, lines),
        lambda: quarantine(validated_df, store),
    )
    return stored_df


def _table_partition_value(table_name: Column) -> Column:
    """Map unknown tables to a shared partition, so supplier-provided names never become paths."""
    return when(table_name.isin(*feed.FEED_TABLES), table_name).otherwise("other")


def _filter_to_new_files(df: DataFrame, store: TableStore, layer: str) -> DataFrame:
    """Return rows from files not yet in ``layer``, after adding new batches to its file ledger."""
    ledger_table = f"{layer}_files"
    last_layer_batch, last_ledger_batch = (
        max(store.commits(name), default=-1) for name in (layer, ledger_table)
    )
    if last_layer_batch < 0:
        return df
    if last_ledger_batch < last_layer_batch:
        new_batches = store.read_appended(
            layer, "file_id bigint", after=last_ledger_batch
        )
        store.append(
            ledger_table, new_batches.select("file_id").distinct(), last_layer_batch
        )
    return df.join(store.read_appended(ledger_table), "file_id", "anti")
