"""Ingest supplier files as they arrive and incrementally update the inventory lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from studwork.functions.aggregates import total
from studwork.operators import feed, merges
from studwork.operators.frames import union_all
from studwork.plans import feed_layers
from studwork.session import run_concurrently
from studwork.sources.scratch import staged
from studwork.sources.store import TableStore
from studwork.streaming.copies import deduplicate_stream
from studwork.streaming.live_table import LiveTable
from studwork.streaming.runner import start_stream

FEED_FILES_TABLE = "feed_files"
PARTS_QUARANTINE_TABLE = "live_inventory_parts_quarantine"


def get_ingest_store(store: TableStore) -> TableStore:
    """Return the store used by ``start_feed_ingest``, isolated from the batch jobs' tables."""
    return store.section("feed_stream")


def clean_table_name(table: str) -> str:
    """Return the name of the clean table that holds a catalog table's accepted records."""
    return f"feed_clean_{table}"


def start_feed_ingest(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append new files to the raw layer and route their records to clean or quarantine tables."""
    ingest_store = get_ingest_store(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as raw_df, staged(
            feed.validate_records(raw_df)
        ) as validated_df:
            outputs = {
                FEED_FILES_TABLE: raw_df.drop("csv_text"),
                feed_layers.QUARANTINE_TABLE: feed.get_rejected_records(validated_df),
                **{
                    clean_table_name(t): feed.get_accepted_records(validated_df, t)
                    for t in feed.FEED_TABLES
                },
            }
            run_concurrently(
                store.spark,
                partial(feed_layers.append_raw, raw_df, ingest_store, batch_id),
                *(
                    partial(ingest_store.append, name, df, batch_id)
                    for name, df in outputs.items()
                ),
            )

    new_files_df = deduplicate_stream(
        feed.filter_files_by_table(files, feed.FEED_TABLES), "file_id"
    )
    return start_stream("feed_ingest", new_files_df, store, write_batch, interval)


def weekly_intake(store: TableStore) -> DataFrame:
    """Count ingested files and records per table and week from the stored layers."""
    ingest_store = get_ingest_store(store)

    def read_records(name: str, is_accepted: bool) -> DataFrame:
        records_df = ingest_store.read_appended(name, "file_id bigint")
        return records_df.withColumn("accepted", lit(is_accepted))

    clean_dfs = [
        read_records(clean_table_name(table), True) for table in feed.FEED_TABLES
    ]
    record_counts_df = (
        union_all([*clean_dfs, read_records(feed_layers.QUARANTINE_TABLE, False)])
        .groupBy("file_id")
        .agg(
            count_if("accepted").alias("accepted"),
            expr("count_if(NOT accepted) AS rejected"),
        )
    )
    return (
        ingest_store.read_appended(
            FEED_FILES_TABLE, "file_id bigint, table_name string, feed_week date"
        )
        .join(record_counts_df, "file_id", "left")
        .groupBy("table_name", "feed_week")
        .agg(
            count("*").alias("file_count"),
            count_if(col("accepted").isNull()).alias("empty_files"),
            total("accepted").alias("accepted_records"),
            total("rejected").alias("rejected_records"),
        )
    )


def new_part_records(files: DataFrame) -> DataFrame:
    """Deduplicate a stream's ``inventory_parts`` files and validate their records."""
    tables = ["inventory_parts"]
    return feed.validate_records(
        deduplicate_stream(feed.filter_files_by_table(files, tables), "file_id"), tables
    )


def live_part_lines(store: TableStore, snapshot_every: int = 50) -> LiveTable:
    """Return the inventory lines table maintained by ``start_parts_refresh``."""
    merge = partial(merges.replace_lists, key="inventory_id")
    return LiveTable(store, "live_inventory_parts", merge, snapshot_every)


def start_parts_refresh(
    files: DataFrame,
    initial_lines_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Replace inventory parts lists as they arrive. Late files never overwrite newer data."""
    lines_table = live_part_lines(store, snapshot_every)
    lines_table.start_from(merges.with_source_columns(initial_lines_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as validated_df:
            run_concurrently(
                store.spark,
                lambda: lines_table.apply(
                    feed.get_accepted_records(validated_df, "inventory_parts"), batch_id
                ),
                lambda: store.append(
                    PARTS_QUARANTINE_TABLE,
                    feed.get_rejected_records(validated_df),
                    batch_id,
                ),
            )

    return start_stream(
        "parts_refresh", new_part_records(files), store, write_batch, interval
    )


def inventory_sizes(lines_df: DataFrame) -> DataFrame:
    """Return the source file ID, line counts and non-spare piece count for each inventory."""
    is_non_spare = ~col("is_spare")
    return (
        lines_df.filter("inventory_id IS NOT NULL")
        .groupBy("inventory_id")
        .agg(
            F.max("source_file_id").alias("source_file_id"),
            count("*").alias("line_count"),
            count_if(is_non_spare).alias("non_spare_lines"),
            total("quantity", is_non_spare).alias("pieces"),
        )
    )
