"""Apply the supplier feed to the stored catalog and recompute its complexity scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studwork.operators import feed, merges
from studwork.operators.frames import create_metadata_df, union_all
from studwork.operators.history import set_history
from studwork.operators.metrics import complexity_scores
from studwork.plans.feed_layers import check_files, quarantine
from studwork.session import map_concurrently, run_concurrently
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize, scratch_scope
from studwork.sources.store import TableStore

SCORES_TABLE = "complexity_scores"
SET_HISTORY_TABLE = "set_history"


def refresh_tables(
    files: DataFrame,
    base_catalog: Catalog,
    store: TableStore,
    tables: Sequence[str] = feed.FEED_TABLES,
) -> dict[str, DataFrame]:
    """Merge new feed files into stored tables, quarantine invalid records and return the tables.

    A table that does not exist yet is initialized from ``base_catalog``. Inventory lines are
    replaced per inventory, and only changed inventories are written; other tables are upserted
    by key. Each table is updated atomically, so an interrupted run is safe to retry.

    A ledger tracks the files applied to each table so they are not parsed again. It is valid only
    for the table version it was written for: after a reload, all files are reapplied.
    """
    spark = store.spark

    def refresh_table(table: str) -> DataFrame:
        records = feed.get_accepted_records(checked_records, table)
        key = feed.get_upsert_key(table)
        target = store.read(table) if store.exists(table) else base_catalog[table]
        if store.exists(table) and table not in min_new_file_ids:
            return merges.with_source_columns(target)
        if table != "inventory_parts":
            return store.replace(table, merges.upsert(target, records, key))
        if store.exists(table):
            return store.patch(
                table, key, merges.select_newer_lists(target, records, key)
            )
        return store.replace(table, merges.replace_lists(target, records, key))

    def update_ledger(table: str) -> None:
        file_ids = applied_files[table].union(
            new_files.filter(col("table_name") == table).select("file_id")
        )
        store.replace(
            _ledger_table_name(table),
            file_ids.withColumn("version", lit(store.version(table))),
        )

    with scratch_scope(spark):
        applied_files = {table: _applied_files(store, table) for table in tables}
        incoming_files = (
            feed.filter_files_by_table(files, tables)
            .select("file_id", "table_name")
            .distinct()
        )
        new_files = materialize(
            incoming_files.join(union_all(applied_files.values()), "file_id", "anti")
        )
        min_new_file_ids = dict(
            new_files.groupBy("table_name").min("file_id").collect()
        )
        # If file IDs increase over time, predicate pushdown can skip the contents of old files.
        recent_files = files.filter(
            col("file_id") >= min(min_new_file_ids.values(), default=None)
        )
        checked_records = materialize(
            check_files(recent_files.join(new_files, "file_id", "semi"), tables)
        )

        refresh_tasks = [partial(refresh_table, table) for table in tables]
        _, *refreshed = run_concurrently(
            spark, partial(quarantine, checked_records, store), *refresh_tasks
        )
        map_concurrently(spark, update_ledger, min_new_file_ids)
    return dict(zip(tables, refreshed))


def write_set_history(
    files: DataFrame, base_catalog: Catalog, store: TableStore
) -> DataFrame:
    """Overwrite the SCD Type 2 set history. ``base_catalog`` is the catalog before the feed."""
    with scratch_scope(store.spark):
        return store.replace(
            SET_HISTORY_TABLE,
            set_history(base_catalog, materialize(check_files(files))),
        )


def run_weekly_refresh(
    files: DataFrame, base_catalog: Catalog, store: TableStore
) -> DataFrame:
    """Refresh all three feed tables and publish the updated complexity scores.

    Returns each set's line count and score in ``base_catalog`` and after the refresh. All scores
    are recomputed because a delivery changes the mean used to normalize every set in a theme.
    """

    def refresh_scores() -> DataFrame:
        refreshed = refresh_tables(files, base_catalog, store)
        with scratch_scope(store.spark):
            return store.replace(
                SCORES_TABLE, complexity_scores(base_catalog.with_tables(**refreshed))
            )

    # Open the tables now to pin their versions, even if ``base_catalog`` reads from the store.
    snapshot = base_catalog.with_tables(
        **{table: base_catalog[table] for table in feed.FEED_TABLES}
    )
    old_scores, new_scores = run_concurrently(
        store.spark, partial(complexity_scores, snapshot), refresh_scores
    )
    return (
        _prefix_score_columns(old_scores, "old")
        .join(_prefix_score_columns(new_scores, "new"), "set_num", "full")
        .select("set_num", "old_lines", "new_lines", "old_score", "new_score")
    )


def _ledger_table_name(table: str) -> str:
    return f"{table}_applied_files"


def _applied_files(store: TableStore, table: str) -> DataFrame:
    if not (store.exists(_ledger_table_name(table)) and store.exists(table)):
        return create_metadata_df(store.spark, [], "file_id bigint")
    is_current_version = col("version") == store.version(table)
    return (
        store.read(_ledger_table_name(table))
        .filter(is_current_version)
        .select("file_id")
    )


def _prefix_score_columns(scores: DataFrame, prefix: str) -> DataFrame:
    return scores.selectExpr(
        "set_num",
        f"non_spare_parts AS {prefix}_lines",
        f"set_complexity_score AS {prefix}_score",
    )
