"""Ingest the catalog through a raw layer into a clean, typed layer with enforced foreign keys."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    input_file_name,
    lit,
    struct,
    to_json,
    when,
)

from studwork.functions.flags import is_invalid_flag
from studwork.operators.frames import union_all
from studwork.operators.profiling import count_table_rows
from studwork.operators.quality import find_orphans
from studwork.operators.sizing import with_lookup_join_hint
from studwork.parameters import LICENSED_THEME_IDS
from studwork.session import background_steps, map_concurrently, unsorted_writes
from studwork.sources.catalog import Catalog, decode_flags
from studwork.sources.files import escape_glob
from studwork.sources.schemas import (
    CATALOG_SCHEMAS,
    CATALOG_TABLES,
    FLAG_COLUMNS,
    FOREIGN_KEYS,
    ForeignKey,
)
from studwork.sources.scratch import materialize, scratch_scope
from studwork.sources.store import TableStore

QUARANTINE_TABLE = "catalog_quarantine"
CLEAN = "clean"


def ingest(tables: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Write the raw, clean and quarantine layers, and return their row counts per table.

    Each row of ``raw_<table>`` records its ``source_file``, so ``tables`` must have that column or
    be read directly from files. A row is rejected for an invalid flag value (``flag``), or else for
    a foreign key with no clean parent row (``link``). Each table is validated as soon as its
    parents are, so rejections cascade. It is then written once, as ``checked_<table>`` partitioned
    by ``verdict``.
    """
    raw_futures: dict[str, Future] = {}
    clean_futures: dict[str, Future] = {}

    def write_raw(table: str) -> DataFrame:
        df = tables[table]
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", input_file_name())
        return store.replace(f"raw_{table}", df)

    def write_validated(table: str) -> DataFrame:
        df = with_verdict(
            raw_futures[table].result(),
            table,
            lambda parent: clean_futures[parent].result(),
        )
        record_json = to_json(
            struct(*CATALOG_SCHEMAS[table].names), {"ignoreNullFields": "false"}
        )
        audit_columns = {"source_file": col("source_file"), "record": record_json}
        audit_columns = {
            name: when(col("verdict") != CLEAN, column)
            for name, column in audit_columns.items()
        }
        writer = decode_flags(df.withColumns(audit_columns)).write.partitionBy(
            "verdict"
        )
        store.save(f"checked_{table}", lambda folder: writer.parquet(f"{folder}/rows"))
        return read_clean(store, table)

    parents = {
        table: [fk.parent for fk in _enforced_links(table)] for table in CATALOG_TABLES
    }
    with (
        unsorted_writes(store.spark),
        scratch_scope(store.spark),
        background_steps(store.spark) as submit,
    ):
        for table in CATALOG_TABLES:
            raw_futures[table] = submit(write_raw, table)
        for table in TopologicalSorter(parents).static_order():
            clean_futures[table] = submit(write_validated, table)
    layers = _collect_results(raw_futures), _collect_results(clean_futures)
    rejected_df = union_all(_read_rejected(store, table) for table in CATALOG_TABLES)
    return _summarize_ingest(*layers, store.replace(QUARANTINE_TABLE, rejected_df))


def read_clean(store: TableStore, table: str) -> DataFrame:
    """Read one table of the clean layer, scanning only its ``clean`` partition."""
    df = _read_checked(store, table).filter(col("verdict") == CLEAN)
    return df.select(CATALOG_SCHEMAS[table].names)


def read_clean_catalog(
    store: TableStore, licensed_ids: Collection[int] = LICENSED_THEME_IDS
) -> Catalog:
    """Read the clean layer as a ``Catalog``."""
    return Catalog.from_tables(lambda table: read_clean(store, table), licensed_ids)


def with_verdict(
    df: DataFrame, table: str, get_clean_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add a ``verdict`` column holding the rejection reason, or ``clean`` for valid rows.

    A single pass finds the values of all foreign keys. Rows are then joined to the few orphan
    keys instead of the full parent tables. The orphan keys are materialized so that Spark knows
    their size and can join them without shuffling the rows.
    """
    foreign_keys = _enforced_links(table)
    key_columns = [fk.column for fk in foreign_keys]
    key_values = df
    if len(foreign_keys) > 1:
        key_values = materialize(
            df.groupingSets([[column] for column in key_columns], *key_columns).count()
        )

    def find_orphan_keys(fk: ForeignKey) -> DataFrame:
        orphans = find_orphans(key_values, get_clean_table(fk.parent), fk)
        return materialize(
            orphans.select(fk.column, lit("link").alias(f"fault_{fk.column}"))
        )

    flag_columns = [name for name in FLAG_COLUMNS if name in df.columns]
    reasons = [when(is_invalid_flag(col(name)), "flag") for name in flag_columns]
    joined_df = df
    for fk, orphan_keys in map_concurrently(
        df.sparkSession, find_orphan_keys, foreign_keys
    ).items():
        joined_df = joined_df.join(
            with_lookup_join_hint(orphan_keys), fk.column, "left"
        )
        reasons.append(col(f"fault_{fk.column}"))
    return joined_df.select(
        *df.columns, coalesce(*reasons, lit(CLEAN)).alias("verdict")
    )


def _collect_results(futures: Mapping[str, Future]) -> dict[str, DataFrame]:
    return {table: future.result() for table, future in futures.items()}


def _enforced_links(table: str) -> list[ForeignKey]:
    """Return foreign keys to other tables only, as a theme with a missing parent is still valid."""
    return [fk for fk in FOREIGN_KEYS if fk.table == table and fk.parent != table]


def _read_checked(store: TableStore, table: str) -> DataFrame:
    columns = [
        f"{field.name} {'boolean' if field.name in FLAG_COLUMNS else field.dataType.simpleString()}"
        for field in CATALOG_SCHEMAS[table]
    ]
    schema = ", ".join([*columns, "source_file string, record string, verdict string"])
    folder = escape_glob(store.location(f"checked_{table}"))
    return store.spark.read.schema(schema).parquet(f"{folder}/rows")


def _read_rejected(store: TableStore, table: str) -> DataFrame:
    df = _read_checked(store, table).filter(col("verdict") != CLEAN)
    return df.selectExpr(
        f"'{table}' AS table_name", "verdict AS reason", "source_file", "record"
    )


def _summarize_ingest(
    raw_tables: Mapping[str, DataFrame],
    clean_tables: Mapping[str, DataFrame],
    quarantine_df: DataFrame,
) -> DataFrame:
    reject_counts = quarantine_df.groupBy("table_name").agg(
        count_if(col("reason") == "flag").alias("flag_rejects"),
        count_if(col("reason") == "link").alias("link_rejects"),
    )
    return (
        count_table_rows(raw_tables)
        .withColumnRenamed("row_count", "raw_rows")
        .join(
            count_table_rows(clean_tables).withColumnRenamed("row_count", "clean_rows"),
            "table_name",
        )
        .join(reject_counts, "table_name", "left")
        .fillna(0)
    )
