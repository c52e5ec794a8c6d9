"""Merge accepted feed records into stored tables.

Merged rows record their ``source_week`` and ``source_file_id``. A delivery only overwrites older
rows, so merges are idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from studwork.operators.sizing import with_lookup_join_hint
from studwork.sources.scratch import materialize

# Data type and description of each lineage column that a merge adds.
SOURCE_COLUMNS = {
    "source_week": (
        "date",
        "The feed week that delivered the row; null if it was loaded.",
    ),
    "source_file_id": (
        "bigint",
        "The supplier file that held the row; null if it was loaded.",
    ),
}


def with_source_columns(stored: DataFrame) -> DataFrame:
    """Add any missing source columns as nulls, for tables that have had no feed merge yet."""
    missing_columns = [
        lit(None).cast(data_type).alias(name, metadata={"comment": description})
        for name, (data_type, description) in SOURCE_COLUMNS.items()
        if name not in stored.columns
    ]
    return stored.select("*", *missing_columns)


def replace_lists(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Replace each incoming key's stored rows with the records from its latest file, if newer.

    The keys to replace are materialized first. When there are few, as in a normal week, Spark
    broadcasts them and avoids shuffling the stored table. When there are many, it can still split
    a skewed key's rows across tasks, which it cannot do when joining to an aggregate.
    """
    stored = with_source_columns(stored)
    newer_files = _find_newer_files(stored, records, key)
    return stored.join(newer_files, key, "anti").unionByName(
        _select_records_from_files(newer_files, records, stored)
    )


def select_newer_lists(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return only the rows that ``replace_lists`` would insert, as a complete list per key."""
    stored = with_source_columns(stored)
    return _select_records_from_files(
        _find_newer_files(stored, records, key), records, stored
    )


def _with_feed_source(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", "feed_week AS source_week", "file_id AS source_file_id"
    )


def _find_newer_files(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return each key's latest incoming file, if it is newer than the key's stored rows."""

    def select_candidates(df: DataFrame, is_stored: bool) -> DataFrame:
        candidate = struct(*SOURCE_COLUMNS, lit(is_stored).alias("is_stored"))
        return df.filter("source_file_id IS NOT NULL").select(
            key, candidate.alias("offer")
        )

    newer_files = materialize(
        select_candidates(stored, True)
        .unionByName(select_candidates(_with_feed_source(records), False))
        .groupBy(key)
        .agg(F.max("offer").alias("best"))
        .filter("NOT best.is_stored")
        .select(key, "best.source_file_id")
    )
    return with_lookup_join_hint(newer_files)


def _select_records_from_files(
    newer_files: DataFrame, records: DataFrame, target: DataFrame
) -> DataFrame:
    column_metadata = {
        name: {"comment": description}
        for name, (_, description) in SOURCE_COLUMNS.items()
    }
    columns = [
        col(name).alias(name, metadata=column_metadata.get(name))
        for name in target.columns
    ]
    return (
        _with_feed_source(records)
        .join(newer_files, newer_files.columns, "semi")
        .select(columns)
    )


def upsert(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Upsert one row per incoming key, deduplicating to the last record of its latest file."""
    value_columns = [name for name in records.columns if name != key]
    latest_record = max_by(
        struct(*value_columns), struct("feed_week", "file_id", "line_no")
    )
    deduplicated = (
        records.groupBy(key).agg(latest_record.alias("record")).select(key, "record.*")
    )
    return replace_lists(stored, deduplicated, key)


def classify_upsert_outcomes(
    before: DataFrame, after: DataFrame, key: str
) -> DataFrame:
    """Add an ``outcome`` column marking each merged row as inserted, updated or unchanged."""
    values = struct(
        *(name for name in before.columns if name not in (key, *SOURCE_COLUMNS))
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(before.select(key, values.alias("before")), key, "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )
