"""Join hints and partition sizing that keep per-task memory stable as tables grow."""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000
# Below this row count, a separate task is not worth the overhead.
_SMALL_ROW_COUNT = 50_000
# Spark estimates table size from compressed files; a hash table is about this many times larger.
_HASH_TABLE_SIZE_FACTOR = 25


def with_lookup_join_hint(df: DataFrame) -> DataFrame:
    """Hint the lookup side of a join (about one row per key) to avoid sorting the other side.

    If it is within the broadcast threshold, it is left for Spark to broadcast. Otherwise a shuffle
    hash join uses it as the build side and streams the other side, regardless of its rows per key.
    """
    return _hint_shuffle_hash_if_large(df, growth=1)


def with_peer_join_hint(df: DataFrame) -> DataFrame:
    """Hint one side of a join in which both sides have few rows per key.

    Broadcasting saves little here, so it is allowed only if the in-memory hash table, not just the
    source files, is small. Otherwise a shuffle hash join is used.
    """
    return _hint_shuffle_hash_if_large(df, _HASH_TABLE_SIZE_FACTOR)


def repartition_by_keys(df: DataFrame, *keys: str, row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by nearly unique keys before grouping on them.

    Spark's map-side partial aggregation would otherwise hold nearly all of each input split in
    memory for no benefit. The partition count scales with the row count to keep task size bounded.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK), min(cores, row_count // _SMALL_ROW_COUNT), 1
    )
    return df.repartition(num_partitions, *keys)


def _hint_shuffle_hash_if_large(df: DataFrame, growth: int) -> DataFrame:
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df if size_bytes * growth <= threshold else df.hint("shuffle_hash")
