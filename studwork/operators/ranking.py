"""Exact ranks and medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    median,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from studwork.sources.scratch import materialize

# Row limit per group for Spark's built-in median, which holds a group's values in memory.
MAX_GROUP_IN_MEMORY = 500_000


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, and the group size as ``group_rows``.

    Unlike a window, this distributes a large group across tasks. Rows are range-partitioned and
    sorted, and each row's position in its partition is offset by the group's row count in earlier
    partitions. ``order_by`` should define a total order: tied rows cannot be split across
    partitions and are numbered arbitrarily.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).withColumn("_run", struct("_range", *within))

    # A group has at most one row per partition here, so these windows and their result are small.
    group_window = Window.partitionBy(*(col("_run")[name] for name in within))
    running_count = F.sum("rows").over(group_window.orderBy("_run._range"))
    offsets_df = materialize(
        sorted_df.groupBy("_run")
        .agg(count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            "_run",
            (running_count - col("last_place")).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    return sorted_df.join(offsets_df, "_run").select(
        *df.columns, (col("_place") + col("_shift")).alias("row_no"), "group_rows"
    )


def compute_exact_medians(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    *aggregates: Column,
    max_group_rows: int = MAX_GROUP_IN_MEMORY,
) -> DataFrame:
    """Compute the exact ``median`` of a column per group, along with any other aggregates.

    The value column and grouping keys must not be null. Groups of up to ``max_group_rows`` rows
    use Spark's built-in median; larger ones are ranked across tasks to find their middle rows.
    """

    def aggregate_in_memory(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates, median(column).alias("median"))

    df = materialize(df)
    if df.count() <= max_group_rows:
        return aggregate_in_memory(df)

    hot_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_group_rows)
    )
    # Salting spreads equal values across partitions; their order does not affect the median.
    salted = df.withColumn("_salt", col("_metadata.row_index"))
    ranked = with_row_numbers(
        salted.join(hot_keys, list(keys), "semi"), [column, "_salt"], within=keys
    )
    is_middle_row = F.abs(2 * col("row_no") - col("group_rows") - 1) <= 1
    hot_key_medians = ranked.groupBy(*keys).agg(
        *aggregates, avg(when(is_middle_row, col(column))).alias("median")
    )
    return aggregate_in_memory(df.join(hot_keys, list(keys), "anti")).unionByName(
        hot_key_medians
    )
