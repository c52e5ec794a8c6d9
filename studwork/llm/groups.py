"""Salted and broadcast joins that handle skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from studwork.llm.columns import unique_column_name
from studwork.sources.scratch import materialize

MAX_SALT_BUCKETS = 1024
ROWS_PER_SALT_BUCKET = 256
MAX_BROADCAST_BYTES = 32 << 20


def compute_salt(*spread_by: Column | str) -> Column:
    """Return a deterministic join key salt, so task retries assign rows to the same buckets."""
    return pmod(xxhash64(*spread_by), lit(MAX_SALT_BUCKETS)).cast("short")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Groups are pre-aggregated and joined back across up to ``MAX_SALT_BUCKETS`` salt buckets,
    derived from the ``spread_by`` column. Rows with a null key are dropped, as are groups whose
    aggregates fail ``having``. The input is scanned twice.
    """
    salt_col = unique_column_name(df, "lane")
    df = df.withColumn(salt_col, compute_salt(spread_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    agg_df = (
        df.groupBy(key)
        .agg(*agg_exprs, collect_set(salt_col).alias(salt_col))
        .filter(having)
    )
    return df.join(
        agg_df.withColumn(salt_col, explode(salt_col)), [key, salt_col]
    ).drop(salt_col)


def salted_join(
    df: DataFrame, dim_df: DataFrame, keys_df: DataFrame, spread_by: str
) -> DataFrame:
    """Join ``df`` to a wide table with one row per key, replicating that row only for hot keys.

    ``keys_df`` holds only the join key column of ``df``, which is cheaper to count than the full
    rows. Each key gets one salt bucket per ``ROWS_PER_SALT_BUCKET`` rows.
    """
    (key,) = keys_df.columns
    salt_col = unique_column_name(df, unique_column_name(dim_df, "lane"))
    buckets = keys_df.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT_BUCKET).alias(salt_col)
    )
    hot_keys = prepare_lookup(buckets.filter(col(salt_col) > 1))
    n_salts = coalesce(salt_col, lit(1))
    df = df.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = dim_df.join(hot_keys, key, "left").withColumn(salt_col, all_salts)
    return df.join(replicated_df, [key, salt_col]).drop(salt_col)


def join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, salt: Column, how: str
) -> DataFrame:
    """Join wide rows to a narrow table with one row per key, using a broadcast or salted join.

    The ``lanes`` column of ``groups_df`` must hold the set of ``salt`` values for each key's rows.
    ``groups_df`` is materialized, then broadcast without that column if its measured size is small
    enough. Otherwise ``df`` is shuffled and each group is replicated to its salt buckets.
    """
    groups_df = materialize(groups_df)
    if _fits_broadcast(groups_df.drop("lanes")):
        return df.join(broadcast(groups_df.drop("lanes")), key, how)
    salt_col = unique_column_name(df, unique_column_name(groups_df, "lane"))
    replicated_df = groups_df.withColumn(salt_col, explode("lanes")).drop("lanes")
    return (
        df.withColumn(salt_col, salt)
        .join(replicated_df, [key, salt_col], how)
        .drop(salt_col)
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is small enough.

    Above ``MAX_BROADCAST_BYTES`` the join shuffles both sides. Columns must not be nested.
    """
    df = materialize(df)
    return broadcast(df) if _fits_broadcast(df) else df


def _fits_broadcast(df: DataFrame) -> bool:
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    fixed_bytes = lit(8 + 8 * len(df.columns)).cast("long")
    row_bytes = sum(
        (coalesce(octet_length(c), lit(0)) for c in varlen_cols), fixed_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
