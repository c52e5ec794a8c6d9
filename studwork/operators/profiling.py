"""Profile tables, computing statistics for all columns in a single scan per table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, StructField

from studwork.operators.frames import union_all


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``row_count`` of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], agg_func: Callable[[StructField], Column]
) -> DataFrame:
    """Return one row per column with its type, row count, null count and ``agg_func`` result."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        row_count = count("*")
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("column_type"),
                row_count.alias("row_count"),
                (row_count - count(field.name)).alias("null_count"),
                agg_func(field),
            )
            for field in df.schema
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def summarize_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return column types and counts for validating a load, with ``true_count`` for booleans."""

    def count_true_values(field: StructField) -> Column:
        is_boolean = isinstance(field.dataType, BooleanType)
        true_count = count_if(field.name) if is_boolean else lit(None).cast("bigint")
        return true_count.alias("true_count")

    return _aggregate_per_column(tables, count_true_values)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row count, null count and exact ``distinct_count``."""
    return _aggregate_per_column(
        tables, lambda field: count_distinct(field.name).alias("distinct_count")
    )
