"""Helpers for aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def alias_expressions(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name, to roll up additive aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 instead of null."""
    values = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(values), lit(0))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
