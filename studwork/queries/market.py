"""Queries on resale prices and their drivers."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import features, market, metrics
from studwork.parameters import RiskCalendar
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table


def secondary_market_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each set's latest resale premium over its list price."""
    return market.get_latest_premiums(read_table(spark, folder, "set_prices"))


def premium_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate resale premiums and underperformer counts by licence status and segment."""
    segments = features.with_segments(
        metrics.set_traits(Catalog.from_folder(spark, folder))
    )
    return market.aggregate_premiums_by_segment(
        segments, read_table(spark, folder, "set_prices")
    )


def price_index_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly resale price index by licence status."""
    sets = metrics.sets_with_licence(Catalog.from_folder(spark, folder))
    return market.compute_monthly_price_index(
        sets, read_table(spark, folder, "set_prices")
    )


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month resale price volatility by licence status and theme."""
    sets = metrics.sets_with_licence(Catalog.from_folder(spark, folder))
    return market.compute_price_volatility(
        sets, read_table(spark, folder, "set_prices")
    )


def premium_around_retirement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate resale premiums by the number of months before or after a set's retirement."""
    return market.aggregate_premiums_around_retirement(
        metrics.sets_with_licence(Catalog.from_folder(spark, folder)),
        read_table(spark, folder, "set_lifecycle"),
        read_table(spark, folder, "set_prices"),
    )


def theme_year_context(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize demand indicators by theme and year: releases, retirements and resale premium."""
    return market.summarize_by_theme_year(
        metrics.sets_with_licence(Catalog.from_folder(spark, folder)),
        read_table(spark, folder, "set_lifecycle"),
        read_table(spark, folder, "set_prices"),
        RiskCalendar().history_end,
    )


def reporter_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each reporter's reliability by counting unusable, late and outlier quotes."""
    return market.compute_reporter_reliability(read_table(spark, folder, "set_prices"))
