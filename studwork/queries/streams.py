"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import metrics
from studwork.parameters import RiskCalendar
from studwork.plans.risk_training import RiskModelTrainer
from studwork.queries.workspace import scratch_store
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table, stream_table
from studwork.streaming import feed, prices, recordings, scoring


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the supplier files into raw, clean and quarantine tables, and return weekly counts."""
    store = scratch_store(spark)
    feed.start_feed_ingest(
        stream_table(spark, folder, "supplier_files"), store
    ).awaitTermination()
    return feed.weekly_intake(store)


def stream_parts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh inventory lines from the supplier file stream, and return each inventory's size."""
    store = scratch_store(spark)
    files = stream_table(spark, folder, "supplier_files")
    part_lines = Catalog.from_folder(spark, folder)["inventory_parts"]
    feed.start_parts_refresh(files, part_lines, store).awaitTermination()
    return feed.inventory_sizes(feed.live_part_lines(store).read())


def stream_latest_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Update each set's latest resale premium from the quote stream."""
    store = scratch_store(spark)
    quotes = stream_table(spark, folder, "set_prices")
    prices.start_latest_premiums(quotes, store).awaitTermination()
    return prices.live_premiums(store).read()


def stream_price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the quote stream into weekly resale statistics by licence status."""
    store = scratch_store(spark)
    flags = metrics.ip_dependency_flags(Catalog.from_folder(spark, folder))
    quotes = stream_table(spark, folder, "set_prices")
    prices.start_weekly_price_stats(quotes, flags, store).awaitTermination()
    return prices.read_weekly_price_stats(store)


def stream_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the risk model, then score each supplier inventory as it arrives."""
    store = scratch_store(spark)
    catalog = Catalog.from_folder(spark, folder)
    set_features = metrics.set_traits(catalog)
    RiskModelTrainer(
        set_features, read_table(spark, folder, "set_lifecycle"), store
    ).train()
    files = stream_table(spark, folder, "supplier_files")
    year = RiskCalendar().scoring_day.year
    scoring.start_delivery_scoring(
        files, catalog, set_features, store, year
    ).awaitTermination()
    return scoring.read_delivery_scores(store)


def stream_recording_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and redact the stream of uploaded recordings, and return daily counts."""
    store = scratch_store(spark)
    uploads = stream_table(spark, folder, "recordings")
    recordings.start_recording_intake(uploads, store).awaitTermination()
    return recordings.daily_intake(store)
