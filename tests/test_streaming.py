"""Streaming results must match batch results regardless of arrival order, batching or failures."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studwork.models.classifier import with_risk
from studwork.operators import metrics
from studwork.operators.features import retirement_features
from studwork.plans import feed_layers
from studwork.plans.risk_training import RiskModelTrainer
from studwork.queries import feed_sql, market_sql, streams, streams_sql
from studwork.session import session_settings
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table, stream_table
from studwork.sources.store import TableStore
from studwork.streaming import feed, prices, recordings, scoring
from studwork.streaming.copies import deduplicate_stream
from studwork.streaming.runner import start_stream
from tests.awkward_tables import RECORDINGS, SET_PRICES
from tests.helpers import arrow_table, assert_matches_sql, assert_same_rows


def fail_after_second_batch(append):
    """Wrap `append` to fail after writing the second batch, before the stream commits it."""

    def append_then_fail(store, name, rows, batch_id=None, partition_by=(), **options):
        append(store, name, rows, batch_id, partition_by, **options)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")

    return append_then_fail


@pytest.fixture
def run_roughly(spark, sample_folder, store, tmp_path, monkeypatch):
    """Stream a table in random order from three files, with duplicates and two restarts."""

    def run(table, start_query):
        rows = pq.read_table(Path(sample_folder, f"{table}.parquet"))
        order = random.Random(5).sample(range(len(rows)), len(rows))
        landing = tmp_path / f"{table}.parquet"
        landing.mkdir()

        def process_available_files():
            stream_df = stream_table(spark, str(tmp_path), table, max_files_per_batch=1)
            start_query(stream_df, store).awaitTermination()

        pq.write_table(rows.take(order[0::3]), landing / "first.parquet")
        pq.write_table(rows.take(order[1::3]), landing / "second.parquet")
        with monkeypatch.context() as patch:
            patch.setattr(
                TableStore, "append", fail_after_second_batch(TableStore.append)
            )
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                process_available_files()
        process_available_files()
        pq.write_table(rows.take(order[2::3] + order[:50]), landing / "third.parquet")
        process_available_files()

    return run


@pytest.fixture
def catalog(spark, sample_folder):
    return Catalog.from_folder(spark, sample_folder)


def test_feed_ingest(run_roughly, store, sample_folder):
    run_roughly("supplier_files", feed.start_feed_ingest)
    assert_matches_sql(
        feed.weekly_intake(store), sample_folder, streams_sql.STREAM_FEED_INGEST
    )
    ingest_store = feed.get_ingest_store(store)
    assert_matches_sql(
        feed_layers.read_quarantine(ingest_store),
        sample_folder,
        feed_sql.FEED_QUARANTINE,
    )
    raw_layer_sql = f"""FROM ({feed_sql.FEED_RAW_LAYER})
        SEMI JOIN ({feed_sql.FEED_HEADER_CHECK}) USING (file_id)"""
    assert_matches_sql(feed_layers.read_raw(ingest_store), sample_folder, raw_layer_sql)


def test_parts_refresh(run_roughly, store, sample_folder, catalog):
    lines = catalog["inventory_parts"]
    run_roughly(
        "supplier_files",
        lambda files, sink: feed.start_parts_refresh(
            files, lines, sink, snapshot_every=2
        ),
    )
    current = feed.live_part_lines(store).read().drop("source_week")
    assert_matches_sql(current, sample_folder, feed_sql.WEEKLY_PARTS_REFRESH)


def test_latest_premiums(run_roughly, store, sample_folder):
    run_roughly("set_prices", partial(prices.start_latest_premiums, snapshot_every=2))
    premiums = prices.live_premiums(store).read()
    assert_matches_sql(premiums, sample_folder, streams_sql.STREAM_LATEST_PREMIUM)
    invalid_sql = f"""SELECT DISTINCT * FROM set_prices
        ANTI JOIN ({market_sql.USABLE_QUOTES}) USING (quote_id)"""
    assert_matches_sql(
        store.read_appended(prices.INVALID_QUOTES_TABLE), sample_folder, invalid_sql
    )


def test_weekly_price_stats(run_roughly, store, sample_folder, catalog):
    flags = metrics.ip_dependency_flags(catalog)
    run_roughly(
        "set_prices",
        lambda quotes, sink: prices.start_weekly_price_stats(quotes, flags, sink),
    )
    assert_matches_sql(
        prices.read_weekly_price_stats(store),
        sample_folder,
        streams_sql.STREAM_PRICE_WINDOWS,
    )


def test_recording_intake(run_roughly, store, sample_folder):
    run_roughly("recordings", recordings.start_recording_intake)
    daily_df = recordings.daily_intake(store)
    assert_matches_sql(daily_df, sample_folder, streams_sql.STREAM_RECORDING_INTAKE)
    events_df = store.read_appended(recordings.EVENTS_TABLE)
    assert events_df.filter("event_json RLIKE '(tok|key)_[A-Za-z0-9]{16}'").isEmpty()


def test_delivery_scoring(spark, run_roughly, store, sample_folder, catalog):
    traits = metrics.set_traits(catalog)
    history = read_table(spark, sample_folder, "set_lifecycle")
    model = RiskModelTrainer(traits, history, store).train().model
    run_roughly(
        "supplier_files",
        lambda files, sink: scoring.start_delivery_scoring(
            files, catalog, traits, sink, 2026
        ),
    )
    scores = scoring.read_delivery_scores(store)
    assert_matches_sql(
        scores.drop("risk"), sample_folder, streams_sql.DELIVERY_FEATURES
    )

    static_features = retirement_features(traits, 2026).select(
        "set_num", "ip_dependent", "age_bin"
    )
    rescored = with_risk(scores.drop("risk").join(static_features, "set_num"), model)
    assert_same_rows(scores, rescored.select(*scores.columns))


def test_batch_is_deduplicated_once_without_broadcast_joins(
    spark, store, awkward_folder
):
    uploads = stream_table(spark, awkward_folder, "recordings")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stream = recordings.start_recording_intake(uploads, store)
        stream.awaitTermination()
    [state] = stream.recentProgress[0].stateOperators
    assert state.numRowsUpdated == len({upload[0] for upload in RECORDINGS})


def test_hot_key_is_deduplicated_before_shuffle(spark, store, tmp_path):
    skewed_prices = arrow_table("set_prices", SET_PRICES + SET_PRICES[:1] * 50_000)
    pq.write_table(skewed_prices, tmp_path / "set_prices.parquet")
    quotes = deduplicate_stream(
        stream_table(spark, str(tmp_path), "set_prices"), "quote_id"
    )
    stream = start_stream("quotes", quotes, store, partial(store.append, "quotes"))
    stream.awaitTermination()

    assert_same_rows(store.read_appended("quotes"), set(SET_PRICES))
    [state] = stream.recentProgress[0].stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_running_stream_updates_table_as_files_arrive(spark, store, tmp_path):
    landing = tmp_path / "set_prices.parquet"
    landing.mkdir()
    quotes = stream_table(spark, str(tmp_path), "set_prices")
    stream = prices.start_latest_premiums(quotes, store, interval="200 milliseconds")
    quotes_by_id = {quote[0]: quote for quote in SET_PRICES}
    try:
        for count, (quote_id, latest_id) in enumerate(
            [(1, 1), (4, 4), (13, 4)], start=1
        ):
            pq.write_table(
                arrow_table("set_prices", [quotes_by_id[quote_id]]), landing / "_upload"
            )
            (landing / "_upload").rename(landing / f"{quote_id}.parquet")
            # The first call can return after a file listing that began before the file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            premiums = (
                prices.live_premiums(store).read().select("quote_count", "quote_id")
            )
            assert_same_rows(premiums, [(count, latest_id)])
    finally:
        stream.stop()


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_feed_ingest,
        streams.stream_latest_premium,
        streams.stream_price_windows,
        streams.stream_recording_intake,
    ],
)
def test_results_are_empty_without_input_files(spark, empty_folder, tmp_path, query):
    for table in ("supplier_files", "set_prices", "recordings"):
        (tmp_path / f"{table}.parquet").mkdir()
    for table in ("themes", "brick_sets"):
        shutil.copy(Path(empty_folder, f"{table}.parquet"), tmp_path)
    assert query(spark, str(tmp_path)).isEmpty()
