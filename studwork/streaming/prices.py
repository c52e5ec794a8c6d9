"""Incrementally update resale metrics from the stream of community quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from studwork.functions.aggregates import sum_columns
from studwork.operators.frames import create_metadata_df, union_all
from studwork.operators.market import is_late, is_usable, premium
from studwork.session import run_concurrently
from studwork.sources.scratch import staged
from studwork.sources.store import TableStore
from studwork.streaming.copies import deduplicate_stream
from studwork.streaming.live_table import LiveTable
from studwork.streaming.runner import start_stream

INVALID_QUOTES_TABLE = "unusable_quotes"

_PREMIUM_SCHEMA = "set_num string, quote_count bigint, quote_id bigint, quoted_at timestamp_ntz, premium double"
_WEEKLY_PRICE_SCHEMA = (
    "week_start date, ip_dependent boolean,"
    " quote_count bigint, late_quotes bigint, below_list bigint, premium_sum double"
)


def live_premiums(store: TableStore, snapshot_every: int = 50) -> LiveTable:
    """Return the table of each set's latest premium, maintained by ``start_latest_premiums``."""
    return LiveTable(store, "premiums_per_set", _latest_per_set, snapshot_every)


def start_latest_premiums(
    quotes: DataFrame,
    store: TableStore,
    interval: str | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Upsert each quoted set's latest premium and quarantine invalid quotes.

    Each micro-batch writes one row per affected set. Rows are merged by event time, so a
    late-arriving quote cannot overwrite a newer one.
    """
    table = live_premiums(store, snapshot_every)
    table.start_from(create_metadata_df(store.spark, [], _PREMIUM_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as new_quotes_df:
            premiums = new_quotes_df.filter(is_usable()).withColumns(
                {"quote_count": lit(1), "premium": premium()}
            )
            run_concurrently(
                store.spark,
                lambda: table.apply(_latest_per_set(premiums), batch_id),
                lambda: store.append(
                    INVALID_QUOTES_TABLE, new_quotes_df.filter(~is_usable()), batch_id
                ),
            )

    deduplicated_df = deduplicate_stream(quotes, "quote_id")
    return start_stream("quote_premiums", deduplicated_df, store, write_batch, interval)


def start_weekly_price_stats(
    quotes: DataFrame,
    ip_flags_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain resale aggregates by week of ``quoted_at`` and licence status.

    ``ip_flags_df`` provides each set's ``ip_dependent`` flag. Each micro-batch is pre-aggregated
    by set before the join, since joining inside a stateful stream would shuffle all quotes for a
    popular set to one task. The results are then added to the stored weekly totals. Weeks are
    never finalized, so late-arriving quotes are always counted.
    """
    table = _live_weekly_stats(store)
    table.start_from(create_metadata_df(store.spark, [], _WEEKLY_PRICE_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as new_quotes_df:
            table.apply(
                _sum_per_week(_sum_per_set(new_quotes_df).join(ip_flags_df, "set_num")),
                batch_id,
            )

    valid_quotes_df = deduplicate_stream(quotes.filter(is_usable()), "quote_id")
    return start_stream("price_weeks", valid_quotes_df, store, write_batch, interval)


def read_weekly_price_stats(store: TableStore) -> DataFrame:
    """Read the aggregates written by ``start_weekly_price_stats`` and compute ``mean_premium``."""
    mean_premium = col("premium_sum") / col("quote_count")
    return (
        _live_weekly_stats(store)
        .read()
        .withColumn("mean_premium", mean_premium)
        .drop("premium_sum")
    )


def _live_weekly_stats(store: TableStore) -> LiveTable:
    return LiveTable(store, "price_weeks", _sum_per_week)


def _sum_per_set(quotes: DataFrame) -> DataFrame:
    week_start = trunc(to_date("quoted_at"), "week").alias("week_start")
    return quotes.groupBy("set_num", week_start).agg(
        count("*").alias("quote_count"),
        count_if(is_late()).alias("late_quotes"),
        count_if(premium() < 0).alias("below_list"),
        F.sum(premium()).alias("premium_sum"),
    )


def _sum_per_week(*sums: DataFrame) -> DataFrame:
    measures = sum_columns(["quote_count", "late_quotes", "below_list", "premium_sum"])
    return union_all(sums).groupBy("week_start", "ip_dependent").agg(*measures)


def _latest_per_set(*premiums: DataFrame) -> DataFrame:
    latest = F.max(struct("quoted_at", "quote_id", "premium")).alias("latest")
    return (
        union_all(premiums)
        .groupBy("set_num")
        .agg(*sum_columns(["quote_count"]), latest)
        .select(
            "set_num",
            "quote_count",
            "latest.quote_id",
            "latest.quoted_at",
            "latest.premium",
        )
    )
