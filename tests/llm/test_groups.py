"""Tests for skewed joins where one key has a third of the rows and neither side can be broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
)

from studwork.llm import groups, quality, warc
from studwork.session import session_settings
from tests.llm.corpus import random_text

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
NUM_ROWS = 30_000


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, NO_BROADCAST_OR_AQE):
        yield spark.range(NUM_ROWS).selectExpr(
            "id", "string(if(id % 3 = 0, 0, id)) AS key"
        )


def assert_balanced(joined_df, column, hot_value):
    results = joined_df.select(spark_partition_id(), column).collect()
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        len(results) == NUM_ROWS
        and sum(row[1] == hot_value for row in results) == NUM_ROWS // 3
    )
    assert (
        max(Counter(partition_id for partition_id, _ in results).values())
        < NUM_ROWS // 10
    )


def test_group_aggregates_spread_hot_key_across_partitions(rows):
    result_df = groups.with_group_aggregates(
        rows, "key", {"size": count("*")}, spread_by="id"
    )
    assert_balanced(result_df, "size", NUM_ROWS // 3)


def test_salted_join_replicates_wide_row_for_each_hot_key_salt(rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 100)
    lookup_df = (
        rows.select("key").distinct().withColumn("text", concat(lit("of "), "key"))
    )
    joined_df = groups.salted_join(rows, lookup_df, rows.select("key"), spread_by="id")
    assert_balanced(joined_df, "text", "of 0")


def test_verdict_join_spreads_hot_host_across_partitions(rows):
    signals_df = rows.toDF("doc_id", "source").withColumns(
        dict.fromkeys(quality.SIGNALS, lit(0))
    )
    assert_balanced(quality.with_verdicts(signals_df), "host", "0")


def is_shuffled(df):
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_salting_large_hosts_does_not_count_toward_broadcast_limit(rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 200)
    three_hosts_df = rows.selectExpr("id AS doc_id", "string(id % 3) AS source")
    signals_df = three_hosts_df.withColumns(dict.fromkeys(quality.SIGNALS, lit(0)))
    assert not is_shuffled(quality.with_verdicts(signals_df))


@pytest.mark.parametrize("broadcast_bytes", [0, 200])
def test_shuffles_texts_only_if_rejected_hosts_exceed_broadcast_limit(
    rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = when(expr("key != '0' OR id % 30 = 0"), random_text(50, 0)).alias("text")
    source = expr("if(key = '0', 'spam', string(id % 1000))").alias("source")
    filtered_df = quality.drop_low_quality_documents(
        rows.select(col("id").alias("doc_id"), text, source)
    )
    assert is_shuffled(filtered_df) == (not broadcast_bytes)
    assert sorted(filtered_df.toArrow()["doc_id"].to_pylist()) == [
        n for n in range(NUM_ROWS) if n % 3
    ]


def test_mark_revisits_spreads_hot_payload_across_partitions(rows):
    marked_df = warc.mark_revisits(
        rows.selectExpr("id AS page_id", "'u' AS url", "key AS html")
    )
    assert_balanced(marked_df, coalesce("refers_to", "page_id"), 0)
