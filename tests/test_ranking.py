import random
import statistics

import pytest
from pyspark.sql.functions import count, desc

from studwork.operators.frames import create_metadata_df
from studwork.operators.ranking import compute_exact_medians, with_row_numbers
from studwork.session import session_settings
from tests.helpers import assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_rows_are_numbered_across_range_partitions_including_null_group(spark):
    sizes = {"large": 3_000, "single": 1, None: 400}
    rows = [(group, 2 * n) for group, size in sizes.items() for n in range(size)]
    random.Random(1).shuffle(rows)
    df = create_metadata_df(spark, rows, "g string, v int")
    numbered = with_row_numbers(df, [desc("v")], within=["g"])
    assert_same_rows(numbered, [(g, v, sizes[g] - v // 2, sizes[g]) for g, v in rows])


def test_rows_are_numbered_without_groups(spark):
    numbered = with_row_numbers(spark.range(1_000).repartition(5), ["id"])
    assert_same_rows(numbered, [(n, n + 1, 1_000) for n in range(1_000)])


@pytest.mark.parametrize("max_group_rows", [0, 100, 10_000])
def test_medians_are_exact_regardless_of_group_size_threshold(spark, max_group_rows):
    rng = random.Random(2)
    groups = {
        "even": [rng.random() for _ in range(2_000)],
        "odd": [rng.random() for _ in range(501)],
        "ties": [1.0] * 700 + [2.0] * 700,
        "pair": [1.0, 4.0],
        "single": [-3.0],
    }
    df = create_metadata_df(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    size = count("*").alias("size")
    medians = compute_exact_medians(df, "v", ["g"], size, max_group_rows=max_group_rows)
    assert_same_rows(
        medians, [(g, len(v), statistics.median(v)) for g, v in groups.items()]
    )
