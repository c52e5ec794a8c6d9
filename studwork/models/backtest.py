"""Backtest the risk model on past years."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from studwork.models.classifier import fit_classifier, with_risk
from studwork.models.evaluation import compute_group_metrics
from studwork.models.examples import build_labelled_examples
from studwork.operators.frames import create_metadata_df, union_all
from studwork.parameters import RiskCalendar
from studwork.session import map_concurrently
from studwork.sources.scratch import materialize


def label_delay_years(calendar: RiskCalendar) -> int:
    """Return the number of years from the start of a year until all its labels are known."""
    return math.ceil(calendar.horizon_months / 12)


def calendar_for_year(calendar: RiskCalendar, year: int) -> RiskCalendar:
    """Return a copy of the calendar with the training day set to January 1 of ``year``."""
    return replace(calendar, training_day=date(year, 1, 1))


def backtest(
    traits: DataFrame,
    history: DataFrame,
    test_years: Sequence[int] = range(2021, 2025),
    calendar: RiskCalendar = RiskCalendar(),
) -> DataFrame:
    """Score the sets on sale at the start of each test year with a model from an earlier year.

    To prevent label leakage, training uses the latest year whose horizon had elapsed by then.
    ``mean_risk`` and ``auc`` are null unless the training and test years each contain both classes.
    """
    spark = traits.sparkSession
    lag = label_delay_years(calendar)
    traits = materialize(traits)

    def build_examples(year: int) -> DataFrame:
        labelled = build_labelled_examples(
            traits, history, calendar_for_year(calendar, year)
        )
        return materialize(labelled).withColumn("year", lit(year))

    examples = map_concurrently(
        spark, build_examples, {*test_years, *(year - lag for year in test_years)}
    )

    def score_year(year: int) -> DataFrame:
        return with_risk(examples[year], fit_classifier(examples[year - lag]))

    predictions = union_all(map_concurrently(spark, score_year, test_years).values())
    test_metrics = compute_group_metrics(
        predictions, ["year"], total_risk=F.sum("risk")
    )
    train_stats = (
        union_all(examples.values())
        .groupBy((col("year") + lag).alias("year"))
        .agg(
            count("*").alias("train_sets"),
            (F.min("label") < F.max("label")).alias("learnable"),
        )
    )
    has_both_classes = col("learnable") & col("auc").isNotNull()
    return (
        create_metadata_df(spark, zip(test_years), "year int")
        .join(train_stats, "year", "left")
        .join(test_metrics, "year", "left")
        .fillna(0, ["train_sets", "sets", "positives"])
        .select(
            col("year").alias("test_year"),
            "train_sets",
            col("sets").alias("test_sets"),
            "positives",
            when(has_both_classes, try_divide("total_risk", "sets")).alias("mean_risk"),
            when(has_both_classes, col("auc")).alias("auc"),
        )
    )
