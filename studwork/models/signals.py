"""Univariate screening of signals as predictors of future retirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from studwork.functions.aggregates import total
from studwork.models.backtest import calendar_for_year, label_delay_years
from studwork.models.evaluation import compute_group_metrics
from studwork.operators.features import with_age_bin, with_segments
from studwork.operators.frames import create_metadata_df
from studwork.operators.lifecycle import build_retirement_labels
from studwork.parameters import RiskCalendar
from studwork.sources.scratch import materialize

SIGNALS = (
    "theme_id",
    "age_bin",
    "ip_dependent",
    "is_complex",
    "is_collector",
    "is_transparent_heavy",
    "part_cat_id",
)


def screen_signals(
    traits: DataFrame,
    categories: DataFrame,
    history: DataFrame,
    test_year: int = RiskCalendar().training_day.year,
    calendar: RiskCalendar = RiskCalendar(),
) -> DataFrame:
    """Compute each signal's AUC and Brier score for sets on sale at the start of ``test_year``.

    Signals are target-encoded: a set's score is the retirement rate for its value in the latest
    year whose labels were available by then, or that year's overall rate for an unseen value.
    Null is treated as a separate category. ``categories`` provides each set's ``part_cat_id``.
    Sets are aggregated to counts per value before the rates are joined.
    """
    sets = materialize(with_segments(traits).join(categories, "set_num", "left"))
    signal_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in SIGNALS
    ]

    def count_labels(year: int) -> DataFrame:
        labels = build_retirement_labels(history, calendar_for_year(calendar, year))
        examples = with_age_bin(sets, year).join(labels, "set_num")
        unpivoted = examples.unpivot("label", signal_cols, "signal", "value")
        return unpivoted.groupBy("signal", "value", "label").count()

    train_counts = materialize(count_labels(test_year - label_delay_years(calendar)))
    retirement_rate = total("count", col("label") == 1) / F.sum("count")
    rates_by_value = train_counts.groupBy("signal", "value").agg(
        retirement_rate.alias("rate")
    )
    signal_stats = train_counts.groupBy("signal").agg(
        retirement_rate.alias("overall_rate"),
        count_distinct("value").alias("train_values"),
    )
    scored = (
        count_labels(test_year)
        .join(rates_by_value, ["signal", "value"], "left")
        .join(signal_stats, "signal", "left")
        .withColumn("risk", coalesce("rate", "overall_rate"))
    )
    metrics = compute_group_metrics(
        scored,
        ["signal"],
        col("count"),
        unseen_sets=total("count", col("rate").isNull()),
        squared_error=F.sum(col("count") * (col("risk") - col("label")) ** 2),
    )
    return (
        create_metadata_df(traits.sparkSession, zip(SIGNALS), "signal string")
        .join(signal_stats, "signal", "left")
        .join(metrics, "signal", "left")
        .fillna(0, ["train_values", "sets", "unseen_sets"])
        .selectExpr(
            "signal",
            "train_values",
            "sets AS test_sets",
            "unseen_sets",
            "if(train_values > 0, auc, NULL) AS auc",
            "try_divide(squared_error, sets) AS brier",
        )
    )
