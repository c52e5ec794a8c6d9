"""Survival analysis of time on sale, treating sets still on sale as right-censored.

Sets are aggregated by month first, so each window partition holds one row per month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    product,
    try_divide,
    when,
)

from studwork.functions.dates import calendar_months_between
from studwork.operators.frames import create_metadata_df, union_all
from studwork.operators.lifecycle import compute_lifespans, is_retired_by


def with_durations(sets: DataFrame, history: DataFrame, history_end: date) -> DataFrame:
    """Return the sets released by ``history_end``, with their ``duration_months`` on sale.

    A set not retired by then is ``censored``: its duration is only a lower bound.
    """
    end_date = least("retired_on", lit(history_end))
    durations = (
        compute_lifespans(history)
        .filter(col("released_on") <= history_end)
        .select(
            "set_num",
            calendar_months_between(col("released_on"), end_date).alias(
                "duration_months"
            ),
            (~is_retired_by(history_end)).alias("censored"),
        )
    )
    return sets.join(durations, "set_num")


def kaplan_meier(durations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate each group's survival probability at each of its observed durations.

    Uses the product-limit estimator of Kaplan and Meier (1958).
    """
    group_window = Window.partitionBy(*group_cols)
    exit_count = col("retired") + col("censored")
    at_risk = F.sum(exit_count).over(group_window.orderBy(desc("duration_months")))
    survival = product(1 - col("retired") / col("at_risk"))
    return (
        durations.groupBy(*group_cols, "duration_months")
        .agg(
            expr("count_if(NOT censored) AS retired"),
            count_if("censored").alias("censored"),
        )
        .select(
            *group_cols,
            "duration_months",
            at_risk.alias("at_risk"),
            "retired",
            "censored"
        )
        .withColumn("survival", survival.over(group_window.orderBy("duration_months")))
    )


def log_rank(durations: DataFrame, trait_cols: Sequence[str]) -> DataFrame:
    """Run a log-rank test for each boolean column, comparing sets with and without the trait.

    A ``chi_square`` above 3.84 means survival differs at the 5% significance level (Mantel, 1966).
    """
    has_trait = col("has_trait")
    is_retired = ~col("censored")
    unpivoted_df = durations.unpivot(
        ["duration_months", "censored"], list(trait_cols), "trait", "has_trait"
    )
    placeholder_df = create_metadata_df(
        durations.sparkSession, zip(trait_cols), "trait string"
    )
    at_risk_window = Window.partitionBy("trait").orderBy(desc("duration_months"))
    monthly_counts = (
        union_all([unpivoted_df, placeholder_df])
        .groupBy("trait", "duration_months")
        .agg(
            count(has_trait).alias("ended"),
            count_if(has_trait).alias("trait_ended"),
            count_if(is_retired).alias("retired"),
            count_if(is_retired & has_trait).alias("trait_retired"),
        )
        .withColumns(
            {
                "at_risk": F.sum("ended").over(at_risk_window),
                "trait_at_risk": F.sum("trait_ended").over(at_risk_window),
            }
        )
    )

    n, d = col("at_risk"), col("retired")
    p = when(n > 0, col("trait_at_risk") / n).otherwise(0.0)
    variance = when(n > 1, d * p * (1 - p) * (n - d) / (n - 1))
    excess_events = col("observed") - col("expected")
    return (
        monthly_counts.groupBy("trait")
        .agg(
            F.sum("trait_ended").alias("trait_sets"),
            F.sum("trait_retired").alias("observed"),
            F.sum(d * p).alias("expected"),
            F.sum(variance).alias("variance"),
        )
        .withColumn("chi_square", try_divide(excess_events * excess_events, "variance"))
        .drop("variance")
    )
