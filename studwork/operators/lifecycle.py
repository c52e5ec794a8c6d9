"""Compute set lifespans and the retirement rates and labels derived from them."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from studwork.functions.dates import AGE_BINS
from studwork.operators.features import with_age_bin
from studwork.operators.frames import create_metadata_df, union_all
from studwork.parameters import LICENSED_UPLIFT, RiskCalendar


def compute_lifespans(history: DataFrame) -> DataFrame:
    """Return each set's earliest reported release date and latest reported retirement date.

    ``retired_on`` is null while the set is on sale. Sets with no release date, or with a release
    date after their retirement date, are dropped.
    """
    return (
        history.filter("set_num IS NOT NULL")
        .groupBy("set_num")
        .agg(
            F.min("released_on").alias("released_on"),
            F.max("retired_on").alias("retired_on"),
        )
        .filter("released_on <= coalesce(retired_on, released_on)")
    )


def on_sale(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the lifespans of sets that are released and not yet retired on ``as_of_date``."""
    return compute_lifespans(history).filter(
        (col("released_on") <= as_of_date) & ~is_retired_by(as_of_date)
    )


def is_retired_by(as_of_date: date) -> Column:
    """Return whether a set retired on or before ``as_of_date``. The result is never null."""
    return (col("retired_on") <= as_of_date).eqNullSafe(True)


def horizon_end(risk_calendar: RiskCalendar) -> date:
    """Return the inclusive end date of the retirement label horizon."""
    start = risk_calendar.training_day
    year_offset, month_index = divmod(
        start.month - 1 + risk_calendar.horizon_months, 12
    )
    year = start.year + year_offset
    month = month_index + 1
    return date(year, month, min(start.day, calendar.monthrange(year, month)[1]))


def build_retirement_labels(
    history: DataFrame, risk_calendar: RiskCalendar = RiskCalendar()
) -> DataFrame:
    """Label each set on sale on the training day: 1 if it retired within the horizon, else 0.

    Return no rows if the horizon extends past the history, as negative labels would be unreliable.
    """
    end_date = horizon_end(risk_calendar)
    return (
        on_sale(history, risk_calendar.training_day)
        .filter(lit(end_date <= risk_calendar.history_end))
        .withColumn("label", is_retired_by(end_date).cast("int"))
    )


def compute_licensed_uplift(
    sets: DataFrame, history: DataFrame, risk_calendar: RiskCalendar = RiskCalendar()
) -> DataFrame:
    """Compute the ratio of licensed to original set retirement rates, by age bin and for ``all``.

    ``sets`` is the output of ``metrics.sets_with_licence``. A ``rate_ratio`` of 1.3 means that
    licensed sets retire at a 30% higher rate.
    """
    is_licensed = col("ip_dependent")
    is_retired = col("label") == 1
    exploded_sets = _build_labelled_sets(sets, history, risk_calendar).withColumn(
        "age_bin", explode(array("age_bin", lit("all")))
    )
    total_placeholder = create_metadata_df(
        sets.sparkSession, [["all"]], "age_bin string"
    )
    licensed_rate = try_divide("licensed_retired", "licensed_sets")
    original_rate = try_divide("original_retired", "original_sets")
    return (
        union_all([exploded_sets, total_placeholder])
        .groupBy("age_bin")
        .agg(
            count_if(is_licensed).alias("licensed_sets"),
            count_if(is_licensed & is_retired).alias("licensed_retired"),
            count_if(~is_licensed).alias("original_sets"),
            count_if(~is_licensed & is_retired).alias("original_retired"),
        )
        .withColumn("rate_ratio", try_divide(licensed_rate, original_rate))
    )


def compute_baseline_risks(
    sets: DataFrame,
    history: DataFrame,
    risk_calendar: RiskCalendar = RiskCalendar(),
    uplift: float = LICENSED_UPLIFT,
) -> DataFrame:
    """Compute a heuristic risk for each set on sale on the scoring day, as a model baseline.

    The base rate is the historical retirement rate of original sets in the same age bin, falling
    back to their overall rate for an empty bin. It is multiplied by ``uplift`` for licensed sets
    and capped at 1.
    """
    original_sets = _build_labelled_sets(
        sets.filter("NOT ip_dependent"), history, risk_calendar
    )
    age_bins = create_metadata_df(sets.sparkSession, zip(AGE_BINS), "age_bin string")
    # There is only one row per age bin, so the unpartitioned window and the broadcast are safe.
    global_window = Window.partitionBy()
    overall_rate = try_divide(
        F.sum("retired").over(global_window), F.sum("sets").over(global_window)
    )
    base_rates = (
        union_all([original_sets, age_bins])
        .groupBy("age_bin")
        .agg(F.sum("label").alias("retired"), count("label").alias("sets"))
        .select(
            "age_bin",
            coalesce(try_divide("retired", "sets"), overall_rate).alias("base_rate"),
        )
    )

    adjusted_rate = col("base_rate") * when(col("ip_dependent"), uplift).otherwise(1.0)
    return (
        with_age_bin(sets, risk_calendar.scoring_day.year)
        .join(on_sale(history, risk_calendar.scoring_day), "set_num", "semi")
        .join(broadcast(base_rates), "age_bin")
        .select(
            "set_num",
            "ip_dependent",
            "age_bin",
            "base_rate",
            when(adjusted_rate > 1, 1.0).otherwise(adjusted_rate).alias("risk"),
        )
    )


def _build_labelled_sets(
    sets: DataFrame, history: DataFrame, risk_calendar: RiskCalendar
) -> DataFrame:
    binned_sets = with_age_bin(sets, risk_calendar.training_day.year)
    labels = build_retirement_labels(history, risk_calendar)
    return binned_sets.join(labels, "set_num").select(
        "age_bin", "ip_dependent", "label"
    )
