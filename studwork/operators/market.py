"""Compute secondary market metrics from community-reported resale quotes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    ln,
    month,
    stddev_samp,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from studwork.functions.dates import calendar_months_between
from studwork.operators.lifecycle import compute_lifespans, is_retired_by
from studwork.operators.ranking import compute_exact_medians
from studwork.parameters import LATE_QUOTE_HOURS
from studwork.sources.scratch import materialize


def is_usable() -> Column:
    """Return whether a quote has a set number, a timestamp and both prices above 0. Never null."""
    return expr(
        "(set_num IS NOT NULL AND quoted_at IS NOT NULL"
        " AND original_rrp > 0 AND secondary_price > 0) IS TRUE"
    )


def premium() -> Column:
    """Return a quote's resale markup as a fraction of the list price."""
    markup = col("secondary_price") - col("original_rrp")
    return markup.cast("double") / col("original_rrp").cast("double")


def price_ratio() -> Column:
    """Return the ratio of a quote's resale price to its list price."""
    return col("secondary_price").cast("double") / col("original_rrp").cast("double")


def is_late() -> Column:
    """Return whether a quote was received more than ``LATE_QUOTE_HOURS`` after ``quoted_at``."""
    return expr(f"received_at > quoted_at + INTERVAL {LATE_QUOTE_HOURS} HOURS")


def get_usable_quotes(prices: DataFrame) -> DataFrame:
    """Filter to usable quotes and deduplicate repeated deliveries."""
    return (
        prices.filter(is_usable())
        .select("quote_id", "set_num", "quoted_at", "original_rrp", "secondary_price")
        .distinct()
    )


def latest_quote() -> Column:
    """Return an aggregate expression for the latest quote, breaking ties by highest id."""
    return F.max(struct("quoted_at", "quote_id", "original_rrp", "secondary_price"))


def get_latest_premiums(prices: DataFrame) -> DataFrame:
    """Return each set's latest usable quote and premium, flagged ``underperformer`` if negative."""
    return (
        prices.filter(is_usable())
        .groupBy("set_num")
        .agg(latest_quote().alias("latest"))
        .select("set_num", "latest.*")
        .select("set_num", "quote_id", "quoted_at", "original_rrp", "secondary_price")
        .withColumn("premium", premium())
        .withColumn("underperformer", col("premium") < 0)
    )


def aggregate_premiums_by_segment(segments: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean and median latest premium by licence status and segment."""
    group_columns = ["ip_dependent", "segment"]
    quoted_sets = segments.join(get_latest_premiums(prices), "set_num")
    return compute_exact_medians(
        quoted_sets.select(*group_columns, "premium", "underperformer"),
        "premium",
        group_columns,
        count("*").alias("set_count"),
        count_if("underperformer").alias("underperformers"),
        avg("premium").alias("mean_premium"),
    ).withColumnRenamed("median", "median_premium")


def compute_monthly_levels(prices: DataFrame) -> DataFrame:
    """Compute each set's price ``level`` and quote count for each month with usable quotes.

    The level is the median ratio of resale to list price, which is robust to mistyped quotes.
    """
    ratios = get_usable_quotes(prices).select(
        "set_num",
        trunc(to_date("quoted_at"), "month").alias("month_start"),
        price_ratio().alias("ratio"),
    )
    quote_count = count("*").alias("quotes")
    medians = compute_exact_medians(
        ratios, "ratio", ["set_num", "month_start"], quote_count
    )
    return medians.withColumnRenamed("median", "level")


def _previous_month_value(column: str, within: str) -> Column:
    """Return the previous calendar month's value per ``within`` partition, or null if missing."""
    month_number = year("month_start") * 12 + month("month_start")
    return F.max(column).over(
        Window.partitionBy(within).orderBy(month_number).rangeBetween(-1, -1)
    )


def compute_monthly_price_index(sets: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute a monthly resale price index by licence status, where 100 is list price.

    The index is the geometric mean of the sets' price levels, so each set has equal weight
    regardless of its quote count.
    """
    price_index = (
        compute_monthly_levels(prices)
        .join(sets, "set_num")
        .groupBy("month_start", "ip_dependent")
        .agg(
            F.sum("quotes").alias("quote_count"),
            count("*").alias("set_count"),
            (100 * exp(avg(ln("level")))).alias("price_index"),
        )
    )
    monthly_change = (
        col("price_index") / _previous_month_value("price_index", within="ip_dependent")
        - 1
    )
    return price_index.withColumn("monthly_change", monthly_change)


def compute_price_volatility(sets: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute monthly resale price volatility by licence status, per theme and overall.

    A set's volatility is the sample standard deviation of the month-over-month log returns of its
    price level, and requires at least two returns. Returns are not computed across missing months.
    """
    log_return = ln(col("level") / _previous_month_value("level", within="set_num"))
    volatilities = (
        compute_monthly_levels(prices)
        .withColumn("move", log_return)
        .groupBy("set_num")
        .agg(count("move").alias("moves"), stddev_samp("move").alias("volatility"))
        .filter("moves >= 2")
        .join(sets, "set_num")
        .withColumn("bucket", expr("explode(array(string(theme_id), 'all'))"))
        .select("ip_dependent", "bucket", "moves", "volatility")
    )
    return compute_exact_medians(
        volatilities,
        "volatility",
        ["ip_dependent", "bucket"],
        count("*").alias("set_count"),
        F.sum("moves").alias("move_count"),
        avg("volatility").alias("mean_volatility"),
    ).withColumnRenamed("median", "median_volatility")


def aggregate_premiums_around_retirement(
    sets: DataFrame, history: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute retired sets' mean premium by licence status and month offset from retirement."""
    monthly_premiums = (
        get_usable_quotes(prices)
        .groupBy("set_num", trunc(to_date("quoted_at"), "month").alias("month"))
        .agg(count("*").alias("quotes"), avg(premium()).alias("premium"))
    )
    retired_sets = (
        compute_lifespans(history)
        .filter("retired_on IS NOT NULL")
        .join(sets, "set_num")
    )
    month_offset = calendar_months_between(col("retired_on"), col("month"))
    return (
        monthly_premiums.join(retired_sets, "set_num")
        .groupBy("ip_dependent", month_offset.alias("months_since_retirement"))
        .agg(
            F.sum("quotes").alias("quote_count"),
            count("*").alias("set_count"),
            avg("premium").alias("mean_premium"),
        )
    )


def summarize_by_theme_year(
    sets: DataFrame, history: DataFrame, prices: DataFrame, history_end: date
) -> DataFrame:
    """Summarize releases, retirements and resale premiums by theme and release year."""
    previous_year_window = (
        Window.partitionBy("theme_id")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    previous_year_sets = coalesce(F.max("set_count").over(previous_year_window), lit(0))
    return (
        sets.filter("year IS NOT NULL")
        .join(compute_lifespans(history), "set_num", "left")
        .join(get_latest_premiums(prices), "set_num", "left")
        .groupBy("theme_id", "year", "ip_dependent")
        .agg(
            count("*").alias("set_count"),
            count_if(is_retired_by(history_end)).alias("retired_sets"),
            count("premium").alias("quoted_sets"),
            avg("premium").alias("mean_premium"),
        )
        .select(
            "theme_id",
            "year",
            "ip_dependent",
            "set_count",
            previous_year_sets.alias("previous_year_sets"),
            "retired_sets",
            "quoted_sets",
            "mean_premium",
        )
    )


def compute_reporter_reliability(
    prices: DataFrame, outlier_factor: float = 10.0
) -> DataFrame:
    """Count each reporter's unusable, late and outlier quotes.

    A quote is an outlier if its price ratio is above ``outlier_factor`` times its set's median, or
    below the median divided by that factor. Anonymous quotes are grouped under a null
    ``reporter_id``.
    """
    ratios = get_usable_quotes(prices).select("set_num", price_ratio().alias("ratio"))
    # Materialize so Spark can split skewed sets' quotes; it cannot when joining to an aggregate.
    medians = materialize(compute_exact_medians(ratios, "ratio", ["set_num"]))
    ratio_to_median = when(is_usable(), price_ratio() / col("median"))
    is_outlier = ~ratio_to_median.between(1 / outlier_factor, outlier_factor)
    return (
        prices.distinct()
        .join(medians, "set_num", "left")
        .groupBy("reporter_id")
        .agg(
            count("*").alias("quote_count"),
            count_if(~is_usable()).alias("unusable_quotes"),
            count_if(is_late()).alias("late_quotes"),
            count_if(is_outlier).alias("outliers"),
        )
        .withColumn(
            "sound_share", expr("1 - (unusable_quotes + outliers) / quote_count")
        )
    )
