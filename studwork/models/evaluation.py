"""Compute evaluation metrics for many groups or models in one job."""

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    lead,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from studwork.functions.aggregates import alias_expressions, sum_columns
from studwork.models.classifier import with_risk
from studwork.operators.features import FEATURES
from studwork.operators.frames import create_metadata_df, union_all
from studwork.parameters import HIGH_RISK

STRATA = ("all", "licensed", "original")

_RISK_BANDS = 2**18
_ROWS_PER_SHUFFLE_BLOCK = 50_000


def compute_group_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str],
    weight: Column | int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``sets``, ``positives``, exact ``auc`` and any extra additive aggregates per group.

    The area under the ROC curve is the probability that a positive outranks a negative, with ties
    counting half; it is null unless both classes occur. To avoid sorting a whole group in one task,
    concordant pairs are counted within narrow risk bins first and then across bins.
    """
    negatives, positives = (
        F.sum(when(col("label") == label, weight).otherwise(0)) for label in (0, 1)
    )
    aggs = {"positives": positives, "negatives": negatives, **extra_aggs}
    rollup_aggs = sum_columns(aggs)

    def count_concordant_pairs(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = coalesce(F.sum("negatives").over(window), lit(0)).cast(
            "double"
        )
        concordant = F.sum(col("wins") + col("positives") * col("beaten"))
        return (
            df.withColumn("beaten", negatives_below)
            .groupBy(*keys)
            .agg(*rollup_aggs, concordant.alias("wins"))
        )

    per_risk = (
        predictions.groupBy(*group_cols, "risk")
        .agg(*alias_expressions(aggs))
        .withColumns(
            {
                "band": floor(col("risk") * _RISK_BANDS),
                "wins": col("positives") * 0.5 * col("negatives"),
            }
        )
    )
    per_bin = count_concordant_pairs(per_risk, [*group_cols, "band"], "risk")
    total_pairs = col("positives").cast("double") * col("negatives")
    return count_concordant_pairs(per_bin, list(group_cols), "band").select(
        *group_cols,
        (col("positives") + col("negatives")).alias("sets"),
        "positives",
        try_divide("wins", total_pairs).alias("auc"),
        *extra_aggs,
    )


def evaluate(predictions: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """Compute holdout AUC and confusion matrix counts for all, licensed and original sets."""
    licence_stratum = when(col("ip_dependent"), "licensed").otherwise("original")
    by_stratum = predictions.select(
        explode(array(lit("all"), licence_stratum)).alias("stratum"), "label", "risk"
    )
    stratum_placeholders = create_metadata_df(
        predictions.sparkSession, zip(STRATA), "stratum string"
    )
    predicted = col("risk") >= threshold
    retired = col("label") == 1
    return compute_group_metrics(
        union_all([by_stratum, stratum_placeholders]),
        ["stratum"],
        true_pos=count_if(predicted & retired),
        false_pos=count_if(predicted & ~retired),
        true_neg=count_if(~predicted & ~retired),
        false_neg=count_if(~predicted & retired),
    ).withColumnRenamed("sets", "test_sets")


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed retirement rates by licence status and risk bin.

    Summed risks can be read as expected retirements only where the two agree. ``z_score`` is the
    difference in standard errors; a magnitude above about 3 is unlikely to be due to chance.
    """
    risk = col("risk")
    bin_start = least(floor(risk * num_bins), lit(num_bins - 1)) / num_bins
    residual = F.sum("label") - F.sum(risk)
    return predictions.groupBy("ip_dependent", bin_start.alias("risk_from")).agg(
        count("*").alias("set_count"),
        avg(risk).alias("mean_risk"),
        avg("label").alias("retired_share"),
        try_divide(residual, sqrt(F.sum(risk * (1 - risk)))).alias("z_score"),
    )


def feature_importances(sets: DataFrame, model: Model) -> dict[str, float]:
    """Return each feature's normalized importance; all 0 if the model predicts a constant.

    Importance is the mean squared change in risk when the feature is randomly permuted across
    sets, which for a calibrated model equals the increase in Brier score.
    This is permutation importance (Breiman, 2001): it is unitless and model-agnostic.
    Values are permuted within random blocks of bounded size.
    """
    num_blocks = max(1, math.ceil(sets.count() / _ROWS_PER_SHUFFLE_BLOCK))
    set_hash = xxhash64("set_num", lit("importance"))
    window = Window.partitionBy(pmod(set_hash, lit(num_blocks))).orderBy(set_hash)
    features = struct(*FEATURES)
    next_features = coalesce(lead(features).over(window), first(features).over(window))

    def permute_feature(feature: str) -> Column:
        values = [
            col(f"other.{name}" if name == feature else name) for name in FEATURES
        ]
        return struct(lit(feature).alias("feature"), *values)

    permuted = (
        with_risk(sets.select("set_num", *FEATURES), model)
        .withColumn("other", next_features)
        .select(
            col("risk").alias("own_risk"),
            inline(array(*map(permute_feature, FEATURES))),
        )
    )
    risk_delta = col("risk") - col("own_risk")
    rescored = with_risk(permuted, model)
    losses = dict(
        rescored.groupBy("feature").agg(avg(risk_delta * risk_delta)).collect()
    )
    total_loss = sum(losses.values())
    return {
        feature: losses[feature] / total_loss if total_loss else 0.0
        for feature in FEATURES
    }


def summarize_risk(scores: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """Aggregate risk by theme, by segment and by age, each broken down by licence status."""
    dimensions = {"theme": "theme_id", "segment": "segment", "age": "age_bin"}
    buckets = [
        col(column).cast("string").alias(name) for name, column in dimensions.items()
    ]
    return (
        scores.unpivot(["ip_dependent", "risk"], buckets, "dimension", "bucket")
        .groupBy("dimension", "bucket", "ip_dependent")
        .agg(
            count("*").alias("set_count"),
            F.sum("risk").alias("expected_retirements"),
            avg("risk").alias("mean_risk"),
            count_if(col("risk") >= threshold).alias("high_risk_sets"),
        )
    )
