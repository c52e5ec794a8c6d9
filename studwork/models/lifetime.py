"""Survival model for a set's time on sale, treating sets still on sale as right-censored."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, percentile_approx

from studwork.models.encoding import (
    TRAIT_TERMS,
    prepend_encoder,
    build_term_encoder,
    prepare_training_vectors,
)
from studwork.operators.features import NUMERIC_FEATURES
from studwork.operators.survival import kaplan_meier

SETTINGS = {"tol": 1e-5, "maxIter": 100}

# A set that retired in its release month is assigned a lifetime of half a month.
_MIN_LIFETIME_MONTHS = 0.5
# Lifetimes, in months, of two synthetic baseline sets. They are added only when the likelihood
# would have no maximum: when no real set has retired, or when all retired at the same age.
_PRIOR_LIFETIME_MONTHS = [12.0, 60.0]


def fit_lifetime_model(durations: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``median_months`` on sale from ``survival.with_durations`` rows.

    A Weibull accelerated failure time model estimates relative lifetimes. Its absolute scale
    relies on the Weibull assumption and is sensitive to outlier dates, so predictions for each
    licence status are calibrated to that group's Kaplan-Meier median, if one exists.
    """
    weibull = _fit_weibull(durations)
    default_factor = math.log(2) ** weibull.stages[-1].scale
    factors = {
        True: default_factor,
        False: default_factor,
    } | _compute_median_calibration_factors(durations, weibull)
    median_expr = (
        f"prediction * if(ip_dependent, {factors[True]!r}D, {factors[False]!r}D)"
    )
    calibrator = SQLTransformer(
        statement=f"SELECT *, {median_expr} AS median_months FROM __THIS__"
    )
    return PipelineModel([*weibull.stages, calibrator])


def with_median_lifetime(sets: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``median_months``, the predicted median time from release to retirement."""
    return model.transform(sets).select(*sets.columns, "median_months")


def _fit_weibull(durations: DataFrame) -> PipelineModel:
    lifetimes = durations.select(
        "ip_dependent",
        *NUMERIC_FEATURES,
        greatest("duration_months", lit(_MIN_LIFETIME_MONTHS)).alias("months"),
        (~col("censored")).cast("double").alias("retired"),
    )
    prior = durations.sparkSession.range(0, 1, numPartitions=1).select(
        lit(False).alias("ip_dependent"),
        *(lit(0.0).alias(name) for name in NUMERIC_FEATURES),
        explode(lit(_PRIOR_LIFETIME_MONTHS)).alias("months"),
        lit(1.0).alias("retired"),
    )
    encoder = build_term_encoder(TRAIT_TERMS)
    vectors = prepare_training_vectors(encoder, lifetimes, "months", "retired")
    if (
        not vectors.filter("retired = 1")
        .agg(F.min("months") < F.max("months"))
        .first()[0]
    ):
        vectors = vectors.union(
            prepare_training_vectors(encoder, prior, "months", "retired")
        )
    regression = AFTSurvivalRegression(
        labelCol="months", censorCol="retired", **SETTINGS
    )
    return prepend_encoder(encoder, regression.fit(vectors))


def _compute_median_calibration_factors(
    durations: DataFrame, weibull: PipelineModel
) -> dict[bool, float]:
    observed = (
        kaplan_meier(durations, ["ip_dependent"])
        .filter("survival <= 0.5")
        .groupBy("ip_dependent")
        .agg(
            greatest(F.min("duration_months"), lit(_MIN_LIFETIME_MONTHS)).alias(
                "observed"
            )
        )
    )
    predicted = (
        weibull.transform(durations)
        .groupBy("ip_dependent")
        .agg(percentile_approx("prediction", 0.5).alias("predicted"))
    )
    medians = observed.join(predicted, "ip_dependent")
    return dict(medians.selectExpr("ip_dependent", "observed / predicted").collect())
