"""Classifier that predicts the probability of a set being retired within the horizon."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from studwork.functions.dates import UNKNOWN_AGE
from studwork.models.encoding import (
    AGE_TERMS,
    TRAIT_TERMS,
    prepend_encoder,
    build_term_encoder,
    prepare_training_vectors,
)
from studwork.operators.features import FEATURES, NUMERIC_FEATURES

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class Learner:
    """An MLlib classifier and its hyperparameters."""

    algorithm: type[Estimator]
    settings: Mapping[str, Any]

    def parameters(self) -> dict[str, Any]:
        """Return the algorithm name and hyperparameters to log with a run."""
        return {"algorithm": self.algorithm.__name__, **self.settings}

    def __str__(self) -> str:
        settings = ", ".join(f"{name}={value}" for name, value in self.settings.items())
        return f"{self.algorithm.__name__}({settings})"


def make_logistic_learner(reg_param: float, lasso_share: float = 0.0) -> Learner:
    """Create a logistic regression learner. With light regularization it needs no calibration."""
    settings = {"regParam": reg_param, "elasticNetParam": lasso_share, "tol": 1e-4}
    return Learner(LogisticRegression, settings)


DEFAULT_PENALTY = 0.003
DEFAULT_LEARNER = make_logistic_learner(DEFAULT_PENALTY)


def fit_classifier(
    examples: DataFrame, learner: Learner = DEFAULT_LEARNER
) -> PipelineModel:
    """Fit a model that predicts ``label`` from the five feature columns only."""
    return fit_encoded(encode_examples(examples), learner)


def encode_examples(examples: DataFrame) -> DataFrame:
    """Encode the examples as materialized feature vectors that can be reused across learners.

    Fitting requires both classes. If either is missing, one low-weight synthetic example of each
    class is added.
    """
    weighted = examples.select(*FEATURES, "label", lit(1.0).alias("weight"))
    vectors = prepare_training_vectors(_build_encoder(), weighted, "label", "weight")
    if vectors.agg(F.min("label") < F.max("label")).first()[0]:
        return vectors
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        lit(False).alias("ip_dependent"),
        lit(UNKNOWN_AGE).alias("age_bin"),
        *(lit(0.0).alias(name) for name in NUMERIC_FEATURES),
        col("id").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return vectors.union(
        prepare_training_vectors(_build_encoder(), prior, "label", "weight")
    )


def fit_encoded(vectors: DataFrame, learner: Learner) -> PipelineModel:
    """Fit a learner on the result of ``encode_examples``."""
    estimator = learner.algorithm(weightCol="weight", **learner.settings)
    return prepend_encoder(_build_encoder(), estimator.fit(vectors))


def with_risk(sets: DataFrame, model: Model) -> DataFrame:
    """Add ``risk``, the predicted retirement probability. Requires the five feature columns."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(sets).select(*sets.columns, risk.alias("risk"))


def _build_encoder() -> PipelineModel:
    return build_term_encoder([*TRAIT_TERMS, *AGE_TERMS])
