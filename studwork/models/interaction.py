"""Interpretable risk model with interactions between licence status and the numeric features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from studwork.functions.dates import AGE_BINS
from studwork.models.encoding import (
    prepend_encoder,
    build_term_encoder,
    prepare_training_vectors,
)

_METRICS = {
    "complexity": "ln(1 + set_complexity_score)",
    "density": "figure_density",
    "transparent": "transparent_ratio",
}

# The youngest age bin is the reference category and has no term.
TERMS = {
    "licensed": "ip_dependent",
    **_METRICS,
    **{
        f"licensed_{name}": f"double(ip_dependent) * {term}"
        for name, term in _METRICS.items()
    },
    **{f"age_{label}": f"age_bin = '{label}'" for label in AGE_BINS[1:]},
}

# Terms are not standardized, so coefficients can be read as changes in the log odds. MLlib adds
# half of regParam times the sum of squared coefficients to the mean log loss.
MODEL_PARAMS = {
    "regParam": 0.001,
    "standardization": False,
    "tol": 1e-7,
    "maxIter": 500,
}


def fit_interaction_model(examples: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression on ``TERMS``; return the model and loss. Requires both classes."""
    encoder = build_term_encoder(TERMS.values())
    lr_model = LogisticRegression(**MODEL_PARAMS).fit(
        prepare_training_vectors(encoder, examples, "label")
    )
    loss = lr_model.summary.objectiveHistory[-1]
    return prepend_encoder(encoder, lr_model), loss


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the ``intercept`` and the coefficient of each term."""
    lr_model = model.stages[-1]
    weights = lr_model.coefficients.toArray().tolist()
    return {"intercept": lr_model.intercept, **dict(zip(TERMS, weights))}
