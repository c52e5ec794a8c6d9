"""Encode feature columns as MLlib feature vectors.

Terms are SQL expressions inside a pipeline stage. They are saved with the model, which can then
be loaded and applied to a feature table without this library.
"""

from collections.abc import Iterable

from pyspark import SparkContext
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from studwork.functions.dates import AGE_BINS
from studwork.parameters import SegmentThresholds
from studwork.sources.scratch import materialize

_THRESHOLDS = SegmentThresholds()

# Sizes are log-scaled because a few sets are thousands of times larger than the rest. The segment
# thresholds get indicator terms, since collector and transparent-heavy sets retire differently.
TRAIT_TERMS = (
    "ip_dependent",
    "ln(1 + set_complexity_score)",
    "asinh(figure_density)",
    "transparent_ratio",
    f"figure_density > {_THRESHOLDS.figure_density}",
    f"transparent_ratio > {_THRESHOLDS.transparent_ratio}",
)

# One-hot age bins and their licence interactions. A bin unseen in training contributes nothing.
AGE_TERMS = (
    *(f"age_bin = '{label}'" for label in AGE_BINS),
    *(f"ip_dependent AND age_bin = '{label}'" for label in AGE_BINS),
)


def build_term_encoder(terms: Iterable[str]) -> PipelineModel:
    """Build a pipeline that evaluates the terms and assembles them, in order, into ``features``."""
    columns = {f"term_{index}": term for index, term in enumerate(terms)}
    select_list = ", ".join(
        f"double({term}) AS {name}" for name, term in columns.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(columns), outputCol="features"),
        ]
    )


def prepare_training_vectors(
    encoder: PipelineModel, examples: DataFrame, *targets: str
) -> DataFrame:
    """Materialize the ``features`` and target columns for iterative training.

    Partitions are rebalanced because each iteration waits for the slowest task, and materialized
    so that a lost executor causes a re-read rather than a recomputation.
    """
    return materialize(
        encoder.transform(examples.hint("rebalance")).select("features", *targets)
    )


def prepend_encoder(encoder: PipelineModel, model: Model) -> PipelineModel:
    """Return a pipeline that encodes raw feature columns and then applies ``model``."""
    if getattr(model, "hasSummary", False):
        # The training summary references the session and would be serialized into every scoring
        # task. In Spark 4.1 a session that has observed any metric cannot be serialized.
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return PipelineModel([*encoder.stages, model])
