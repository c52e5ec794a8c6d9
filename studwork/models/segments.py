"""Per-segment risk models for groups of sets that should not be pooled."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from studwork.models.classifier import (
    DEFAULT_LEARNER,
    DEFAULT_PENALTY,
    Learner,
    fit_classifier,
    make_logistic_learner,
    with_risk,
)
from studwork.models.examples import get_training_set
from studwork.operators.frames import union_all
from studwork.session import map_concurrently

POOLED = "pooled"

# To limit overfitting, a small group's regularization penalty is this divided by its row count.
_SHRINKAGE = 8.0


def group_name() -> Column:
    """Combine licence status and segment into one of eight names, e.g. ``licensed_collector``."""
    return expr("concat(if(ip_dependent, 'licensed_', 'original_'), segment)")


@dataclass(frozen=True)
class SegmentModels:
    """One model per group with enough examples, plus a ``POOLED`` fallback for the rest."""

    models: Mapping[str, PipelineModel]
    learners: Mapping[str, Learner]

    def score(self, sets: DataFrame) -> DataFrame:
        """Add ``risk``, the name of the ``model`` used and ``own_model`` (false if pooled)."""
        has_model = group_name().isin(list(self.models))
        routed = sets.withColumns(
            {
                "own_model": has_model,
                "model": when(has_model, group_name()).otherwise(POOLED),
            }
        )
        return union_all(
            with_risk(routed.filter(col("model") == name), model)
            for name, model in self.models.items()
        )


def fit_segment_models(examples: DataFrame, min_per_label: int = 20) -> SegmentModels:
    """Fit a pooled model, plus one per group with enough examples of both labels.

    Each fit uses only the training rows and is distributed, so a group may be of any size.
    """
    eligible_groups = (
        examples.groupBy(group_name())
        .agg(count("*").alias("sets"), F.sum("label").alias("positives"))
        .filter(expr("least(positives, sets - positives)") >= min_per_label)
        .collect()
    )
    learners = {POOLED: DEFAULT_LEARNER} | {
        name: make_logistic_learner(max(DEFAULT_PENALTY, _SHRINKAGE / set_count))
        for name, set_count, _ in eligible_groups
    }

    def fit_group(name: str) -> PipelineModel:
        group_examples = (
            examples if name == POOLED else examples.filter(group_name() == name)
        )
        return fit_classifier(get_training_set(group_examples), learners[name])

    return SegmentModels(
        map_concurrently(examples.sparkSession, fit_group, learners), learners
    )
