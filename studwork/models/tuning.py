"""Classifier selection by cross-validation."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studwork.models.classifier import (
    Learner,
    encode_examples,
    fit_encoded,
    make_logistic_learner,
    with_risk,
)
from studwork.models.evaluation import compute_group_metrics
from studwork.models.examples import NUM_FOLDS
from studwork.operators.frames import union_all
from studwork.session import map_concurrently

CANDIDATES = (
    make_logistic_learner(0.003),
    make_logistic_learner(0.01),
    make_logistic_learner(0.03),
    make_logistic_learner(0.005, lasso_share=1.0),
    Learner(
        DecisionTreeClassifier, {"maxDepth": 4, "minInstancesPerNode": 20, "seed": 0}
    ),
    Learner(RandomForestClassifier, {"numTrees": 30, "maxDepth": 4, "seed": 0}),
)


def cross_validate(
    train_df: DataFrame, candidates: Sequence[Learner]
) -> list[float | None]:
    """Return each candidate's mean AUC, holding out each ``fold`` in turn.

    Folds that lack either class are skipped. Each fold's training rows are encoded once, the
    models are fitted concurrently, and a single job evaluates them all.
    """

    def encode_training_split(fold: int) -> DataFrame:
        return encode_examples(train_df.filter(col("fold") != fold))

    train_splits = map_concurrently(
        train_df.sparkSession, encode_training_split, range(NUM_FOLDS)
    )

    def fit_and_predict(trial: tuple[int, int]) -> DataFrame:
        candidate_idx, fold = trial
        model = fit_encoded(train_splits[fold], candidates[candidate_idx])
        scored = with_risk(train_df.filter(col("fold") == fold), model)
        return scored.select(
            lit(candidate_idx).alias("candidate"), "fold", "label", "risk"
        )

    trials = product(range(len(candidates)), range(NUM_FOLDS))
    scored = union_all(
        map_concurrently(train_df.sparkSession, fit_and_predict, trials).values()
    )
    mean_aucs = dict(
        compute_group_metrics(scored, ["candidate", "fold"])
        .groupBy("candidate")
        .avg("auc")
        .collect()
    )
    return [mean_aucs.get(candidate_idx) for candidate_idx in range(len(candidates))]


def select_best_candidate(mean_aucs: Sequence[float | None]) -> int:
    """Return the index of the highest mean AUC; ties go to the earlier candidate."""
    scores = [-1.0 if auc is None else auc for auc in mean_aucs]
    return scores.index(max(scores))
