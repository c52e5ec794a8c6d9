"""Training jobs. Each writes its examples, saves its models and logs its runs."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from studwork.models import interaction, lifetime, tuning
from studwork.models.classifier import (
    DEFAULT_LEARNER,
    Learner,
    fit_classifier,
    with_risk,
)
from studwork.models.evaluation import (
    evaluate,
    feature_importances,
    compute_group_metrics,
)
from studwork.models.examples import (
    get_holdout_set,
    build_labelled_examples,
    stratified_split,
    get_training_set,
)
from studwork.models.registry import ModelRegistry
from studwork.models.segments import fit_segment_models
from studwork.operators.features import with_segments
from studwork.operators.frames import create_metadata_df
from studwork.operators.survival import with_durations
from studwork.parameters import RiskCalendar
from studwork.session import map_concurrently, run_concurrently
from studwork.sources.scratch import scratch_scope
from studwork.sources.store import TableStore

EXAMPLES_TABLE = "risk_examples"
SCORED_TEST_SETS_TABLE = "risk_scored_test_sets"

RISK_MODEL = "retirement_risk"
CANDIDATE_RUNS = "retirement_risk_candidates"
INTERACTION_MODEL = "licence_interaction"
LIFETIME_MODEL = "lifetime"


@dataclass(frozen=True)
class TrainedRiskModel:
    """A saved risk model with all its examples and its holdout evaluation metrics."""

    model: PipelineModel
    examples: DataFrame
    evaluation: DataFrame


class RiskModelTrainer:
    """Trains and saves models using the sets' ``traits`` and retirement ``history``."""

    def __init__(
        self,
        traits: DataFrame,
        history: DataFrame,
        store: TableStore,
        days: RiskCalendar = RiskCalendar(),
    ):
        self._traits = traits
        self._history = history
        self._store = store
        self._days = days
        self._spark = store.spark
        self._registry = ModelRegistry(store)

    def train(self, learner: Learner = DEFAULT_LEARNER) -> TrainedRiskModel:
        """Fit, save and evaluate the model that scoring jobs load."""
        return self._train_on(self._store_examples(), learner)

    def rank_features(self, trained_model: TrainedRiskModel) -> DataFrame:
        """Log feature importances to the latest run, and return them in descending order."""
        importances = feature_importances(trained_model.examples, trained_model.model)
        self._registry.add_metrics(
            RISK_MODEL,
            {
                f"importance_{feature}": importance
                for feature, importance in importances.items()
            },
        )
        ranked_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        return create_metadata_df(
            self._spark,
            (
                (feature, importances[feature], rank)
                for rank, feature in enumerate(ranked_features, start=1)
            ),
            "feature string, importance double, importance_rank int",
        )

    def tune(self, candidates: Sequence[Learner] = tuning.CANDIDATES) -> DataFrame:
        """Cross-validate the candidates, then train the best as the risk model.

        Returns one row per candidate. Only the selected candidate is evaluated on the holdout set.
        """
        examples = self._store_examples()
        train_count = get_training_set(examples).count()
        with scratch_scope(self._spark):
            mean_aucs = tuning.cross_validate(get_training_set(examples), candidates)
        best_index = tuning.select_best_candidate(mean_aucs)
        evaluation = self._train_on(examples, candidates[best_index]).evaluation
        test_aucs = {best_index: evaluation.filter("stratum = 'all'").first().auc}

        trials = []
        for i, (learner, mean_auc) in enumerate(zip(candidates, mean_aucs)):
            metrics = {"mean_auc": mean_auc, "train_sets": train_count}
            self._registry.save(
                CANDIDATE_RUNS, None, self._parameters(learner), metrics
            )
            trials.append(
                (
                    i + 1,
                    str(learner),
                    train_count,
                    mean_auc,
                    i == best_index,
                    test_aucs.get(i),
                )
            )
        return create_metadata_df(
            self._spark,
            trials,
            "candidate int, settings string, train_sets bigint, mean_auc double, chosen boolean,"
            " test_auc double",
        )

    def train_per_segment(self) -> DataFrame:
        """Fit and save a model per licence status and segment, and return the scored examples."""
        examples = with_segments(self._store_examples())
        with scratch_scope(self._spark):
            segment_models = fit_segment_models(examples)
        scored_df = self._store.replace(
            "segment_scored_examples", segment_models.score(examples)
        )
        metric_rows = compute_group_metrics(
            get_holdout_set(scored_df), ["model"]
        ).collect()
        metrics = {
            row.model: {"test_sets": row.sets, "auc": row.auc} for row in metric_rows
        }

        def save_model(group: str) -> None:
            self._registry.save(
                f"{RISK_MODEL}_{group}",
                segment_models.models[group],
                self._parameters(segment_models.learners[group]),
                metrics.get(group, {"test_sets": 0}),
            )

        map_concurrently(self._spark, save_model, segment_models.models)
        return scored_df

    def train_interaction_model(self) -> DataFrame:
        """Fit and save the interpretable model on all examples, and return its coefficients.

        If either class is missing, no model is fitted and the coefficients are null.
        """
        examples = self._store.replace(
            "interaction_examples",
            build_labelled_examples(self._traits, self._history, self._days),
        )
        example_count, positive_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        coefficients = dict.fromkeys(["intercept", *interaction.TERMS])
        if 0 < positive_count < example_count:
            with scratch_scope(self._spark):
                model, loss = interaction.fit_interaction_model(examples)
            coefficients = interaction.coefficients(model)
            self._registry.save(
                INTERACTION_MODEL,
                model,
                interaction.MODEL_PARAMS | asdict(self._days),
                {
                    "examples": example_count,
                    "positives": positive_count,
                    "penalised_log_loss": loss,
                },
            )
        return create_metadata_df(
            self._spark,
            (
                (term, coefficient, example_count)
                for term, coefficient in coefficients.items()
            ),
            "term string, coefficient double, examples bigint",
        )

    def train_lifetime_model(self) -> DataFrame:
        """Fit and save the survival model, and return each set's duration and predicted median."""
        durations = self._store.replace(
            "lifetime_examples",
            with_durations(self._traits, self._history, self._days.history_end),
        )
        with scratch_scope(self._spark):
            model = lifetime.fit_lifetime_model(durations)
        self._registry.save(
            LIFETIME_MODEL, model, lifetime.SETTINGS | asdict(self._days)
        )
        return lifetime.with_median_lifetime(durations, model)

    def _store_examples(self) -> DataFrame:
        examples = build_labelled_examples(self._traits, self._history, self._days)
        with scratch_scope(self._spark):
            return self._store.replace(EXAMPLES_TABLE, stratified_split(examples))

    def _parameters(self, learner: Learner) -> dict[str, Any]:
        return learner.parameters() | asdict(self._days)

    def _train_on(self, examples: DataFrame, learner: Learner) -> TrainedRiskModel:
        with scratch_scope(self._spark):
            model = fit_classifier(get_training_set(examples), learner)
        scored_df = self._store.replace(
            SCORED_TEST_SETS_TABLE, with_risk(get_holdout_set(examples), model)
        )
        evaluation = evaluate(scored_df)
        metric_rows, _ = run_concurrently(
            self._spark,
            evaluation.collect,
            lambda: self._registry.save(RISK_MODEL, model, self._parameters(learner)),
        )
        metric_names = [name for name in evaluation.columns if name != "stratum"]
        self._registry.add_metrics(
            RISK_MODEL,
            {
                f"{row.stratum}_{name}": row[name]
                for row in metric_rows
                for name in metric_names
            },
        )
        metrics_df = create_metadata_df(
            self._spark, metric_rows, evaluation.schema.toDDL()
        )
        return TrainedRiskModel(model, examples, metrics_df)
