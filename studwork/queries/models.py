"""Training, evaluation and scoring queries for the retirement-risk models."""

from pyspark.sql import DataFrame, SparkSession

from studwork.models import examples
from studwork.models.backtest import backtest
from studwork.models.classifier import with_risk
from studwork.models.evaluation import compute_calibration
from studwork.models.signals import screen_signals
from studwork.operators import inventory, lifecycle, metrics
from studwork.parameters import RiskCalendar
from studwork.plans import risk_scoring
from studwork.plans.risk_run import run_retirement_risk
from studwork.plans.risk_training import RiskModelTrainer
from studwork.queries.workspace import scratch_store
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table
from studwork.sources.scratch import create_scratch_folder
from studwork.sources.store import TableStore


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled sets 80/20 into train and test, stratified by licence status and label."""
    profiles = metrics.build_set_profiles(Catalog.from_folder(spark, folder))
    labels = lifecycle.build_retirement_labels(
        read_table(spark, folder, "set_lifecycle")
    )
    labelled_sets = profiles.join(labels, "set_num").select(
        "set_num", "ip_dependent", "label"
    )
    return examples.stratified_split(labelled_sets).drop("fold")


def train_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, log and save the risk model, and return every example with its predicted risk."""
    training_result = _build_risk_training(spark, folder).train()
    return with_risk(training_result.examples, training_result.model).select(
        "set_num", "ip_dependent", "age_bin", "label", "split", "risk"
    )


def evaluate_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk model's holdout AUC and confusion matrix, overall and by licence status."""
    return _build_risk_training(spark, folder).train().evaluation


def risk_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted risk with the observed retirement rate per risk bin on the holdout set."""
    training_result = _build_risk_training(spark, folder).train()
    return compute_calibration(
        with_risk(
            examples.get_holdout_set(training_result.examples), training_result.model
        )
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the risk model's five features by relative importance."""
    trainer = _build_risk_training(spark, folder)
    return trainer.rank_features(trainer.train())


def train_segment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model for each segment with enough data, and return every example with its risk."""
    predictions = _build_risk_training(spark, folder).train_per_segment()
    return predictions.select(
        "set_num", "ip_dependent", "segment", "own_model", "label", "split", "risk"
    )


def tune_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six classifiers by cross-validation, and select the best as the risk model."""
    return _build_risk_training(spark, folder).tune()


def train_interaction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression with licence-by-metric interactions and return its coefficients."""
    return _build_risk_training(spark, folder).train_interaction_model()


def train_lifetime_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a survival model and return each set's observed and predicted median months on sale."""
    predictions = _build_risk_training(spark, folder).train_lifetime_model()
    return predictions.select(
        "set_num", "ip_dependent", "duration_months", "censored", "median_months"
    )


def backtest_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the risk model on each of four past years."""
    return backtest(*_load_features_and_lifecycle(spark, folder))


def retirement_signal_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen theme, age, licence, segments and part category as univariate retirement signals."""
    catalog = Catalog.from_folder(spark, folder)
    categories = inventory.get_dominant_categories(
        catalog["inventories"], catalog["inventory_parts"], catalog["brick_parts"]
    )
    set_features, history = _load_features_and_lifecycle(spark, folder)
    return screen_signals(set_features, categories, history)


def score_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the risk model, then load it to score and rank every set now on sale."""
    scores = _write_risk_scores(folder, scratch_store(spark))
    return scores.select("set_num", "ip_dependent", "age_bin", "risk", "risk_rank")


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report expected retirements by theme, segment and age, split by licence status."""
    store = scratch_store(spark)
    return risk_scoring.write_report(_write_risk_scores(folder, store), store)


def retirement_risk_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retirement-risk pipeline on the raw catalog and return the 100 highest-risk sets."""
    return run_retirement_risk(spark, folder, create_scratch_folder(spark))


def _load_features_and_lifecycle(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    set_features = metrics.set_traits(Catalog.from_folder(spark, folder))
    return set_features, read_table(spark, folder, "set_lifecycle")


def _build_risk_training(spark: SparkSession, folder: str) -> RiskModelTrainer:
    return RiskModelTrainer(
        *_load_features_and_lifecycle(spark, folder), scratch_store(spark)
    )


def _write_risk_scores(folder: str, store: TableStore) -> DataFrame:
    set_features, history = _load_features_and_lifecycle(store.spark, folder)
    RiskModelTrainer(set_features, history, store).train()
    return risk_scoring.write_scores(
        set_features, history, store, RiskCalendar().scoring_day
    )
