"""Test models against brute-force metrics, simple baselines and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, rand, when

from studwork.functions.dates import AGE_BINS
from studwork.models.backtest import backtest
from studwork.models.classifier import fit_classifier, with_risk
from studwork.models.evaluation import (
    compute_calibration,
    feature_importances,
    compute_group_metrics,
)
from studwork.models.examples import get_holdout_set, stratified_split
from studwork.models.lifetime import fit_lifetime_model, with_median_lifetime
from studwork.models.registry import ModelRegistry
from studwork.models.tuning import select_best_candidate
from studwork.operators.features import FEATURES
from studwork.operators.metrics import set_traits
from studwork.parameters import RiskCalendar
from studwork.plans import risk_scoring
from studwork.plans.risk_training import RISK_MODEL, RiskModelTrainer
from studwork.queries import metrics_sql, retirement_sql
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table
from studwork.sources.scratch import materialize
from studwork.sources.store import TableStore
from tests.helpers import assert_same_rows, run_sql

BASELINE_GROUP_COLUMNS = ["ip_dependent", "age_bin"]


def auc(labels, risks) -> float:
    labels = np.asarray(labels)
    risks = np.asarray(risks)
    pairwise_diffs = risks[labels == 1][:, None] - risks[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def baseline_auc(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the test AUC of predicting the training retirement rate by licence status and age."""
    rates = test.join(
        train.groupby(BASELINE_GROUP_COLUMNS).label.mean().rename("rate"),
        on=BASELINE_GROUP_COLUMNS,
    ).rate
    return auc(test.label, rates.fillna(0))


@pytest.fixture(scope="module")
def inputs(spark, large_folder):
    traits = materialize(set_traits(Catalog.from_folder(spark, large_folder)))
    return traits, read_table(spark, large_folder, "set_lifecycle")


@pytest.fixture(scope="module")
def model_store(spark, tmp_path_factory):
    return TableStore(spark, str(tmp_path_factory.mktemp("model")))


@pytest.fixture(scope="module")
def trained(inputs, model_store):
    return RiskModelTrainer(*inputs, model_store).train()


@pytest.fixture(scope="module")
def scored(trained) -> pd.DataFrame:
    return with_risk(trained.examples, trained.model).toPandas()


@pytest.fixture(scope="module")
def baseline(scored) -> float:
    return baseline_auc(scored[scored.split == "train"], scored[scored.split == "test"])


def test_examples_are_labelled_sets_with_a_profile(trained, large_folder):
    expected_sql = f"""FROM ({retirement_sql.LABELLED_SETS})
        SEMI JOIN ({metrics_sql.SET_PROFILE}) USING (set_num)"""
    examples = trained.examples.select("set_num", *BASELINE_GROUP_COLUMNS, "label")
    assert_same_rows(examples, run_sql(large_folder, expected_sql))


def test_split_holds_out_20_percent_per_stratum_and_balances_folds(scored):
    for _, stratum in scored.groupby(["ip_dependent", "label"]):
        assert (stratum.split == "test").sum() == len(stratum) // 5
        assert np.ptp(stratum.fold.value_counts()) <= 1
    assert scored[scored.split == "test"].fold.isna().all()
    assert auc(scored.split == "test", scored.set_num.rank()) == pytest.approx(
        0.5, abs=0.04
    )


def test_split_is_independent_of_partitioning_and_row_order(trained):
    shuffled = (
        trained.examples.drop("split", "fold")
        .repartition(7)
        .sortWithinPartitions(rand(1))
    )
    assert_same_rows(stratified_split(shuffled), trained.examples)


def test_auc_is_exact_with_ties_and_nearly_equal_risks(spark):
    rng = np.random.default_rng(4)
    predictions = pd.DataFrame(
        {
            "group": rng.integers(0, 2, 3_000),
            "label": rng.integers(0, 2, 3_000),
            "risk": rng.integers(0, 5, 3_000) / 5 + rng.integers(0, 9, 3_000) * 1e-12,
        }
    )
    actual = compute_group_metrics(
        spark.createDataFrame(predictions), ["group"]
    ).select("group", "auc")
    assert_same_rows(
        actual,
        [(g, float(auc(r.label, r.risk))) for g, r in predictions.groupby("group")],
    )


def test_holdout_auc_meets_baseline_and_metrics_match_reference(
    trained, scored, baseline
):
    test = scored[scored.split == "test"]
    assert auc(test.label, test.risk) >= baseline - 0.03

    def compute_expected_metrics(name, pdf):
        high_risk = pdf.risk >= 0.5
        retired = pdf.label == 1
        outcomes = [
            high_risk & retired,
            high_risk & ~retired,
            ~high_risk & ~retired,
            ~high_risk & retired,
        ]
        confusion_counts = [int(outcome.sum()) for outcome in outcomes]
        return (
            name,
            len(pdf),
            int(retired.sum()),
            float(auc(pdf.label, pdf.risk)),
            *confusion_counts,
        )

    licensed = test.ip_dependent
    strata = {"all": test, "licensed": test[licensed], "original": test[~licensed]}
    assert_same_rows(
        trained.evaluation,
        [compute_expected_metrics(*stratum) for stratum in strata.items()],
    )


def test_calibration_accepts_trained_model_and_detects_halved_risks(trained):
    holdout = with_risk(get_holdout_set(trained.examples), trained.model)
    bins = compute_calibration(holdout).toPandas()
    assert bins.set_count.sum() == holdout.count()
    assert (bins.mean_risk - bins.risk_from).between(0, 0.1).all()
    assert bins.z_score.abs().max() < 3
    assert (
        compute_calibration(holdout.withColumn("risk", col("risk") / 2))
        .toPandas()
        .z_score.max()
        > 5
    )


def test_reloaded_model_gives_same_predictions_and_run_is_logged(trained, model_store):
    registry = ModelRegistry(model_store)
    reloaded = with_risk(trained.examples, registry.load(RISK_MODEL))
    assert_same_rows(reloaded, with_risk(trained.examples, trained.model))
    [run] = registry.runs().collect()
    assert run.parameters["training_day"] == "2024-01-01"
    assert (
        run.metrics["all_auc"]
        == trained.evaluation.where("stratum = 'all'").first().auc
    )


def test_age_and_licence_are_the_most_important_features(inputs, trained, model_store):
    ranked = RiskModelTrainer(*inputs, model_store).rank_features(trained)
    ranking = ranked.sort("importance_rank").collect()
    assert [row.feature for row in ranking[:2]] == ["age_bin", "ip_dependent"]
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    logged_metrics = ModelRegistry(model_store).runs().first().metrics
    assert logged_metrics["importance_age_bin"] == ranking[0].importance


def test_sets_on_sale_get_calibrated_scores(inputs, scored, model_store, large_folder):
    stored = risk_scoring.write_scores(*inputs, model_store, RiskCalendar().scoring_day)
    expected_sql = f"""SELECT set_num, ip_dependent, age_bin FROM ({retirement_sql.RETIREMENT_FEATURES})
        SEMI JOIN ({retirement_sql.ON_SALE}) USING (set_num)"""
    assert_same_rows(
        stored.select("set_num", *BASELINE_GROUP_COLUMNS),
        run_sql(large_folder, expected_sql),
    )

    scores = stored.toPandas().sort_values(["risk", "set_num"], ascending=[False, True])
    assert list(scores.risk_rank) == list(range(1, len(scores) + 1))
    group_stats = (
        scores.groupby(BASELINE_GROUP_COLUMNS)
        .risk.agg(["mean", "size"])
        .join(
            scored.groupby(BASELINE_GROUP_COLUMNS).label.agg(
                rate="mean", examples="size"
            )
        )
    )
    large_groups = group_stats[
        (group_stats["size"] >= 300) & (group_stats.examples >= 300)
    ]
    assert (
        len(large_groups) >= 4
        and (large_groups["mean"] - large_groups.rate).abs().max() < 0.05
    )

    def summarize_risks(risks):
        return (
            len(risks),
            float(risks.sum()),
            float(risks.mean()),
            int((risks >= 0.5).sum()),
        )

    dimensions = {"theme": "theme_id", "segment": "segment", "age": "age_bin"}
    assert_same_rows(
        risk_scoring.write_report(stored, model_store),
        [
            (name, str(bucket), bool(licensed), *summarize_risks(risks))
            for name, column in dimensions.items()
            for (bucket, licensed), risks in scores.groupby(
                [column, "ip_dependent"]
            ).risk
        ],
    )


def test_large_segments_get_dedicated_models(inputs, store, baseline):
    result = RiskModelTrainer(*inputs, store).train_per_segment().toPandas()
    assert result.set_num.is_unique
    for _, group in result.groupby(["ip_dependent", "segment"]):
        has_enough_examples = min(group.label.sum(), (1 - group.label).sum()) >= 20
        assert set(group.own_model) == {has_enough_examples}
    test = result[result.split == "test"]
    assert auc(test.label, test.risk) >= baseline - 0.05
    saved_models = {run.model for run in ModelRegistry(store).runs().collect()}
    assert saved_models == {
        f"{RISK_MODEL}_{name}" for name in {*result.model, "pooled"}
    }


def test_tuning_selects_best_candidate(inputs, store, scored, baseline):
    trials = RiskModelTrainer(*inputs, store).tune().toPandas()
    assert list(trials.candidate) == [1, 2, 3, 4, 5, 6] and trials.settings.is_unique
    assert set(trials.train_sets) == {(scored.split == "train").sum()}
    assert list(trials.chosen) == list(trials.index == trials.mean_auc.idxmax())
    assert list(trials.chosen) == list(trials.test_auc.notna())
    assert trials.test_auc.max() >= baseline - 0.03
    assert ModelRegistry(store).runs().count() == 7


def test_selects_first_candidate_when_scores_are_tied_or_missing():
    assert select_best_candidate([0.6, 0.7, 0.7]) == 1
    assert select_best_candidate([None, None]) == 0


def test_interaction_model_matches_newtons_method(inputs, store, scored):
    licensed = scored.ip_dependent * 1.0
    metrics = {
        "complexity": np.log1p(scored.set_complexity_score),
        "density": scored.figure_density,
        "transparent": scored.transparent_ratio,
    }
    terms = pd.DataFrame(
        {"intercept": 1.0, "licensed": licensed, **metrics}
        | {f"licensed_{name}": licensed * values for name, values in metrics.items()}
        | {f"age_{label}": (scored.age_bin == label) * 1.0 for label in AGE_BINS[1:]}
    )
    x, weights = terms.to_numpy(), np.zeros(13)
    penalty = np.diag([0] + [0.001] * 12)
    for _ in range(25):
        risk = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (risk - scored.label) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            (x.T * risk * (1 - risk)) @ x / len(x) + penalty, gradient
        )

    fitted = RiskModelTrainer(*inputs, store).train_interaction_model().collect()
    coefficients = {row.term: row.coefficient for row in fitted}
    assert coefficients == pytest.approx(dict(zip(terms, weights)), abs=0.005)
    assert {row.examples for row in fitted} == {len(scored)}


def test_lifetime_model_recovers_simulated_effect_despite_censoring(spark):
    rng = np.random.default_rng(7)
    sets = pd.DataFrame(
        {
            "ip_dependent": rng.random(6_000) < 0.3,
            "set_complexity_score": rng.random(6_000),
            "figure_density": 0.0,
            "transparent_ratio": rng.integers(0, 2, 6_000) / 2,
        }
    )
    months = rng.weibull(2.5, 6_000) * np.where(sets.transparent_ratio > 0, 30, 60)
    sets = sets.assign(
        duration_months=np.minimum(months, 50).round(), censored=months > 50
    )
    durations = spark.createDataFrame(sets)
    lifetimes = with_median_lifetime(
        durations, fit_lifetime_model(durations)
    ).toPandas()
    opaque, transparent = lifetimes.groupby("transparent_ratio").median_months.mean()
    assert opaque / transparent == pytest.approx(2, rel=0.05)


@pytest.mark.parametrize("absurd_share", [0, 0.01])
def test_predicted_lifetimes_match_kaplan_meier_median(inputs, store, absurd_share):
    traits, history = inputs
    released_on = when(rand(8) < absurd_share, date(1600, 1, 1)).otherwise(
        col("released_on")
    )
    trainer = RiskModelTrainer(
        traits, history.withColumn("released_on", released_on), store
    )
    lifetimes = trainer.train_lifetime_model().toPandas()
    for _, group in lifetimes.groupby("ip_dependent"):
        survival_prob, month = 1.0, -1
        while survival_prob > 0.5:
            month += 1
            at_risk = group[group.duration_months >= month]
            survival_prob *= (
                1 - ((at_risk.duration_months == month) & ~at_risk.censored).mean()
            )
        assert group.median_months.median() == pytest.approx(month, rel=0.1)


def test_backtest_trains_only_on_completed_label_horizons(inputs, large_folder):
    sets_sql = f"FROM ({metrics_sql.SET_PROFILE}) JOIN ({retirement_sql.LIFESPANS}) USING (set_num)"
    lifespans = run_sql(large_folder, sets_sql).to_pandas(date_as_object=False)

    def build_examples(year):
        as_of_date = f"{year}-01-01"
        on_sale = lifespans[
            (lifespans.released_on <= as_of_date)
            & ~(lifespans.retired_on <= as_of_date)
        ]
        bins = np.digitize((year - on_sale.year).fillna(-1), [0, 2, 4, 6, 11])
        return on_sale.assign(
            age_bin=bins, label=(on_sale.retired_on <= f"{year + 1}-07-01") * 1
        )

    yearly_results = backtest(*inputs).sort("test_year").collect()
    assert [row.test_year for row in yearly_results] == [2021, 2022, 2023, 2024]
    for row in yearly_results:
        train = build_examples(row.test_year - 2)
        test = build_examples(row.test_year)
        assert row[1:4] == (len(train), len(test), test.label.sum())
        assert row.auc >= baseline_auc(train, test) - 0.03
        assert row.mean_risk == pytest.approx(test.label.mean(), abs=0.05)


def test_model_trained_on_empty_data_predicts_a_constant(trained):
    model = fit_classifier(trained.examples.limit(0))
    assert_same_rows(
        with_risk(trained.examples, model).select("risk").distinct(), [(0.5,)]
    )
    assert feature_importances(trained.examples, model) == dict.fromkeys(FEATURES, 0.0)


def test_scoring_works_in_session_with_observed_metrics(spark, trained):
    spark.range(1).observe(Observation(), count("*")).collect()
    model = fit_classifier(trained.examples.limit(50))
    assert with_risk(trained.examples, model).where("risk BETWEEN 0 AND 1").count() > 0
