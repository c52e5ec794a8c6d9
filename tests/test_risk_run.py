"""Test the risk pipeline end to end, and every model query with insufficient training data."""

from datetime import date

import pytest

from studwork.cli import main
from studwork.models.registry import ModelRegistry
from studwork.operators.features import FEATURES
from studwork.parameters import RiskCalendar
from studwork.plans import layered_ingest, risk_publish, risk_scoring
from studwork.plans.risk_run import run_retirement_risk
from studwork.queries import models
from studwork.session import run_concurrently
from studwork.sources.csv_files import write_csv
from studwork.sources.database import Database, column_description
from studwork.sources.parquet import read_catalog_tables
from tests.helpers import assert_same_rows


def stop(*_):
    raise InterruptedError


def test_resumed_run_matches_uninterrupted_run(
    spark, sample_folder, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(risk_scoring, "write_scores", stop)
        run_retirement_risk(spark, sample_folder, store.root)
    with monkeypatch.context() as patch:
        patch.setattr(layered_ingest, "ingest", stop)
        top_df = run_retirement_risk(spark, sample_folder, store.root)

    assert [row.risk_rank for row in top_df.collect()] == list(range(1, 101))
    assert_same_rows(top_df, models.retirement_risk_run(spark, sample_folder))

    scores = store.read(risk_scoring.scores_table_name(RiskCalendar().scoring_day))
    expected_df = scores.sort(scores.risk.desc(), "set_num").limit(100)
    assert_same_rows(
        top_df.select("set_num", "risk"), expected_df.select("set_num", "risk")
    )
    assert scores.join(
        layered_ingest.read_clean(store, "brick_sets"), "set_num", "anti"
    ).isEmpty()
    assert store.exists(risk_scoring.FEATURE_TABLE) and store.exists(
        risk_scoring.REPORT_TABLE
    )

    with pytest.raises(ValueError, match="other arguments"):
        run_retirement_risk(
            spark, sample_folder, store.root, RiskCalendar(date(2023, 1, 1))
        )


def test_publish_risk_from_csv_resumes_and_writes_documented_tables(
    spark, sample_folder, tmp_path, monkeypatch
):
    for table, df in read_catalog_tables(spark, sample_folder).items():
        write_csv(df, str(tmp_path / table))
    command = [
        "publish-risk",
        "--from-landing",
        str(tmp_path),
        "--input",
        sample_folder,
    ]
    monkeypatch.setattr("studwork.cli.build_session", lambda: spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(risk_publish, "ranked_scores", stop)
        main([*command, "--database", "landed"])
    with monkeypatch.context() as patch:
        patch.setattr(layered_ingest, "ingest", stop)
        main([*command, "--database", "landed"])

    database = Database(spark, "landed")
    for suffix in ("features", "scores", "report"):
        table = database.describe(f"set_retirement_{suffix}")
        assert table.description and all(map(column_description, table.schema))
    outlook = risk_publish.build_set_outlook(database)
    columns = ["risk_rank", "set_num", *FEATURES]
    from_parquet = models.retirement_risk_run(spark, sample_folder)
    assert_same_rows(outlook.where("risk_rank <= 100")[columns], from_parquet[columns])
    on_sale = outlook.where("on_sale")
    scores_table = "landed.set_retirement_scores"
    assert_same_rows(
        on_sale.select("theme_id", "theme_sets", "theme_mean_risk").distinct(),
        spark.sql(
            f"SELECT theme_id, count(*), avg(risk) FROM {scores_table} GROUP BY theme_id"
        ),
    )
    assert (
        outlook.count()
        == outlook.select("set_num").distinct().count()
        > on_sale.count()
    )

    working_store = risk_publish.get_working_store(database)
    assert (
        working_store.read(layered_ingest.QUARANTINE_TABLE)
        .first()
        .source_file.endswith(".csv")
    )
    assert ModelRegistry(working_store).runs().first().metrics["all_auc"] > 0.5


@pytest.mark.parametrize(
    ("query", "rows_of_few", "rows_of_none"),
    [
        (models.stratified_split, 4, 0),
        (models.train_risk_model, 4, 0),
        (models.evaluate_risk_model, 3, 3),
        (models.feature_importance, 5, 5),
        (models.train_segment_models, 4, 0),
        (models.tune_risk_model, 6, 6),
        (models.train_interaction_model, 13, 13),
        (models.train_lifetime_model, 5, 0),
        (models.backtest_risk_model, 4, 4),
        (models.score_sets, 2, 0),
        (models.risk_report, 6, 0),
    ],
)
def test_model_queries_handle_small_and_empty_datasets(
    spark, awkward_folder, empty_folder, query, rows_of_few, rows_of_none
):
    from_small, from_empty = run_concurrently(
        spark,
        lambda: query(spark, awkward_folder).toPandas(),
        lambda: query(spark, empty_folder).toPandas(),
    )
    assert (len(from_small), len(from_empty)) == (rows_of_few, rows_of_none)
    if "risk" in from_small:
        assert from_small.risk.between(0, 1).all()
    if "median_months" in from_small:
        assert from_small.median_months.between(
            0, float("inf"), inclusive="neither"
        ).all()
