"""Build the feature table, risk scores for sets on sale, and the risk report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from studwork.models.classifier import with_risk
from studwork.models.evaluation import summarize_risk
from studwork.models.registry import ModelRegistry
from studwork.operators.features import (
    FEATURES,
    retirement_features,
    with_age_bin,
    with_segments,
)
from studwork.operators.lifecycle import on_sale
from studwork.operators.ranking import with_row_numbers
from studwork.operators.sizing import with_peer_join_hint
from studwork.plans.risk_training import RISK_MODEL
from studwork.sources.scratch import scratch_scope
from studwork.sources.store import TableStore

FEATURE_TABLE = "set_retirement_features"
REPORT_TABLE = "risk_report"


def scores_table_name(scoring_day: date) -> str:
    """Return the name of the scores table for the given day."""
    return f"risk_scores_{scoring_day:%Y%m%d}"


def write_features(traits: DataFrame, store: TableStore, as_of_year: int) -> DataFrame:
    """Overwrite the feature table with one row per profiled set, whether on sale or not."""
    return store.replace(FEATURE_TABLE, retirement_features(traits, as_of_year))


def ranked_scores(
    traits: DataFrame, history: DataFrame, store: TableStore, scoring_day: date
) -> DataFrame:
    """Score and rank the sets on sale on ``scoring_day`` using the store's saved model.

    ``risk_rank`` orders by descending risk, with ties broken by ascending set number.
    """
    model = ModelRegistry(store).load(RISK_MODEL)
    sets_on_sale = (
        with_segments(with_age_bin(traits, scoring_day.year))
        .join(with_peer_join_hint(on_sale(history, scoring_day)), "set_num", "semi")
        .select("set_num", "theme_id", "segment", *FEATURES)
    )
    ranked_df = with_row_numbers(
        with_risk(sets_on_sale, model), [desc("risk"), "set_num"]
    )
    return ranked_df.withColumnRenamed("row_no", "risk_rank").drop("group_rows")


def write_scores(
    traits: DataFrame, history: DataFrame, store: TableStore, scoring_day: date
) -> DataFrame:
    """Overwrite the given day's scores table with the output of ``ranked_scores``."""
    with scratch_scope(store.spark):
        return store.replace(
            scores_table_name(scoring_day),
            ranked_scores(traits, history, store, scoring_day),
        )


def write_report(scores: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the report table used by the risk dashboard."""
    return store.replace(REPORT_TABLE, summarize_risk(scores))


def get_highest_risk_sets(scores: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-risk sets with their names and features."""
    return (
        scores.filter(col("risk_rank") <= k)
        .limit(k)
        .join(sets.select("set_num", "name"), "set_num")
        .select(col("risk_rank").cast("int"), "set_num", "name", *FEATURES, "risk")
        .orderBy("risk_rank")
    )
