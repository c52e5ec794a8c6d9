"""Retirement history queries that do not require a fitted model."""

from pyspark.sql import DataFrame, SparkSession

from studwork.operators import features, lifecycle, metrics, survival
from studwork.parameters import RiskCalendar
from studwork.plans.risk_scoring import write_features
from studwork.queries.workspace import scratch_store
from studwork.sources.catalog import Catalog
from studwork.sources.parquet import read_table

_RISK_CALENDAR = RiskCalendar()


def set_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each set's age in the scoring year, and the age bin used by the models."""
    return features.set_ages(
        read_table(spark, folder, "brick_sets"), _RISK_CALENDAR.scoring_day.year
    )


def retirement_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets older than three years whose inventory was never revised."""
    catalog = Catalog.from_folder(spark, folder)
    return features.retirement_candidates(
        catalog["brick_sets"], catalog["inventories"], _RISK_CALENDAR.scoring_day.year
    )


def retirement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the feature table for the risk model."""
    set_features = metrics.set_traits(Catalog.from_folder(spark, folder))
    return write_features(
        set_features, scratch_store(spark), _RISK_CALENDAR.scoring_day.year
    )


def retirement_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each set on sale on the training date by whether it retired within 18 months."""
    return lifecycle.build_retirement_labels(read_table(spark, folder, "set_lifecycle"))


def licensed_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retirement rate ratio of licensed to original sets, overall and by age bin."""
    sets = metrics.sets_with_licence(Catalog.from_folder(spark, folder))
    return lifecycle.compute_licensed_uplift(
        sets, read_table(spark, folder, "set_lifecycle")
    )


def uplift_baseline_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a rule-based risk for each set on sale: its age bin's rate, times 1.3 if licensed."""
    sets = metrics.sets_with_licence(Catalog.from_folder(spark, folder))
    return lifecycle.compute_baseline_risks(
        sets, read_table(spark, folder, "set_lifecycle")
    )


def survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier curves over months since release, per licence status and segment."""
    return survival.kaplan_meier(
        _load_durations(spark, folder), ["ip_dependent", "segment"]
    )


def survival_segment_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run log-rank tests comparing licensed, collector and transparent-heavy sets with the rest."""
    flag_columns = ["ip_dependent", "is_collector", "is_transparent_heavy"]
    return survival.log_rank(_load_durations(spark, folder), flag_columns)


def _load_durations(spark: SparkSession, folder: str) -> DataFrame:
    segments = features.with_segments(
        metrics.set_traits(Catalog.from_folder(spark, folder))
    )
    history = read_table(spark, folder, "set_lifecycle")
    return survival.with_durations(segments, history, _RISK_CALENDAR.history_end)
