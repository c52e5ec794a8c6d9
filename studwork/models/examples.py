"""Labelled examples, with a deterministic train/test split and cross-validation folds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from studwork.operators.features import retirement_features
from studwork.operators.lifecycle import build_retirement_labels
from studwork.operators.ranking import with_row_numbers
from studwork.operators.sizing import with_peer_join_hint
from studwork.parameters import RiskCalendar

NUM_FOLDS = 3


def build_labelled_examples(
    traits: DataFrame, history: DataFrame, calendar: RiskCalendar
) -> DataFrame:
    """Return features and ``label`` for sets on sale on the training day, with age as of that day.

    Inventories are undated, so features other than age use current, not point-in-time, values.
    """
    labels = with_peer_join_hint(
        build_retirement_labels(history, calendar).select("set_num", "label")
    )
    return retirement_features(traits, calendar.training_day.year).join(
        labels, "set_num"
    )


def stratified_split(
    examples: DataFrame, test_one_in: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``split``, holding out an exact fraction of each licence status and label as ``test``.

    Sets are ordered by a hash of ``set_num``, so the split does not depend on partitioning or row
    order. The ``train`` rows are assigned round-robin to a ``fold`` for cross-validation.
    """
    set_hash = xxhash64("set_num", lit(seed))
    ranked = with_row_numbers(
        examples, [set_hash, "set_num"], within=["ip_dependent", "label"]
    )
    is_test = col("row_no") * test_one_in <= col("group_rows")
    return ranked.select(
        *examples.columns,
        when(is_test, "test").otherwise("train").alias("split"),
        when(~is_test, (col("row_no") % NUM_FOLDS).cast("int")).alias("fold"),
    )


def get_training_set(examples: DataFrame) -> DataFrame:
    """Return the examples in the training split."""
    return examples.filter("split = 'train'")


def get_holdout_set(examples: DataFrame) -> DataFrame:
    """Return the examples held out for final model evaluation."""
    return examples.filter("split = 'test'")
