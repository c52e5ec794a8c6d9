"""Rescore a set's retirement risk whenever the supplier delivers its parts list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from studwork.functions.aggregates import alias_expressions
from studwork.models.classifier import with_risk
from studwork.models.registry import ModelRegistry
from studwork.operators import feed, inventory, metrics
from studwork.operators.features import NUMERIC_FEATURES, with_age_bin
from studwork.plans.risk_training import RISK_MODEL
from studwork.session import run_concurrently
from studwork.sources.catalog import Catalog
from studwork.sources.scratch import materialize, staged
from studwork.sources.store import TableStore
from studwork.streaming.feed import new_part_records
from studwork.streaming.runner import start_stream

_SCORES_TABLE = "delivery_scores"
_SCORE_SCHEMA = (
    "file_id bigint, inventory_id bigint, set_num string, set_complexity_score double,"
    " figure_density double, transparent_ratio double, risk double"
)


def start_delivery_scoring(
    files_df: DataFrame,
    catalog: Catalog,
    set_features_df: DataFrame,
    store: TableStore,
    as_of_year: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming parts lists for current inventories with the saved model and append results.

    Incoming lines replace the set's existing lines when computing features. Mean theme size,
    minifigures, licence status and age come from ``set_features_df``, read once at stream startup.
    """
    current_inventories_df = inventory.get_current_inventories(catalog["inventories"])
    static_features_df = (
        with_age_bin(set_features_df, as_of_year)
        .drop(*NUMERIC_FEATURES)
        .join(current_inventories_df, "set_num")
    )
    model, set_lookup_df = run_concurrently(
        store.spark,
        lambda: ModelRegistry(store).load(RISK_MODEL),
        lambda: materialize(static_features_df),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as new_lines_df:
            features_df = _build_delivery_features(
                set_lookup_df, new_lines_df, catalog["colors"]
            )
            scores_df = with_risk(features_df, model).select(
                "file_id", "inventory_id", "set_num", *NUMERIC_FEATURES, "risk"
            )
            store.append(_SCORES_TABLE, scores_df, batch_id)

    accepted_df = feed.get_accepted_records(
        new_part_records(files_df), "inventory_parts"
    )
    lines_df = inventory.exclude_spares(accepted_df).select(
        "file_id", "inventory_id", "color_id"
    )
    return start_stream(_SCORES_TABLE, lines_df, store, write_batch, interval)


def read_delivery_scores(store: TableStore) -> DataFrame:
    """Read all stored scores, with one row per supplier file and inventory."""
    return store.read_appended(_SCORES_TABLE, _SCORE_SCHEMA)


def _build_delivery_features(
    set_lookup_df: DataFrame, lines_df: DataFrame, colors_df: DataFrame
) -> DataFrame:
    """Compute features per file and inventory, treating those lines as the complete parts list."""
    inventory_stats_df = (
        inventory.with_transparency(lines_df, colors_df)
        .groupBy("file_id", "inventory_id")
        .agg(
            count("*").alias("non_spare_parts"),
            count_distinct("color_id").alias("unique_colors"),
            *alias_expressions(inventory.transparency_counts()),
        )
    )
    return inventory_stats_df.join(set_lookup_df, "inventory_id").withColumns(
        {
            "set_complexity_score": metrics.complexity(),
            "figure_density": metrics.figure_density_expr(),
            "transparent_ratio": metrics.transparent_ratio_expr(),
        }
    )
