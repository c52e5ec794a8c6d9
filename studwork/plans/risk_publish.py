"""Publish feature, score and report tables for analysts from the CSV landing folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from studwork.models.evaluation import summarize_risk
from studwork.operators.features import FEATURES, with_age_bin
from studwork.operators.metrics import set_traits
from studwork.parameters import LICENSED_THEME_IDS, RiskCalendar
from studwork.plans import layered_ingest, semantic_layer
from studwork.plans.catalog_load import read_landing
from studwork.plans.risk_scoring import FEATURE_TABLE, ranked_scores
from studwork.plans.risk_training import RiskModelTrainer
from studwork.session import run_concurrently
from studwork.sources import files
from studwork.sources.catalog import Catalog
from studwork.sources.database import Database
from studwork.sources.schemas import CATALOG_TABLES
from studwork.sources.scratch import materialize, scratch_scope
from studwork.sources.store import TableStore

SCORE_TABLE = "set_retirement_scores"
REPORT_TABLE = "set_retirement_report"

_INGESTED_FILES = "ingested_files"


def publish_from_landing(
    spark: SparkSession,
    landing_folder: str,
    history: DataFrame,
    database_name: str,
    location: str | None = None,
    days: RiskCalendar = RiskCalendar(),
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
) -> Database:
    """Ingest the CSV files, publish the clean catalog and metric views, then run ``publish_risk``.

    Every step overwrites its tables, so an interrupted run is safe to rerun. Ingestion is skipped
    if the files are unchanged since they were last ingested.
    """
    working_store = get_working_store(Database(spark, database_name, location))
    ingest_landing(working_store, landing_folder)
    clean_tables = {
        table: layered_ingest.read_clean(working_store, table)
        for table in CATALOG_TABLES
    }
    database = semantic_layer.publish(
        spark, clean_tables, database_name, location, licensed_ids
    )
    publish_risk(database, history, days, licensed_ids)
    return database


def get_working_store(database: Database) -> TableStore:
    """Return the store for a database's raw layer, quarantine, examples and models."""
    return database.section("work")


def ingest_landing(store: TableStore, landing_folder: str) -> None:
    """Ingest the CSV files, unless their fingerprint matches that of the last ingest."""
    spark = store.spark
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    landing_files = reader.load(files.escape_glob(landing_folder))
    file_hash = xxhash64("path", "length", "modificationTime")
    fingerprint = str(landing_files.agg(bit_xor(file_hash)).first()[0])
    if store.read_note(_INGESTED_FILES) != fingerprint:
        store.write_note(_INGESTED_FILES, "unfinished")
        with scratch_scope(spark):
            layered_ingest.ingest(read_landing(spark, landing_folder), store)
        store.write_note(_INGESTED_FILES, fingerprint)


def publish_risk(
    database: Database,
    history: DataFrame,
    days: RiskCalendar = RiskCalendar(),
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
) -> None:
    """Train on a loaded database and publish feature, score and report tables with descriptions."""
    spark = database.spark
    working_store = get_working_store(database)
    scoring_day = days.scoring_day
    with scratch_scope(spark):
        traits = materialize(
            set_traits(Catalog.from_tables(database.read, licensed_ids))
        )
        features = with_age_bin(traits, scoring_day.year).select(
            "set_num", "theme_id", *FEATURES
        )
        run_concurrently(
            spark,
            lambda: semantic_layer.write_with_descriptions(
                database, FEATURE_TABLE, features
            ),
            RiskModelTrainer(traits, history, working_store, days).train,
        )
        scores = ranked_scores(traits, history, working_store, scoring_day)
        scores = semantic_layer.write_with_descriptions(database, SCORE_TABLE, scores)
        semantic_layer.write_with_descriptions(
            database, REPORT_TABLE, summarize_risk(scores)
        )


def build_set_outlook(database: Database) -> DataFrame:
    """Join each set's features to its risk (if on sale) and theme risk, reading tables by name."""
    scores = database.table(SCORE_TABLE).select("set_num", "risk", "risk_rank")
    theme_risks = (
        database.table(REPORT_TABLE)
        .filter("dimension = 'theme'")
        .selectExpr(
            "try_cast(bucket AS bigint) AS theme_id",
            "set_count AS theme_sets",
            "mean_risk AS theme_mean_risk",
        )
    )
    return (
        database.table(FEATURE_TABLE)
        .join(scores, "set_num", "left")
        .join(theme_risks, "theme_id", "left")
        .withColumn("on_sale", col("risk_rank").isNotNull())
        .select(
            "set_num",
            "theme_id",
            *FEATURES,
            "on_sale",
            *scores.columns[1:],
            *theme_risks.columns[1:]
        )
    )
