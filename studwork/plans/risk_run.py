"""The end-to-end retirement risk pipeline, from the raw catalog to the highest-risk sets."""

import hashlib
from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from studwork.operators.metrics import set_traits
from studwork.parameters import LICENSED_THEME_IDS, RiskCalendar
from studwork.plans import layered_ingest, risk_scoring
from studwork.plans.risk_training import RiskModelTrainer
from studwork.session import run_concurrently
from studwork.sources import files
from studwork.sources.parquet import read_catalog_tables, read_table
from studwork.sources.scratch import scratch_scope
from studwork.sources.store import TableStore


def run_retirement_risk(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    days: RiskCalendar = RiskCalendar(),
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
    k: int = 100,
) -> DataFrame:
    """Clean the catalog, build features, train, score and report; return the ``k`` riskiest sets.

    Each output folder belongs to one run. Rerunning with the same arguments skips completed steps
    and resumes from the incomplete one. New data requires a new output folder.
    """
    store = TableStore(spark, output_folder)
    progress = _ProgressTracker(
        store, arguments=repr((input_folder, days, sorted(licensed_ids)))
    )
    history = read_table(spark, input_folder, "set_lifecycle")
    catalog = layered_ingest.read_clean_catalog(store, licensed_ids)
    get_traits = cache(lambda: set_traits(catalog))
    scoring_day = days.scoring_day

    def clean() -> None:
        layered_ingest.ingest(read_catalog_tables(spark, input_folder), store)

    def train() -> None:
        write_features = partial(
            risk_scoring.write_features, get_traits(), store, scoring_day.year
        )
        run_concurrently(
            spark,
            write_features,
            RiskModelTrainer(get_traits(), history, store, days).train,
        )

    with scratch_scope(spark):
        progress.run("clean", clean)
        progress.run("train", train)
        progress.run(
            "score",
            lambda: risk_scoring.write_scores(
                get_traits(), history, store, scoring_day
            ),
        )
    scores = store.read(risk_scoring.scores_table_name(scoring_day))
    progress.run("report", lambda: risk_scoring.write_report(scores, store))
    return risk_scoring.get_highest_risk_sets(scores, catalog["brick_sets"], k)


class _ProgressTracker:
    """Tracks a run's arguments and completed steps using marker files."""

    def __init__(self, store: TableStore, arguments: str):
        self._spark = store.spark
        self._folder = f"{store.root}/progress"
        start_marker = f"started-{hashlib.sha256(arguments.encode()).hexdigest()}"
        if not self._has("started-*"):
            files.write_text(self._spark, f"{self._folder}/{start_marker}", arguments)
        elif not self._has(start_marker):
            raise ValueError(
                f"{store.root} holds a run with other arguments; use a new folder"
            )

    def run(self, step: str, action: Callable[[], object]) -> None:
        if not self._has(f"finished-{step}"):
            action()
            files.write_text(self._spark, f"{self._folder}/finished-{step}", "")

    def _has(self, marker: str) -> bool:
        return bool(files.find(self._spark, self._folder, marker))
