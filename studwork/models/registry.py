"""Registry of saved models and their run metadata, stored alongside the other job outputs."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    max_by,
    struct,
    when,
)

from studwork.sources import files
from studwork.sources.store import TableStore

_ENTRY_SCHEMA = (
    "model string, run_id string, recorded_at timestamp,"
    " name string, parameter string, metric double"
)


class ModelRegistry:
    """Stores every run of a named model. Loading by name returns the latest run's model."""

    def __init__(self, store: TableStore):
        self._runs = store.section("models")

    def save(
        self,
        name: str,
        model: PipelineModel | None,
        parameters: Mapping[str, Any],
        metrics: Mapping[str, float | None] | None = None,
    ) -> None:
        """Record a run. If ``model`` is None, only its parameters and metrics are saved."""

        def write_run(run_dir: str) -> None:
            if model is not None:
                model.save(f"{run_dir}/model")
            self._log(name, run_dir, parameters, metrics or {})

        self._runs.save(name, write_run)

    def add_metrics(self, name: str, metrics: Mapping[str, float | None]) -> None:
        """Log additional metrics to the latest run."""
        self._log(name, self._runs.location(name), {}, metrics)

    def load(self, name: str) -> PipelineModel:
        """Load the model from the latest run."""
        return PipelineModel.load(f"{self._runs.location(name)}/model")

    def runs(self) -> DataFrame:
        """Return one row per recorded run, with maps of its ``parameters`` and ``metrics``."""
        log_glob = f"{files.escape_glob(self._runs.root)}/*/*/log-*.json"
        entries = self._runs.spark.read.schema(_ENTRY_SCHEMA).json(log_glob)

        def collect_as_map(value_col: str) -> Column:
            entry = when(col(value_col).isNotNull(), struct("name", value_col))
            return map_from_entries(collect_list(entry)).alias(f"{value_col}s")

        return (
            entries.groupBy("model", "run_id", "name")
            .agg(
                F.min("recorded_at").alias("recorded_at"),
                F.max("parameter").alias("parameter"),
                max_by("metric", "recorded_at").alias("metric"),
            )
            .groupBy("model", "run_id")
            .agg(
                F.min("recorded_at").alias("recorded_at"),
                collect_as_map("parameter"),
                collect_as_map("metric"),
            )
        )

    def _log(
        self, name: str, run_dir: str, parameters: Mapping, metrics: Mapping
    ) -> None:
        run_metadata = {
            "model": name,
            "run_id": run_dir.rpartition("=")[2],
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        entries = [
            {"name": key, "parameter": str(value)} for key, value in parameters.items()
        ]
        entries += [{"name": key, "metric": value} for key, value in metrics.items()]
        json_lines = "".join(
            json.dumps(run_metadata | entry) + "\n" for entry in entries
        )
        files.write_text(
            self._runs.spark, f"{run_dir}/log-{uuid4().hex}.json", json_lines
        )
