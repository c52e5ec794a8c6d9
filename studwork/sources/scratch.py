"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss and gives Spark accurate size statistics, so a join
only broadcasts it if it is actually small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studwork.session import is_local
from studwork.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    return files.make_temporary_folder(spark, _shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, truncating their lineage.

    The data is kept until the enclosing ``scratch_scope`` exits, or else until application exit.
    """
    return _write_and_reload(_scoped_folder(rows.sparkSession), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside a ``with`` block when the block exits."""
    with files.temporary_folder(spark, _shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it materialized."""
    folder = _scoped_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(folder, build_df())


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, _shared_folder(spark)) as folder:
        yield _write_and_reload(folder, rows)


def _scoped_folder(spark: SparkSession) -> str:
    scope_root = _scope_folder.get()
    return f"{scope_root}/{uuid4().hex}" if scope_root else create_scratch_folder(spark)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
