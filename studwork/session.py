"""Spark session setup and helpers for running independent steps concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8

# Recordings and documents are wide rows. With the default Arrow batch size, an executor needs about
# 75 MB of additional off-heap memory per core.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

SETTINGS = {
    **ARROW_BATCH_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# For each session, one entry per open ``unsorted_writes`` block. The first restores the settings.
_unsorted_blocks: dict[SparkSession, list[ExitStack]] = {}
_unsorted_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("studwork").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session, including its settings, for queries that use an ``Observation``.

    Spark 4.1 cannot serialize a session that has used an ``Observation``, and a newly fitted model
    holds a reference to its session.
    """
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time.
    """
    for key, value in get_unset_defaults(spark, ARROW_BATCH_SETTINGS).items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Use concurrent output writers instead of sorting when a task writes to a few partitions.

    ``with`` blocks may overlap across threads; the last one to exit restores the settings.
    """
    with _unsorted_lock, ExitStack() as stack:
        if spark not in _unsorted_blocks:
            # A planned write reads the writer limit twice and fails if it decreased in between,
            # so planned writes are disabled first and restored last.
            for setting in (
                {"spark.sql.optimizer.plannedWrite.enabled": "false"},
                {"spark.sql.maxConcurrentOutputFileWriters": "8"},
            ):
                stack.enter_context(session_settings(spark, setting))
        _unsorted_blocks.setdefault(spark, []).append(stack.pop_all())
    try:
        yield
    finally:
        with _unsorted_lock:
            open_blocks = _unsorted_blocks[spark]
            if len(open_blocks) == 1:
                del _unsorted_blocks[spark]
            open_blocks.pop().close()


@contextmanager
def background_steps(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits steps to a thread pool, so small jobs can use idle capacity.

    Steps start in submission order, so a step can safely wait on any earlier one. Exiting the
    ``with`` block waits for all steps to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield lambda step, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step), *args
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently. All steps finish before the first failure is raised."""
    with background_steps(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``step`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(step, item) for item in items)))
    )
