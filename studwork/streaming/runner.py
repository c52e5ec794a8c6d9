"""Start checkpointed streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studwork.session import is_local, get_unset_defaults, session_settings
from studwork.sources.scratch import scratch_scope
from studwork.sources.store import TableStore

# State grows with the input, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must start one at a time.
_START_LOCK = Lock()


def start_stream(
    name: str,
    df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query, with its checkpoint in the store.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it
    processes all available data and terminates. After a failure, the last batch is replayed with
    the same batch ID, so ``write_batch`` must be idempotent.

    Evaluating a batch commits its state, which must happen exactly once. Anything other than a
    single plain write must therefore read from ``staged(batch_df)``: multiple writes would
    recompute the batch, and a join with an empty DataFrame might skip it entirely. Caching is not
    enough, since a self-join can miss the cache.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable AQE, but batch processing needs it to handle skew.
        spark = batch_df.sparkSession
        with session_settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_scope(spark):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _START_LOCK, session_settings(
        df.sparkSession, _state_settings(df.sparkSession)
    ):
        return writer.start()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state configs. Local mode does not need 200 state partitions."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return get_unset_defaults(spark, defaults)
