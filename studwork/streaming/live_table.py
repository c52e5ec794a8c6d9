"""A keyed merge-on-read table that a stream updates without a full rewrite per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from studwork.sources.scratch import scratch_scope
from studwork.sources.store import TableStore


class LiveTable:
    """A snapshot and a changelog of later batches, merged on read.

    The cost of writing a batch depends only on its size. Every ``snapshot_every`` batches, changes
    are compacted into a new snapshot to limit read amplification, and snapshots and changes older
    than the previous snapshot are cleaned up. ``merge`` takes a snapshot and its changes, and
    returns the updated table.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        snapshot_every: int = 50,
    ):
        self._store = store
        self._snapshots = f"{name}_snapshots"
        self._changes = f"{name}_changes"
        self._merge = merge
        self._snapshot_every = snapshot_every

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if not self._store.exists(self._snapshots):
            self._store.append(self._snapshots, initial_df, batch_id=0, merge=False)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch of changes. Replaying the same batch is idempotent."""
        self._store.append(self._changes, changes_df, batch_id, merge=False)
        batch_count = batch_id + 1
        if batch_count % self._snapshot_every == 0:
            with scratch_scope(self._store.spark):
                self._store.append(
                    self._snapshots, self.read(), batch_count, merge=False
                )
            for name in (self._snapshots, self._changes):
                self._store.release(name, below=batch_count - self._snapshot_every)

    def read(self) -> DataFrame:
        """Read the table with all changes applied. Snapshot n covers batch IDs less than n."""
        snapshot_id = max(self._store.commits(self._snapshots))
        snapshot_df = self._store.read(self._snapshots, snapshot_id)
        if max(self._store.commits(self._changes), default=-1) < snapshot_id:
            return snapshot_df
        return self._merge(
            snapshot_df, self._store.read_appended(self._changes, after=snapshot_id - 1)
        )
