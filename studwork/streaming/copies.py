"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RECENT_KEYS = 10_000


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer ``key``, however late duplicates arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. To avoid this skew, each task first drops rows with recently seen keys.
    """

    def drop_recent_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recent_keys = np.empty(0, np.int64)
        for batch in batches:
            keys, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            is_new = ~np.isin(keys, recent_keys)
            recent_keys = np.concatenate([recent_keys, keys[is_new]])[-RECENT_KEYS:]
            yield batch.take(first_indices[is_new])

    return df.mapInArrow(drop_recent_duplicates, df.schema).dropDuplicates([key])
