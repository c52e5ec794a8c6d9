"""Arrow UDF wrapper for logic that has no built-in Spark function."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_BATCH = 256


def apply_arrow_udf(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values, transferring them to Python in Arrow batches."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), _ROWS_PER_BATCH):
            values = (
                array.slice(start, _ROWS_PER_BATCH).to_pylist() for array in arrays
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, data_type)(*columns)
