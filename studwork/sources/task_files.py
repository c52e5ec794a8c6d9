"""Executor-side file I/O for formats that Spark has no writer for.

I/O goes through PyArrow, so paths must be on a mounted file system, HDFS, S3, Google Cloud Storage
or Azure.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from studwork.sources import files

BUFFER_BYTES = 1 << 20


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def write_atomically(
    file_system: FileSystem, path: str, chunks: Iterable[bytes]
) -> int:
    """Write chunks to a temporary file, rename it to ``path``, and return the chunk count.

    A retried task therefore replaces the entire file.
    """
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid4().hex}.open"
    chunk_count = 0
    file = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with file:
            for chunk in chunks:
                file.write(chunk)
                chunk_count += 1
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
    return chunk_count


def write_text_files(
    df: DataFrame, output_dir: str, path_col: Column | str, text_col: Column | str
) -> None:
    """Write each row's text as a UTF-8 file at ``path_col``, relative to an empty directory."""
    output_dir = files.empty_folder(df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_path(output_dir)
        for batch in batches:
            for path, content in zip(*batch.columns):
                write_atomically(file_system, f"{root}/{path}", [content.as_buffer()])
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = (
        df.select(path_col, text_col)
        .toDF("name", "text")
        .mapInArrow(write_partition, "files long")
    )
    file_counts_df.write.format("noop").mode("append").save()


def read_text_file(
    spark: SparkSession, input_dir: str, path_col: Column | str
) -> Column:
    """Read the UTF-8 file at each row's relative path, without listing the directory."""
    input_dir = files.qualify_path(spark, input_dir)

    def read_batch(paths: pa.Array) -> pa.Array:
        file_system, root = resolve_path(input_dir)

        def read_bytes(path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()

        return pa.array(list(map(read_bytes, paths.to_pylist())), pa.string())

    return arrow_udf(read_batch, "string")(path_col)
