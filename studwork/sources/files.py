"""File utilities built on the Hadoop FileSystem API, for any file system that Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving a relative path against the working directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def uri_to_path(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded file URI to a path."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, raising if it exists and is not empty."""
    if find(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder, in bytes."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str, max_bytes: int) -> str | None:
    """Read the first line of a plain or compressed UTF-8 file.

    Return None if there is no LF within the first ``max_bytes`` bytes.
    """
    _, hadoop_path = _resolve_path(spark, path)
    codec_streams = spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    stream = codec_streams.createInputStream(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        line, newline, _ = stream.readNBytes(max_bytes).partition(b"\n")
    finally:
        stream.close()
    return line.decode("utf-8-sig", "replace") if newline else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the path exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/studwork-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named folder under ``parent`` and delete it after the ``with`` block."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named folder that the caller created during this run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
