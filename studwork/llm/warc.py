"""Write web pages as deduplicated WARC archives, and read archives in parallel splits.

Tasks open the files through PyArrow, so the folder must be on a mounted file system, HDFS, S3,
Google Cloud Storage or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from studwork.llm.columns import CHUNK_BYTES, chunk_texts
from studwork.llm.groups import join_groups, compute_salt
from studwork.llm.warc_format import (
    BLANK_LINE,
    ArchiveReader,
    GzipMember,
    encode_record,
    parse_fields,
    sha1_base32,
    parse_int64,
)
from studwork.sources import files
from studwork.sources.scratch import materialize
from studwork.sources.task_files import BUFFER_BYTES, resolve_path, write_atomically

SPLIT_BYTES_BOUNDS = (256 << 10, 128 << 20)
COMPRESSION_LEVEL = 4
DAMAGED = "damaged"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record_id": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def mark_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return one row per page: page_id, url, payload and, for revisits, refers_to, refers_to_url.

    The payload is ``html`` in UTF-8, or empty if that is null. Duplicate payloads of at least
    ``min_payload_bytes`` refer to their group's smallest page_id, except in rows with that id. A
    page with a null id can be a revisit but never an original. Payloads are never truncated,
    duplicate rows are kept, and empty input gives empty output. All other columns are dropped.

    Only digests are grouped. Payloads are shuffled only if there are too many duplicate groups to
    broadcast, in which case the join is salted to spread large groups across tasks.
    """
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    is_large = length("payload") >= min_payload_bytes
    content_hash = when(is_large, unhex(sha2("payload", 256)))
    records = records.withColumn("content", content_hash)
    salt = compute_salt("page_id", "url")
    original_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals = (
        records.where(is_large)
        .groupBy("content")
        .agg(
            original_page.alias("first"),
            count("*").alias("n"),
            collect_set(salt).alias("lanes"),
        )
        .where("n > 1")
        .selectExpr("content", "lanes", "first.page_id AS id", "first.url AS at")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("id"))
    return join_groups(records, originals, "content", salt, "left").select(
        "page_id",
        "url",
        "payload",
        when(is_revisit, col("id")).alias("refers_to"),
        when(is_revisit, col("at")).alias("refers_to_url"),
    )


def write_archives(
    records: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write ``mark_revisits`` output to an empty folder; return file paths and record counts.

    Each partition is written atomically as one archive; a retried task overwrites the whole file.
    A ``_SUCCESS`` marker is written on completion, even for empty input. Spaces and control
    characters in URLs are percent-encoded, and a missing URL becomes ``about:blank``.
    """
    spark = records.sparkSession
    folder = files.empty_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page(page, date, level)
            for batch in batches
            for chunk in chunk_texts(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        if first_member := next(members, None):
            path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            record_count = write_atomically(
                *resolve_path(path), chain([first_member], members)
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest = materialize(
        records.mapInArrow(write_partition, "path string, records long")
    )
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return manifest


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read a folder's ``.warc.gz`` files into one ``RECORDS_SCHEMA`` row per record.

    Files are read in splits of ``split_bytes``, sized by default to use all cores; no index is
    needed. Payloads are returned as stored, with their computed size and SHA-1. Revisit records
    have no payload, so their size and digest come from their headers.

    Corrupt data fails the read with the file path and offset. With ``strict=False`` it becomes a
    row of type ``damaged``, and reading resumes after it.
    """
    archives = materialize(
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(files.escape_glob(folder))
        .select("path", "length")
        .where("length > 0")
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 1
    min_bytes, max_bytes = SPLIT_BYTES_BOUNDS
    step = split_bytes or min(
        max_bytes,
        max(min_bytes, ceil(total_bytes / spark.sparkContext.defaultParallelism)),
    )
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(step)))
    splits = archives.withColumn("start", start_offsets)
    splits = splits.repartitionByRange(ceil(total_bytes / step), "path", "start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            yield from _read_range(path, size, start, min(start + step, size), strict)

    return splits.mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def _encode_page(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = sha1_base32(payload)

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = HTTP_HEADER % len(payload) + BLANK_LINE
    if original_id is None:
        return encode_record(fields, http_header + payload, level)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id, page["refers_to_url"]),
        "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return encode_record(fields, http_header, level)


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_range(
    path: str, size: int, start: int, end: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    file_system, location = resolve_path(path)
    with io.BufferedReader(file_system.open_input_file(location), BUFFER_BYTES) as file:
        rows, buffered_bytes = [], 0
        for member in ArchiveReader(file, size).members(start, end):
            if strict and member.fields is None:
                raise ValueError(
                    f"{path} has no sound WARC record at byte {member.offset}"
                )
            stored_bytes = member.end - member.offset
            metadata = {
                "path": path,
                "offset": member.offset,
                "stored_bytes": stored_bytes,
            }
            rows.append(metadata | _member_to_row(member))
            buffered_bytes += len(member.block) + stored_bytes
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _member_to_row(member: GzipMember) -> dict:
    fields, payload = member.fields, member.block
    if fields is None:
        return {"record_type": DAMAGED}
    payload_headers = {"content-type": fields.get("content-type")}
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(BLANK_LINE)
        payload_headers = parse_fields(header)
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record_id": fields.get("warc-refers-to"),
        "content_type": payload_headers.get("content-type"),
    }
    if row["record_type"] != "revisit":
        digest = sha1_base32(payload)
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    return row | {
        "payload_bytes": parse_int64(payload_headers.get("content-length")),
        "payload_digest": digest if algorithm == "SHA1" else None,
    }
