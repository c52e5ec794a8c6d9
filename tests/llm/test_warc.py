"""Test WARC round trips and reads at various split sizes. All pages are synthetic."""

import base64
import gzip
import io
import random
from hashlib import sha1
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from studwork.llm import queries
from studwork.llm.warc import mark_revisits, read_archives, write_archives
from studwork.llm.warc_format import GZIP_MAGIC, ArchiveReader, encode_record
from studwork.operators.frames import create_metadata_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    write_corpus_tables,
    random_text,
    read_rows,
    with_conflicting_columns,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01",
}


def make_pages_df(spark, rows):
    return create_metadata_df(spark, rows, "page_id long, url string, html string")


def record(block, level=6):
    return encode_record(FIELDS, block, level)


def read_in_splits(data, split_bytes):
    reader = ArchiveReader(io.BytesIO(data), len(data))
    ranges = pairwise([*range(0, len(data), split_bytes), len(data)])
    return [member for start, end in ranges for member in reader.members(start, end)]


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            {
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            }
            - {None}
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.mark.parametrize("step", [1, 2, 3, 7, 100, 113, 10_000])
def test_every_record_belongs_to_exactly_one_split(step):
    blocks = [random_text(n * 9, n).encode() for n in range(8)]
    assert [
        m.block for m in read_in_splits(b"".join(map(record, blocks)), step)
    ] == blocks


@pytest.mark.parametrize("step", [5_003, 60_000])
def test_reader_ignores_records_nested_in_uncompressed_payload(step):
    rng = random.Random(1)
    inner_archive = b"".join(record(rng.randbytes(3_000)) for _ in range(50))
    blocks = [
        b"first",
        inner_archive,
        GZIP_MAGIC * 500,
        gzip.compress(b"no record"),
        inner_archive,
    ]
    data = b"".join(record(block, level=0) for block in blocks)
    assert inner_archive[:9_000] in data
    assert [member.block for member in read_in_splits(data, step)] == blocks


@pytest.mark.parametrize("step", [997, 30_000, 10**6])
def test_corruption_affects_same_records_regardless_of_split_size(step):
    rng = random.Random(2)
    members = [record(rng.randbytes(2_000)) for _ in range(120)]
    # Deliberately corrupt one record in the middle of the file.
    members[50] = members[50][:900] + bytes(50) + members[50][950:]
    data = b"".join(members)
    parsed_members = read_in_splits(data, step)
    assert [data[member.offset : member.end] for member in parsed_members] == members
    assert [n for n, member in enumerate(parsed_members) if member.fields is None] == [
        50
    ]


def test_truncated_file_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(record(b"whole") + record(b"cut off")[:-5])
    with pytest.raises(
        PythonException, match=f"cut.warc.gz .* byte {len(record(b'whole'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    records_df = read_archives(spark, str(tmp_path), split_bytes=40, strict=False)
    assert_same_rows(
        records_df["record_type", "payload"],
        [("resource", b"whole"), ("damaged", None)],
    )


def test_written_files_are_standard_splittable_archives(spark, tmp_path):
    rows = [
        (n, f"http://site.example/{n}", random_text(300, n % 20)) for n in range(30)
    ]
    rows += [
        (30, "http://site.example/a b\r\nWARC-Type: forged", "\r\n\r\n"),
        (31, None, "é"),
    ]
    folder = tmp_path / "crawl [1] 100%"
    manifest = write_archives(
        mark_revisits(make_pages_df(spark, rows)).coalesce(2), str(folder)
    ).collect()
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    assert (
        sum(file.records for file in manifest)
        == content.count(b"\r\nWARC-Type: ")
        == 32
    )

    records_by_page = {
        row.page_id: row for row in read_archives(spark, str(folder), 2_500).collect()
    }
    assert [records_by_page[n].payload.decode() for n in (0, 30, 31)] == [
        rows[n][2] for n in (0, 30, 31)
    ]
    assert (records_by_page[25].payload, records_by_page[25].refers_to_record_id) == (
        None,
        records_by_page[5].record_id,
    )
    assert (
        records_by_page[30].url == "http://site.example/a%20b%0D%0AWARC-Type:%20forged"
    )
    assert (len(records_by_page), records_by_page[31].url) == (32, "about:blank")
    with pytest.raises(FileExistsError):
        write_archives(mark_revisits(make_pages_df(spark, rows)), str(folder))


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = random_text(200_000, "long")
    rows = [
        (5, None, None),
        (-2, "", ""),
        (3, "u", "风"),
        (3, "u", "风"),
        (None, "u", "风"),
    ]
    rows += [(9, "u", long_text), (7, "u", long_text), (2**63 - 1, "u", "x")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "content", "refers_to", "id"
    )
    result = queries.archive_round_trip(
        spark, write_corpus_tables(tmp_path, pages=pages_df)
    )
    assert_same_rows(result, expected_records(rows))


def test_payloads_below_min_size_are_not_deduplicated(spark):
    rows = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    marked_df = mark_revisits(make_pages_df(spark, rows), min_payload_bytes=3)
    assert_same_rows(
        marked_df["page_id", "refers_to"], [(0, None), (1, None), (2, None), (3, 2)]
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert queries.archive_round_trip(
        spark, write_corpus_tables(tmp_path, pages=make_pages_df(spark, []))
    ).isEmpty()


def test_query_round_trips_every_page(spark, sample_folder):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(sample_folder, "pages")
    ]
    assert_same_rows(
        queries.archive_round_trip(spark, sample_folder), expected_records(rows)
    )
