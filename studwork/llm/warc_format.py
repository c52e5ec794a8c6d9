"""Encode WARC 1.1 records, one per gzip member, and find record boundaries from any offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
BLANK_LINE = b"\r\n\r\n"
VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
MANDATORY_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
MAX_HEADER_BYTES = 16 << 20
# Deflate stores incompressible data verbatim, in blocks of at most this size.
STORED_BLOCK_BYTES = 65_535
READ_BYTES = 8192


class GzipMember(NamedTuple):
    """A byte range of a file and its parsed record. ``fields`` is None for corrupt data."""

    offset: int
    end: int
    fields: Mapping[str, str] | None
    block: bytes = b""


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 used as the WARC payload digest."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join([VERSIONS[-1], header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, level, GZIP_WBITS)


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }


class ArchiveReader:
    """Reader for a seekable ``.warc.gz`` file of known size."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the records that start in a byte range, reading past ``end`` to complete them.

        If the ranges partition the file, every byte belongs to exactly one member. Corrupt data,
        and any records too close before it to be found by scanning, belong to the range that
        reaches them sequentially.
        """
        offset = self._next_boundary(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._size and (offset < end or not self._is_boundary(offset)):
            member = self._member_at(offset)
            member = member or GzipMember(
                offset, self._next_boundary(offset, self._size), None
            )
            yield member
            offset = member.end

    def _next_boundary(self, start: int, end: int) -> int:
        """Return the first verified record boundary in the range, or ``end`` if there is none."""
        for window_start in range(start, end, READ_BYTES):
            self._file.seek(window_start)
            window = self._file.read(
                min(READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, window):
                if self._is_boundary(window_start + match.start()):
                    return window_start + match.start()
        return end

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` for more than a stored block, or to EOF.

        An archive nested in a payload can appear verbatim in the deflate stream, but only until
        the next block header, and never up to the end of the file.
        """
        lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (member := self._member_at(offset)):
            offset = member.end
        return offset >= lookahead_end

    def _member_at(self, offset: int) -> GzipMember | None:
        """Return the record at ``offset``, or None if its header, length or checksum is invalid."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()

        def decompress_chunk() -> bool:
            data = b"" if decompressor.eof else self._file.read(READ_BYTES)
            try:
                content.extend(decompressor.decompress(data))
            except zlib.error:
                return False
            return bool(data)

        while (header_end := content.find(BLANK_LINE)) < 0:
            may_be_warc = len(content) < len(VERSIONS[0]) or content.startswith(
                VERSIONS
            )
            if (
                not may_be_warc
                or len(content) > MAX_HEADER_BYTES
                or not decompress_chunk()
            ):
                return None
        fields = (
            parse_fields(content[:header_end]) if content.startswith(VERSIONS) else {}
        )
        length = parse_int64(fields.get("content-length"))
        if not MANDATORY_FIELDS <= fields.keys() or length is None or length < 0:
            return None
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + length
        while not decompressor.eof:
            if len(content) > block_end + len(BLANK_LINE) or not decompress_chunk():
                return None
        if content[block_end:] != BLANK_LINE:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return GzipMember(offset, end, fields, bytes(content[block_start:block_end]))


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is not one."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None
