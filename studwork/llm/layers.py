"""Recursive decoding of nested encodings in text: escapes, UTF-16, base64, hex and compression.

Each layer holds decoded bytes and can map its spans back to offsets in the original text.
"""

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

ESCAPE_PATTERN = re.compile(
    rb"""
      % (?: [0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} )
    | \\ (?: x[0-9A-Fa-f]{2} | u[0-9A-Fa-f]{4} | U000[0-9A-Fa-f]{5} | u\{[0-9A-Fa-f]{1,5}\}
           | [\\/"'nrt] )
    | & (?: \#[0-9]{1,7} | \#[xX][0-9A-Fa-f]{1,6} | amp | quot | apos | equals | colon ) ;
    | \xef (?: \xbc[\x81-\xbf] | \xbd[\x80-\x9e] | \xbb\xbf )  # full-width ASCII, byte order mark
    | \xe2 (?: \x80[\x8b-\x8d] | \x81\xa0 )                    # characters without width
    """,
    re.VERBOSE,
)
CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
# Standard or URL-safe base64. A match continues past a line break only after a full-length line.
BASE64_PATTERN = re.compile(rb"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}")
HEX_PATTERN = re.compile(rb"(?:[0-9A-Fa-f]{2}){12,}+")
# ASCII text encoded as UTF-16 in either byte order, which some shells use for encoded commands.
UTF16_PATTERN = re.compile(rb"(?:[\t-~]\x00){8,}+[\t-~]?")
URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")
MAX_WINDOW_BYTES = 128 << 20


class _ZstandardDecompressor:
    """A Zstandard adapter that accepts ``max_length``, like the standard library decompressors."""

    def __init__(self):
        self._frame = zstandard.ZstdDecompressor(
            max_window_size=MAX_WINDOW_BYTES
        ).decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        output, offset = bytearray(), 0
        while offset < len(data) and len(output) < max_length and not self._frame.eof:
            output += self._frame.decompress(data[offset : offset + 64])
            offset += 64
        self.eof, self.unused_data = (
            self._frame.eof,
            self._frame.unused_data + data[offset:],
        )
        return bytes(output)


# Magic bytes and decompressor factory for each compression format.
COMPRESSIONS = {
    "gzip": (re.compile(rb"\x1f\x8b\x08"), partial(zlib.decompressobj, 31)),
    "zlib": (re.compile(rb"\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    "xz": (
        re.compile(rb"\xfd7zXZ\x00"),
        partial(lzma.LZMADecompressor, memlimit=MAX_WINDOW_BYTES),
    ),
    "zstd": (re.compile(rb"\x28\xb5\x2f\xfd"), _ZstandardDecompressor),
}
DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


class Wrapping(NamedTuple):
    """A layer's encoding and span mapping to its parent. ``outer`` is the parent's wrapping."""

    encoding: str
    to_outer: Callable[[int, int], Span]
    outer: "Wrapping | None"


class Layer(NamedTuple):
    """Decoded bytes. An ``opaque`` layer exceeded the decoded size limit and may be truncated."""

    data: bytes
    wrapping: Wrapping | None = None
    opaque: bool = False

    def wrappings(self) -> Iterator[Wrapping]:
        """Yield the wrappings that were decoded to reach this layer, innermost first."""
        wrapping = self.wrapping
        while wrapping:
            yield wrapping
            wrapping = wrapping.outer

    def in_original(self, start: int, end: int) -> Span:
        """Map a span of this layer to the byte range that encodes it in the original text."""
        for wrapping in self.wrappings():
            start, end = wrapping.to_outer(start, end)
        return start, end

    def inner(
        self, data: bytes, encoding: str, to_outer: Callable[[int, int], Span]
    ) -> "Layer":
        """Create a child layer for data decoded from this layer."""
        return Layer(data, Wrapping(encoding, to_outer, self.wrapping))


def decode_layers(text: bytes, allowance: int) -> Iterator[Layer]:
    """Yield the text and all its nested layers breadth-first, until nothing new can be decoded.

    Layers are deduplicated by content and original span, which breaks cycles such as an archive
    that contains itself. Once the total decoded size exceeds ``allowance`` bytes, further layers
    are marked opaque.
    """
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        for inner in _decode_inner_layers(layer, lambda: allowance):
            dedup_key = hashlib.blake2b(inner.data).digest(), inner.in_original(
                0, len(inner.data)
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            allowance -= len(inner.data)
            if allowance < 0:
                yield inner._replace(opaque=True)
            else:
                worklist.append(inner)


def _decode_inner_layers(layer: Layer, allowance: Callable[[], int]) -> Iterator[Layer]:
    yield from _decode_escapes(layer)
    for match in BASE64_PATTERN.finditer(layer.data):
        is_plain_word = match[0].isalpha() and match[0][1:].islower()
        if not is_plain_word:
            yield from _decode_base64(layer, *match.span())
            yield from _decode_hex(layer, *match.span())
    for match in UTF16_PATTERN.finditer(layer.data) if b"\x00" in layer.data else ():
        yield layer.inner(
            match[0][::2], "utf-16", partial(_map_byte_pair_span, *match.span())
        )
    # Compressed data is not valid UTF-8, so it cannot appear in the top-level text.
    for encoding, (magic, decompressor) in (
        COMPRESSIONS.items() if layer.wrapping else ()
    ):
        for header in magic.finditer(layer.data):
            yield from _decompress_stream(
                layer, header.start(), encoding, decompressor(), allowance()
            )


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Yield the lines from the first escape to the last, with one level of escaping decoded."""
    data = layer.data
    first_match = ESCAPE_PATTERN.search(layer.data)
    if not first_match:
        return
    # Track segment start offsets in both layers. Literal and decoded segments alternate.
    cursor = data.rfind(b"\n", 0, first_match.start()) + 1
    output = bytearray()
    inner = array("q", [0])
    outer = array("q", [cursor])
    encodings = set()
    for escape in ESCAPE_PATTERN.finditer(data, first_match.start()):
        encoding, decoded = _unescape(escape[0])
        output += data[cursor : escape.start()] + decoded
        inner.extend((len(output) - len(decoded), len(output)))
        outer.extend(escape.span())
        encodings.add(encoding)
        cursor = escape.end()
    output += data[cursor:].partition(b"\n")[0]

    def get_source_span(pos: int) -> Span:
        segment = bisect_right(inner, pos) - 1
        source_pos = outer[segment] + pos - inner[segment]
        return (
            (outer[segment], outer[segment + 1])
            if segment % 2
            else (source_pos, source_pos + 1)
        )

    def to_outer(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    if output:
        yield layer.inner(bytes(output), "+".join(sorted(encodings)), to_outer)


def _unescape(escape: bytes) -> tuple[str, bytes]:
    prefix = escape[:1]
    specifier = escape[1:2]
    digits = escape[2:].strip(b"{}")
    if prefix == b"&":
        return "html", html.unescape(escape.decode()).encode()
    if not prefix.isascii():
        return "unicode", unicodedata.normalize("NFKC", escape.decode()).encode(
            "ascii", "ignore"
        )
    if specifier in b"uU":
        return "unicode", chr(int(digits, 16)).encode(errors="surrogatepass")
    if prefix == b"%":
        return "url", binascii.unhexlify(escape[1:])
    return "unicode", binascii.unhexlify(digits) or CONTROL_ESCAPES.get(
        specifier, specifier
    )


def _decode_base64(layer: Layer, run_start: int, run_end: int) -> Iterator[Layer]:
    """Decode a base64 run at all four alignments, since it may include an unrelated prefix."""
    encoded = layer.data[run_start:run_end].rstrip(b"=")
    digits = encoded.translate(URLSAFE_TO_STANDARD_BASE64, b"\r\n")
    line_breaks = np.flatnonzero(np.frombuffer(encoded, np.uint8) <= ord("\r"))
    digits_before_break = (line_breaks - np.arange(len(line_breaks))).tolist()

    def to_outer(offset: int, decoded_size: int, start: int, end: int) -> Span:
        first, last = (
            run_start + digit_idx + bisect_right(digits_before_break, digit_idx)
            for digit_idx in (offset + start * 4 // 3, offset + (end * 4 - 1) // 3)
        )
        return first, run_end if end == decoded_size else last + 1

    for offset in range(4):
        aligned = digits[offset:]
        data = binascii.a2b_base64(
            (aligned[:-1] if len(aligned) % 4 == 1 else aligned) + b"=="
        )
        yield layer.inner(data, "base64", partial(to_outer, offset, len(data)))


def _decode_hex(layer: Layer, run_start: int, run_end: int) -> Iterator[Layer]:
    for match in HEX_PATTERN.finditer(layer.data, run_start, run_end):
        yield layer.inner(
            binascii.unhexlify(match[0]),
            "hex",
            partial(_map_byte_pair_span, *match.span()),
        )


def _map_byte_pair_span(run_start: int, run_end: int, start: int, end: int) -> Span:
    """Map a decoded span to its source span, for encodings with two bytes per decoded byte."""
    return run_start + 2 * start, min(run_start + 2 * end, run_end)


def _decompress_stream(
    layer: Layer, start: int, encoding: str, decompressor, allowance: int
) -> Iterator[Layer]:
    """Decompress the stream at ``start`` up to any error. Every span maps to the whole stream."""
    output, end, output_limit = bytearray(), start, max(allowance, 0) + 1
    while end < len(layer.data) and len(output) < output_limit and not decompressor.eof:
        block = layer.data[end : end + 1024]
        end += len(block)
        try:
            output += decompressor.decompress(block, output_limit - len(output))
        except DECOMPRESSION_ERRORS:
            break
    end = end - len(decompressor.unused_data) if decompressor.eof else len(layer.data)
    if output:
        yield layer.inner(bytes(output), encoding, lambda *_: (start, end))
