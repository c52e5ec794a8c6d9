"""Test secret scanning. All credentials in this file are fake."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import zlib
from hashlib import sha256
from itertools import product

import pytest
import zstandard

from studwork.llm import layers, queries
from studwork.llm.secret_scan import (
    SecretSpan,
    find_secrets,
    mask_secrets,
    with_secrets,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_corpus_tables,
    documents_from_texts,
    read_rows,
    with_conflicting_columns,
)

KEY = "AKIA" + "MADEUP0123456789"
ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
KEY_LINES = f"{'MadeUp00' * 8}\n" * 3 + "MadeUp=="
PEM_PRIVATE_KEY = (
    f"-----BEGIN RSA PRIVATE KEY-----\n{KEY_LINES}\n-----END RSA PRIVATE KEY-----"
)
KNOWN_FORMAT_SECRETS = [
    ("private_key", PEM_PRIVATE_KEY),
    ("private_key", PEM_PRIVATE_KEY.replace("\n", "\nProc-Type: 4,ENCRYPTED\n\n", 1)),
    ("web_token", f"eyJ{'MadeUp' * 3}.eyJ{'MadeUp' * 3}.{'MadeUp' * 7}"),
    ("github", f"ghp_{'MadeUp' * 6}"),
    ("github", f"github_pat_{'MadeUp_' * 12}"),
    ("gitlab", f"glpat-{'MadeUp' * 4}"),
    ("google", f"AIza{'Made-Up' * 5}"),
    ("slack", f"xoxb-{'0' * 11}-{'MadeUp' * 4}"),
    ("stripe", f"sk_live_{'MadeUp' * 4}"),
]
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04X" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "hex": lambda data: data.hex().upper().encode(),
    "base64": base64.urlsafe_b64encode,
    "wide": lambda data: base64.b64encode(data.decode().encode("utf-16-le")),
    "base64 gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "base64 zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "base64 bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "base64 xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "base64 zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detected_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


def test_plaintext_secrets_match_reference_rules():
    fragments = [
        "token",
        "Api_KEY",
        "paßword",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "é🚀",
        "AKIA",
    ]
    fragments += ["0123456789ab", "MADEUP01", "\n", "%41", "\\", "YWJj"]
    rng = random.Random(1)
    for _ in range(8_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert [
            s[:3] for s in find_secrets(text) if not s.encodings
        ] == reference_spans(text)


@pytest.mark.parametrize(("kind", "credential"), KNOWN_FORMAT_SECRETS)
def test_detects_known_formats_in_plain_escaped_and_compressed_text(kind, credential):
    compressed = ENCODERS["base64 gzip"](credential.encode()).decode()
    for variant in (credential, json.dumps(credential).strip('"'), compressed):
        assert detected_secrets(f"é🚀 {variant}\nand more") == [(kind, variant)]


@pytest.mark.parametrize(
    "start", ["eyJ", "AIza", "ghp_ ", "-----BEGIN PRIVATE KEY-----\nA: "]
)
def test_ignores_repeated_credential_prefixes(start):
    assert find_secrets(start * 50_000) == []


def test_query_lists_known_formats_without_counting_them(spark, tmp_path):
    folder = write_corpus_tables(
        tmp_path, documents=documents_from_texts(spark, [f"ghp_{'MadeUp' * 6} {KEY}"])
    )
    digest = sha256(b"access:41:61").hexdigest()
    expected = [(0, 0, 1, 0, digest, "github:0:40,access:41:61")]
    assert_same_rows(queries.secret_findings(spark, folder), expected)


@pytest.mark.parametrize("outer", ENCODERS)
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(outer):
    for middle, inner in product(ENCODERS, repeat=2):
        encoded = ENCODERS[outer](
            ENCODERS[middle](ENCODERS[inner](KEY.encode()))
        ).decode()
        findings = [s for s in find_secrets(f"é🚀 {encoded} fin") if s.kind == "access"]
        assert [secret[1:3] for secret in findings] == [(3, 3 + len(encoded))], (
            middle,
            inner,
        )


def test_finding_lists_encodings_outermost_first():
    encoded = ENCODERS["url"](ENCODERS["base64 gzip"](f"{KEY} ".encode() * 9)).decode()
    assert find_secrets(encoded) == [
        SecretSpan("access", 0, len(encoded), ["url", "base64", "gzip"])
    ]


def test_spans_in_decoded_text_cover_only_the_secret():
    assert detected_secrets("a%20b password%3Dmadeup1&c") == [
        ("assign", "password%3Dmadeup1")
    ]
    assert detected_secrets("ｔｏｋｅｎ=made\u200bup1 x") == [
        ("assign", "ｔｏｋｅｎ=made\u200bup1")
    ]
    double_encoded_json = json.dumps(json.dumps({"secret": "madeup1", "more": 1}))
    assert detected_secrets(double_encoded_json) == [
        ("assign", 'secret\\": \\"madeup1')
    ]

    multiline_base64 = base64.encodebytes(
        f"{'!' * 105}{KEY}X{'!' * 99}".encode()
    ).decode()
    [(_, encoded)] = detected_secrets(multiline_base64)
    assert "\n" in encoded and base64.b64decode(encoded).decode() == f"{KEY}X"


@pytest.mark.parametrize("prefix", ["x", "v1", "id-", "path/"])
def test_detects_base64_after_prefix(prefix):
    encoded = base64.b64encode(KEY.encode()).decode()
    assert detected_secrets(prefix + encoded) == [("access", encoded)]


def test_detects_secrets_in_deeply_nested_encodings_and_truncated_streams():
    deeply_nested = "&" + "amp;" * 1_200 + "#65;" + KEY[1:]
    assert detected_secrets(deeply_nested) == [("access", deeply_nested)]
    stream = gzip.compress(f"{KEY} {list(range(900))}".encode())
    assert [
        kind for kind, _ in detected_secrets(base64.b64encode(stream[:400]).decode())
    ] == ["access"]


def test_decoding_stops_when_layer_decodes_to_itself(monkeypatch):
    class IdentityDecompressor:
        eof, unused_data = False, b""

        def decompress(self, data, _):
            return data

    monkeypatch.setitem(
        layers.COMPRESSIONS, "echo", (re.compile(b"^!loop"), IdentityDecompressor)
    )
    decoded_layers = layers.decode_layers(
        base64.b64encode(b"!loop, loop, loop"), allowance=10**6
    )
    assert [layer.data for layer in decoded_layers].count(b"!loop, loop, loop") == 1


@pytest.mark.parametrize("wrapper", [name for name in ENCODERS if " " in name])
def test_decompression_bomb_is_reported_as_opaque(wrapper):
    bomb = ENCODERS[wrapper](bytes(3_000_000)).decode()
    findings = find_secrets(f"{KEY} {bomb}", allowance=100_000)
    start = len(KEY) + 1
    assert [s[:3] for s in findings] == [
        ("access", 0, len(KEY)),
        ("opaque", start, start + len(bomb)),
    ]


def test_edge_case_rows_are_fully_scanned(spark):
    texts = [*EDGE_CASE_TEXTS, "é " * 500_000 + KEY]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "secrets"
    )
    scanned_df = with_secrets(df)
    assert scanned_df.columns == df.columns
    expected_spans = [(["hex"], [0], [200_000]), (["access"], [1_000_000], [1_000_020])]
    spans_df = scanned_df.select("secrets.kind", "secrets.start", "secrets.end")
    assert_same_rows(spans_df, expected_spans + [([], [], [])] * (len(texts) - 2))
    assert with_secrets(documents_from_texts(spark, [])).isEmpty()


def test_masking_replaces_plain_and_encoded_secrets(spark):
    texts = [
        None,
        f"é {KEY} and {ENCODERS['base64 gzip'](b'token: madeup1').decode()}.",
    ]
    result = mask_secrets(documents_from_texts(spark, texts)).select("text")
    assert_same_rows(result, [(None,), ("é [ACCESS] and [ASSIGN].",)])


def test_query_counts_and_hashes_plaintext_secret_spans(spark, sample_folder):
    def build_expected_row(row):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            row["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.secret_findings(spark, sample_folder)
    assert_same_rows(
        result, map(build_expected_row, read_rows(sample_folder, "documents"))
    )
