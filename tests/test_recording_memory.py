"""Test that Python memory usage stays low for any number of recordings. All data is synthetic."""

import json
import tracemalloc
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from studwork.functions.json_text import Reader
from studwork.operators.recordings import events, replay
from studwork.operators.recordings.page_tree import Page
from studwork.operators.recordings.player import extract_browser_steps, pages_at_cues
from studwork.operators.recordings.redaction import redact
from studwork.queries import recordings
from studwork.session import ARROW_BATCH_SETTINGS, session_settings
from studwork.sources.scratch import materialize
from tests.awkward_tables import make_annotation, event, recording
from tests.helpers import make_df, as_tuples, write_tables

(BATCH_LIMIT,) = ARROW_BATCH_SETTINGS
INPUT_TEXT = "süß 🧱 ann@mail.example"
STEPS = [event(2, 0, node={"id": 1}), event(3, 5, source=5, id=1, text=INPUT_TEXT)]
UPLOAD = recording(
    1, json.dumps(STEPS, ensure_ascii=False), [make_annotation("End", 9)]
)


@pytest.fixture
def plain_session(spark):
    """Yield the session without the Arrow batch limit that ``build_session`` sets."""
    with session_settings(spark, ARROW_BATCH_SETTINGS):
        spark.conf.unset(BATCH_LIMIT)
        yield spark


def largest_batch_mb(spark) -> float:
    def get_batch_size_mb(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes / 1e6] * len(texts))

    wide_df = spark.range(100, 300, numPartitions=1).selectExpr(
        "repeat(string(id), 20000) AS text"
    )
    return wide_df.agg(F.max(arrow_udf(get_batch_size_mb, "double")("text"))).first()[0]


def test_parsing_uses_small_batches_in_any_session(plain_session):
    truncated = recording(2, json.dumps(STEPS)[:-1])
    uploads = make_df(plain_session, "recordings", [truncated, UPLOAD]).coalesce(1)
    scanned = events.scan_events(uploads).select(
        "recording_id", "data.text", "event_json"
    )
    expected_json = [json.dumps(step, ensure_ascii=False) for step in STEPS]
    assert as_tuples(scanned) == [
        (1, None, expected_json[0]),
        (1, INPUT_TEXT, expected_json[1]),
    ]
    assert largest_batch_mb(plain_session) < 4


def test_existing_session_batch_limit_is_preserved(spark):
    with session_settings(spark, {BATCH_LIMIT: "1m"}):
        events.parse(make_df(spark, "recordings", [UPLOAD]))
        assert spark.conf.get(BATCH_LIMIT) == "1m"


def test_long_recording_is_not_materialized_as_python_objects():
    texts = pa.array([json.dumps(STEPS * 15_000, ensure_ascii=False)])
    events_type = pa.list_(
        pa.struct([("pos", pa.int32()), ("event_json", pa.string())])
    )
    return_type = pa.struct([("element_count", pa.int64()), ("events", events_type)])
    tracemalloc.start()
    try:
        (parsed,) = events._parse_to_arrow(Reader(), ["event_json"], return_type, texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [step["pos"] for step in parsed.as_py()["events"]] == list(range(30_000))
    assert peak < 2 * texts.nbytes


def test_events_in_long_cut_are_not_retained_in_memory():
    class TrackedRow(dict):
        pass

    live_rows = weakref.WeakValueDictionary()
    page = Page({"id": 1})

    def iter_playback():
        for seq in range(1, 1_001):
            row = TrackedRow(
                seq=seq, is_cut=True, alters_page=seq == 900, data={"id": 1}
            )
            row.update(ends_changes=seq == 1_000, resume_at=7)
            live_rows[seq] = row
            assert len(live_rows) < 5
            yield row, page

    (bridge_event,) = replay._iter_bridge_events(Reader(), iter_playback())
    assert (
        bridge_event["event_json"]
        == '{"type":2,"timestamp":7,"data":{"node":{"id":1}}}'
    )


def test_stored_events_are_replayed_in_small_batches(plain_session):
    uploads = make_df(plain_session, "recordings", [UPLOAD])
    stored = materialize(events.scan_events(uploads))
    plain_session.conf.unset(BATCH_LIMIT)
    assert as_tuples(
        pages_at_cues(stored, uploads).select("node_id", "input_text")
    ) == [(1, INPUT_TEXT)]
    assert largest_batch_mb(plain_session) < 4


def test_stored_events_are_redacted_in_small_batches(plain_session):
    stored = materialize(
        events.scan_events(make_df(plain_session, "recordings", [UPLOAD]))
    )
    plain_session.conf.unset(BATCH_LIMIT)
    assert as_tuples(redact(stored).filter("changed").select("text")) == [
        ("süß 🧱 [REDACTED]",)
    ]
    assert largest_batch_mb(plain_session) < 4


def test_recordings_are_published_in_small_batches(plain_session, tmp_path):
    folder = write_tables(tmp_path, {"recordings": [UPLOAD]})
    published = recordings.recording_edit_publish(plain_session, folder)
    assert as_tuples(published.select("seq", "text")) == [
        (1, None),
        (2, "süß 🧱 [REDACTED]"),
    ]
    assert largest_batch_mb(plain_session) < 4


def test_browser_steps_are_extracted_in_small_batches(plain_session, tmp_path):
    folder = write_tables(tmp_path, {"nested_recordings": [UPLOAD]})
    steps = recordings.log_test_steps(plain_session, folder)
    assert as_tuples(steps.select("typed_text", "locator")) == [(INPUT_TEXT, "/[1]")]
    assert largest_batch_mb(plain_session) < 4


def test_long_recording_events_are_emitted_incrementally(spark, monkeypatch):
    class MemoryCheckingReader(Reader):
        def entries(self, text, brackets):
            initial_bytes = pa.total_allocated_bytes()
            for entry in super().entries(text, brackets):
                assert pa.total_allocated_bytes() - initial_bytes < 2_000_000
                yield entry

    monkeypatch.setattr(events, "Reader", MemoryCheckingReader)
    uploads = make_df(spark, "recordings", [recording(1, STEPS * 20_000)])
    steps = extract_browser_steps(events.scan_events(uploads))
    assert as_tuples(steps.groupBy("typed_text", "locator").count()) == [
        (INPUT_TEXT, "/[1]", 20_000)
    ]


def test_batched_scan_matches_parsing_whole_recordings(spark):
    out_of_order_json = json.dumps([*STEPS * 1_500, None, event(4, -7, href="/")])
    texts = [
        out_of_order_json,
        out_of_order_json[:-1],
        out_of_order_json + "]",
        "[]",
        "[1]",
        None,
    ]
    rows = [recording(n, text) for n, text in enumerate(texts)] + [(None, *UPLOAD[1:])]
    uploads = make_df(spark, "recordings", rows * 2)
    exploded = events.explode_events(
        events.parse(events.deduplicate_recordings(uploads))
    )
    scanned = events.scan_events(uploads)
    assert scanned.dtypes == exploded.dtypes
    actual, expected = (
        as_tuples(df.sort("recording_id", "pos")) for df in (scanned, exploded)
    )
    assert actual == expected and len(actual) == 3_003


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_recordings_are_read_zero_copy_from_arrow_batch(text_type):
    texts = pa.array(
        ["[1]", None, "", f"[1,{' ' * 1_000_000}2]", "[]", "[1]"], text_type
    )[1:5]
    initial_bytes = pa.total_allocated_bytes()
    buffers = list(events._iter_text_buffers(texts))
    assert list(map(bytes, buffers)) == [
        (text or "").encode() for text in texts.to_pylist()
    ]
    assert buffers[2].address == texts.buffers()[2].address + len("[1]")
    assert pa.total_allocated_bytes() - initial_bytes < 1_000
