"""Test recording edits. All passwords, addresses, tokens and card numbers here are synthetic."""

import json
import random
import re
from pathlib import Path

import pytest

from studwork.operators.recordings import events, timeline
from studwork.operators.recordings.annotations import build_numbered_cues
from studwork.plans import recording_publish, recording_tables
from studwork.queries import recordings_sql
from studwork.sources.parquet import read_table, stream_table
from studwork.sources.recording_files import (
    build_annotation_documents,
    write_annotation_files,
)
from studwork.streaming import recordings as intake
from tests.awkward_tables import (
    MAX_LONG,
    START_MS,
    make_annotation,
    edit,
    event,
    recording,
)
from tests.helpers import assert_same_rows, make_df, run_sql, as_tuples, write_tables

TIMES = [0, 1_000, 2_000, 3_000, 10_000]
SECRET_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    r"(tok|key)_[A-Za-z0-9]{16,}",
    r"(?<![0-9])[0-9]{4}([ -]?[0-9]{4}){3}(?![0-9])",
]


def reference_mask_value(value):
    if isinstance(value, dict):
        return {key: reference_mask_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [reference_mask_value(item) for item in value]
    if isinstance(value, str):
        for pattern in SECRET_PATTERNS:
            value = re.sub(pattern, "[REDACTED]", value)
    return value


def reference_redact_event(raw_event):
    if "data" not in raw_event:
        return raw_event
    data = reference_mask_value(raw_event["data"])
    is_password = isinstance(data, dict) and data.get("inputType") == "password"
    if is_password and data.get("text") is not None:
        data["text"] = "***"
    return raw_event | {"data": data}


def make_events_and_recordings(spark, *edits, annotations=None):
    rows = [recording(1, [event(2, t) for t in TIMES], annotations, list(edits))]
    recordings = make_df(spark, "recordings", rows)
    return events.scan_events(recordings), recordings


def column(df, name):
    return [
        row[name]
        for row in df.select("t_ms", name).toDF("at", name).sort("at").collect()
    ]


def test_cut_removes_inclusive_range_without_shifting_timestamps(spark):
    remaining = timeline.cut(
        *make_events_and_recordings(spark, edit("cut", 1_000, 2_000))
    )
    assert column(remaining, "t_ms") == [0, 3_000, 10_000]


def test_speedup_shifts_subsequent_events_earlier(spark):
    retimed = timeline.retime(
        *make_events_and_recordings(spark, edit("speed", 1_000, 3_000, 2.0))
    )
    assert column(retimed, "new_t_ms") == [0, 1_000, 1_500, 2_000, 9_000]


def test_compress_idle_caps_gaps_and_scales_to_target_duration(spark):
    compressed = timeline.compress_idle(
        make_events_and_recordings(spark)[0], max_gap_ms=2_000, target_ms=50
    )
    assert column(compressed, "compact_ms") == [0, 1_000, 2_000, 3_000, 5_000]
    assert column(compressed, "fitted_ms") == [0, 10, 20, 30, 50]


def test_json_keys_allow_duplicates_and_are_case_sensitive(spark):
    events_json = (
        '[{"type": 1, "type": 2, "timestamp": 5}, {"Type": 2, "timestamp": 6}]'
    )
    status = events.validate(make_df(spark, "recordings", [recording(1, events_json)]))
    assert_same_rows(status, [(1, "ok", 1, 1, 0, 0)])


def test_scan_reports_and_skips_unreadable_recordings(spark, awkward_folder, store):
    scanned = recording_tables.write_events(
        read_table(spark, awkward_folder, "recordings"), store
    )
    malformed = store.read(recording_tables.UNREADABLE_RECORDINGS_TABLE).filter(
        "status = 'malformed'"
    )
    assert sorted(row.recording_id for row in malformed.collect()) == list(range(7, 16))
    assert {row.recording_id for row in scanned.collect()} == {1, 2, 3, 4}


def test_redaction_applies_to_all_data_string_values_and_preserves_other_fields(
    spark, store
):
    fragments = [
        "a",
        "b.co",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "\x01",
        '"',
        "\\",
        ":",
        "é",
        "1234",
    ]
    fragments += [
        "0000 1111",
        "tok_",
        "key_",
        "0123456789abcdef",
        "x@y.example",
        "4000400040004000",
    ]
    rng = random.Random(3)

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    raw_events = [
        event(
            3,
            n,
            text=make_random_text(),
            nested=[
                {
                    make_random_text(): [
                        make_random_text(),
                        4000400040004000,
                        0.1,
                        None,
                        True,
                    ]
                }
            ],
        )
        | {"outside": "kept@mail.example"}
        for n in range(2_000)
    ]
    raw_events += [
        event(3, 0, inputType="password", text="", hint="to ann@mail.example"),
        event(3, 0, inputType="Password", text="visible"),
        {"type": 3, "timestamp": START_MS, "data": "ann@mail.example"},
    ]
    escaped_json = json.dumps(raw_events).replace("@", "\\u0040")
    stored = recording_tables.write_redacted_events(
        make_df(spark, "recordings", [recording(1, escaped_json)]), store
    )
    result = [json.loads(row.event_json) for row in stored.orderBy("pos").collect()]
    assert result == [reference_redact_event(raw_event) for raw_event in raw_events]


def test_secret_after_one_megabyte_of_text_is_redacted(spark, store):
    image = "QUJD" * 250_000
    uploads = make_df(
        spark, "recordings", [recording(1, [event(2, 0, text=f"{image} a@b.example")])]
    )
    stored = recording_tables.write_redacted_events(uploads, store)
    assert stored.first().text == f"{image} [REDACTED]"


def playing_time(t_ms, edits):
    speeds = [
        (e["from_ms"], e["to_ms"], e["factor"])
        for e in edits
        if e["action"] == "speed"
        and None not in (e["from_ms"], e["to_ms"], e["factor"])
        if 0 <= e["from_ms"] < e["to_ms"] and 0 < e["factor"] < float("inf")
    ]
    bounds = sorted(
        {0, t_ms, *(end for speed in speeds for end in speed[:2] if end < t_ms)}
    )
    return sum(
        (high - low)
        / max((f for start, end, f in speeds if start <= low < end), default=1)
        for low, high in zip(bounds, bounds[1:])
    )


def test_overlapping_speed_edits_use_highest_factor(spark):
    rng = random.Random(6)

    def make_speed_edit():
        start = rng.randrange(300)
        return edit(
            "speed", start, start + rng.choice([1, 2, 7, 16, 90]), rng.uniform(0.2, 5)
        )

    edits = {
        edit_count: [make_speed_edit() for _ in range(edit_count)]
        for edit_count in (1, 5, 40)
    }
    raw_events = [event(2, t_ms) for t_ms in range(400)]
    uploads = make_df(
        spark, "recordings", [recording(n, raw_events, edits=edits[n]) for n in edits]
    )
    retimed = timeline.retime(events.scan_events(uploads), uploads)
    assert_same_rows(
        retimed.select("recording_id", "t_ms", "new_t_ms"),
        [
            (n, t_ms, float(playing_time(t_ms, edits[n])))
            for n in edits
            for t_ms in range(400)
        ],
    )


def test_retime_handles_50k_nested_edits_without_pairwise_comparison(spark):
    nested_edits = [edit("speed", n, 100_000 - n, 2.0) for n in range(50_000)]
    assert column(
        timeline.retime(*make_events_and_recordings(spark, *nested_edits)), "new_t_ms"
    ) == [t / 2 for t in TIMES]


def reference_edited_events(elements, edits):
    """Return a recording's expected published events as ``(event, is_injected)`` pairs."""
    objects = [e for e in elements if isinstance(e, dict)]
    valid_events = [
        e for e in objects if type(e.get("type")) is type(e.get("timestamp")) is int
    ]
    start = min(e["timestamp"] for e in valid_events)
    timed_edits = [e for e in edits if e["from_ms"] is not None]
    cuts = [e for e in timed_edits if e["action"] == "cut" and e["to_ms"] is not None]
    retained_events = [
        (e, False)
        for e in valid_events
        if not any(
            cut["from_ms"] <= e["timestamp"] - start <= cut["to_ms"] for cut in cuts
        )
    ]
    clicks = [
        (
            event(3, start - START_MS + e["from_ms"], source=2, type=2, id=e["node"]),
            True,
        )
        for e in timed_edits
        if e["action"] == "click" and e["node"] is not None and e["from_ms"] >= 0
    ]
    return [
        (
            reference_redact_event(e)
            | {"timestamp": start + playing_time(e["timestamp"] - start, edits)},
            is_injected,
        )
        for e, is_injected in sorted(
            retained_events + clicks, key=lambda pair: pair[0]["timestamp"]
        )
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward", "random", "empty"])
def test_publishing_matches_reference_implementation(spark, store, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    valid_recordings_sql = f"""SELECT DISTINCT recording_id, events_json, edits
        FROM recordings JOIN ({recordings_sql.LOG_VALIDATE}) USING (recording_id)
        WHERE status = 'ok'"""
    published = recording_publish.publish_recordings(
        read_table(spark, folder, "recordings"), store
    )
    events_by_recording = {
        row.recording_id: json.loads(row.events_json) for row in published.collect()
    }

    expected_rows = []
    for recording_id, events_json, edits in as_tuples(
        run_sql(folder, valid_recordings_sql)
    ):
        expected_events = reference_edited_events(
            json.loads(events_json), [e for e in edits or [] if e]
        )
        pairs = zip(
            events_by_recording.pop(recording_id, []), expected_events, strict=True
        )
        for seq, (actual, (expected, is_injected)) in enumerate(pairs, start=1):
            assert actual == expected | {
                "timestamp": pytest.approx(expected["timestamp"], abs=0.51)
            }
            data_values = [
                (expected.get("data") or {}).get(name) for name in ("text", "href")
            ]
            expected_rows.append(
                (
                    recording_id,
                    seq,
                    actual["type"],
                    is_injected,
                    *data_values,
                    actual["timestamp"],
                )
            )
    assert not events_by_recording
    assert_same_rows(recording_publish.parse_published_events(published), expected_rows)


def test_published_annotations_are_retimed_with_events_and_overwritten_on_rerun(
    spark, store
):
    edits = [edit("cut", 0, 500), edit("speed", 1_000, 3_000, 2.0)]
    for title in ("Old", "New"):
        _, recordings = make_events_and_recordings(
            spark,
            *edits,
            annotations=[
                make_annotation(title, 10_000),
                make_annotation("Cut away", 0),
            ],
        )
        recording_publish.publish_recordings(recordings, store)

    [published] = store.read(recording_publish.PUBLISHED_RECORDINGS_TABLE).collect()
    first, *_, last = json.loads(published.events_json)
    assert_same_rows(
        store.read(recording_publish.PUBLISHED_ANNOTATIONS_TABLE).select(
            "title", "t_ms"
        ),
        [("New", last["timestamp"] - first["timestamp"]), ("Cut away", 0)],
    )


def test_annotations_are_exported_by_section_in_playback_order(spark, store, tmp_path):
    cues = [
        make_annotation("Last", 9, None),
        make_annotation("Two\nlines", 5),
        make_annotation("First", 0, "Intro", "#4CAF50", True),
    ]
    _, uploads = make_events_and_recordings(spark, annotations=cues)
    recording_publish.publish_recordings(uploads, store)
    published_cues = build_numbered_cues(
        store.read(recording_publish.PUBLISHED_ANNOTATIONS_TABLE)
    )
    write_annotation_files(
        build_annotation_documents(published_cues, uploads), str(tmp_path / "cues")
    )

    assert (tmp_path / "cues/001/1.annotations.md").read_text().split("\n\n") == [
        "---\nversion: 1\ntitle: Walkthrough\n---",
        "## Section: Intro {#section-1}",
        "### Annotation: First {#cue-1}\n---\ntimestamp: 0\ncolor: #4CAF50\nautopause: true\n---",
        "### Annotation: Two lines {#cue-2}\n---\ntimestamp: 5\n---",
        "## Section: Untitled {#section-2}",
        "### Annotation: Last {#cue-3}\n---\ntimestamp: 9\n---\n",
    ]


BOOKMARK_FILE_PATTERN = re.compile(
    r"---\nversion: 1\ntitle: (?P<title>.+)\n---\n"
    r"(## Section: \S.* \{#[a-z0-9-]+}\n"
    r"(### Annotation: \S.* \{#[a-z0-9-]+}\n"
    r"---\ntimestamp: \d+\ncolor: #[0-9A-F]{6}\n---\n\w.*\n)+)+"
)


@pytest.mark.parametrize("tables", ["sample", "random", "empty"])
def test_bookmark_file_is_exported_for_each_recording_with_bookmarks(
    spark, store, request, tables
):
    folder = request.getfixturevalue(f"{tables}_folder")
    exported = recording_tables.export_bookmarks(
        read_table(spark, folder, "recordings"), store
    )
    actual = []
    for row in exported.collect():
        assert (
            BOOKMARK_FILE_PATTERN.fullmatch(re.sub("\n+", "\n", row.markdown))["title"]
            == row.title
        )
        ids = set(re.findall(r"\{#.*}", row.markdown))
        assert len(ids) == row.section_count + row.bookmark_count
        timestamps = list(map(int, re.findall(r"\ntimestamp: (\d+)", row.markdown)))
        actual.append(
            (row.recording_id, row.section_count, row.bookmark_count, timestamps)
        )
    expected_sql = f"""
        SELECT recording_id, count(DISTINCT section_no), count(*), list(t_ms ORDER BY bookmark_no)
        FROM ({recordings_sql.KEY_MOMENTS}) GROUP BY recording_id"""
    assert_same_rows(actual, run_sql(folder, expected_sql))


def test_export_preserves_long_paths_redacts_secrets_and_overwrites_previous_output(
    spark, store
):
    path = "/chapter" * 40
    page_load = event(4, 0, href=f"https://app.example{path}/ann@mail.example?x=1")
    titled_recording = (1, " Two\r\n\tlines\xa0", *recording(1, [page_load])[2:])
    for uploads in (
        [titled_recording, recording(2, [page_load])],
        [titled_recording, titled_recording],
    ):
        exported = recording_tables.export_bookmarks(
            make_df(spark, "recordings", uploads), store
        )

    [file] = Path(
        store.location(recording_tables.BOOKMARK_FILES).removeprefix("file:")
    ).glob("*/*")
    [row] = exported.collect()
    assert (row.title, row.markdown) == ("Two lines\xa0", file.read_text())
    assert f"### Annotation: Opened {path}/[REDACTED] " in row.markdown


def deep_page(depth):
    return '{"childNodes":[' * depth + '{"textContent":"%s"}' + "]}" * depth


# Event JSON templates, each with a placeholder for an email address that must be redacted.
EDGE_CASE_EVENTS = [
    '{"type":2,"timestamp":0,"data":{"node":' + deep_page(5_000) + "}}",
    '{"type":3,"timestamp":1,"data":{"image":"' + "QUJD" * 7_500_000 + ' %s"}}',
    '{"type":3,"timestamp":2,"data":{"inputType":"%s","text":"hello"}}',
    '{"type":3, "timestamp" : 3,"data":{"n":[1e999,2.0,-0,'
    + "9" * 5_000
    + '],"to":"%s"}}',
    '{"type":3,"timestamp":4,"data":{"half":"x\\ud83d","both":"\\ud83d %s","k":1,"k":2}}',
]


def make_edge_case_events(address):
    return [template % address for template in EDGE_CASE_EVENTS]


def test_edge_case_events_are_preserved_by_batch_and_streaming_jobs(
    spark, store, tmp_path
):
    original_conf = spark.conf.getAll
    events_json = f"[{','.join(make_edge_case_events('ann@mail.example'))}]"
    expected = make_edge_case_events("[REDACTED]")
    json_with_extra_event = events_json[:-1] + ',{"type":3,"timestamp":9}]'
    uploads = [
        recording(1, json_with_extra_event, edits=[edit("cut", 9, 9)]),
        recording(2, events_json[:80_000]),
    ]
    folder = write_tables(tmp_path, {"recordings": uploads})
    recordings = read_table(spark, folder, "recordings")

    statuses = events.validate(recordings).select("status", "event_count")
    assert_same_rows(statuses, [("ok", 6), ("malformed", None)])
    assert recording_tables.write_events(recordings, store).count() == 6
    published_json = (
        recording_publish.publish_recordings(recordings, store).first().events_json
    )
    is_exact = published_json == f"[{','.join(expected)}]"
    assert is_exact

    recordings_stream = stream_table(spark, folder, "recordings")
    intake.start_recording_intake(recordings_stream, store).awaitTermination()
    batch_events = recording_tables.write_redacted_events(recordings, store)
    for stored in (batch_events, store.read_appended(intake.EVENTS_TABLE)):
        rows = sorted(
            as_tuples(stored.filter("pos < 5").select("pos", "changed", "event_json"))
        )
        assert [row[1:] == (False, text) for row, text in zip(rows, expected)] == [
            True
        ] * 5
    assert spark.conf.getAll == original_conf


def test_200k_injected_clicks_are_published_and_flagged(spark, store):
    _, uploads = make_events_and_recordings(
        spark, *(edit("click", n, node=1) for n in range(200_000))
    )
    published = recording_publish.publish_recordings(uploads, store)
    published_events = recording_publish.parse_published_events(published)
    assert_same_rows(
        published_events.groupBy("injected").count(),
        [(True, 200_000), (False, len(TIMES))],
    )


def test_publishing_handles_extreme_timestamps(spark, store):
    extreme_events = [
        {"type": 2, "timestamp": -MAX_LONG},
        {"type": 3, "timestamp": MAX_LONG},
    ]
    extreme_edits = [edit("speed", 0, 5, 1e-300), edit("click", MAX_LONG, node=1)]
    uploads = [
        recording(1, extreme_events),
        recording(2, [event(2, 0), event(3, 9)], edits=extreme_edits),
    ]
    published = recording_publish.publish_recordings(
        make_df(spark, "recordings", uploads), store
    )
    assert recording_publish.parse_published_events(published).count() == 5


@pytest.mark.parametrize("written", [[event(2, 5), event(3, 0)], "[{"])
def test_check_published_raises_on_invalid_recording(spark, written):
    with pytest.raises(RuntimeError, match="unsound"):
        recording_publish.check_published(
            make_df(spark, "recordings", [recording(1, written)])
        )
