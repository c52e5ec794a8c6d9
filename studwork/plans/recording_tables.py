"""Tables derived from session recordings. The source recordings are never modified."""

from functools import partial

from pyspark.sql import DataFrame

from studwork.operators.recordings import events
from studwork.operators.recordings.annotations import (
    generate_bookmarks,
    bookmarks_as_cues,
)
from studwork.operators.recordings.redaction import redact
from studwork.sources.recording_files import (
    build_annotation_documents,
    write_annotation_files,
)
from studwork.sources.scratch import staged
from studwork.sources.store import TableStore
from studwork.sources.task_files import read_text_file

EVENTS_TABLE = "recording_events"
REDACTED_EVENTS_TABLE = "redacted_events"
DRAFT_ANNOTATIONS_TABLE = "draft_annotations"
BOOKMARK_FILES = "bookmark_files"
BOOKMARK_FILE_LIST_TABLE = "bookmark_file_list"
UNREADABLE_RECORDINGS_TABLE = "unreadable_recordings"


def write_events(recordings: DataFrame, store: TableStore) -> DataFrame:
    """Write one row per event in playback order, and a table of recordings that yielded none."""
    scanned_df = events.with_data_fields(events.scan_events(recordings, ["data"]))
    events_df = events.with_seq(scanned_df).select(
        "recording_id",
        "pos",
        "seq",
        "t_ms",
        "event_type",
        "source",
        "node_id",
        "text",
        "href",
    )
    stored_df = store.replace(EVENTS_TABLE, events_df)
    ids_without_events = recordings.select("recording_id").subtract(
        stored_df.select("recording_id")
    )
    with staged(ids_without_events) as staged_ids:
        statuses = events.validate(recordings.join(staged_ids, "recording_id", "semi"))
        store.replace(
            UNREADABLE_RECORDINGS_TABLE,
            statuses.select("recording_id", "status").distinct(),
        )
    return stored_df


def write_redacted_events(recordings: DataFrame, store: TableStore) -> DataFrame:
    """Write every event as JSON with sensitive values redacted."""
    parsed_df = events.parse(events.deduplicate_recordings(recordings))
    redacted_df = redact(events.explode_events(parsed_df)).select(
        "recording_id", "pos", "text", "href", "changed", "event_json"
    )
    return store.replace(REDACTED_EVENTS_TABLE, redacted_df)


def write_draft_annotations(recordings: DataFrame, store: TableStore) -> DataFrame:
    """Write draft bookmarks, sorted within partitions by recording, section and bookmark."""
    drafts = generate_bookmarks(events.scan_events(recordings, ["data"]))
    sorted_drafts = drafts.sortWithinPartitions(
        "recording_id", "section_no", "bookmark_no"
    )
    return store.replace(DRAFT_ANNOTATIONS_TABLE, sorted_drafts)


def export_bookmarks(recordings: DataFrame, store: TableStore) -> DataFrame:
    """Export each recording's draft bookmarks as a Markdown file for the player.

    The files atomically replace the previous export and are in ``store.location(BOOKMARK_FILES)``.
    Returns the stored file manifest, with each file's contents read back into ``markdown``.
    """
    cues = bookmarks_as_cues(
        generate_bookmarks(events.scan_events(recordings, ["data"]))
    )
    with staged(build_annotation_documents(cues, recordings)) as documents:
        folder = store.save(BOOKMARK_FILES, partial(write_annotation_files, documents))
        manifest = documents.drop("markdown").withColumnRenamed(
            "cue_count", "bookmark_count"
        )
        manifest = store.replace(BOOKMARK_FILE_LIST_TABLE, manifest)
    return manifest.withColumn(
        "markdown", read_text_file(store.spark, folder, "file_name")
    )
