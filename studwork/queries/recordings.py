"""Queries that parse, edit and annotate browser session recordings."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studwork.operators.frames import union_all
from studwork.operators.recordings import annotations, events, player, replay, timeline
from studwork.plans import recording_publish, recording_tables
from studwork.queries.workspace import scratch_store
from studwork.sources.parquet import read_table
from studwork.sources.schemas import RECORDING_TABLES


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the recordings' events, one per row in playback order."""
    return recording_tables.write_events(
        _read_recordings(spark, folder), scratch_store(spark)
    )


def log_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each recording is a well-formed, replayable event log."""
    return events.validate(_read_recordings(spark, folder)).distinct()


def log_redact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the events with passwords, email addresses, tokens and card numbers redacted."""
    return recording_tables.write_redacted_events(
        _read_recordings(spark, folder), scratch_store(spark)
    )


def log_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each recording's cuts and renumber the remaining events."""
    remaining_events = timeline.cut(*_load_events_and_recordings(spark, folder))
    return events.with_seq(remaining_events).select(
        "recording_id", "pos", "seq", "t_ms", "event_type"
    )


def log_replay_safe_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the cuts and insert new page snapshots so the remaining events replay correctly."""
    return replay.replay_safe_cut(
        *_load_events_and_recordings(spark, folder, events.DETAIL_TYPES)
    )


def log_inject(spark: SparkSession, folder: str) -> DataFrame:
    """Inject each recording's requested clicks and renumber its events."""
    events_with_clicks = timeline.inject_clicks(
        *_load_events_and_recordings(spark, folder, ["data"])
    )
    sequenced_events = events.with_seq(
        events.with_data_fields(events_with_clicks), *timeline.ORDER_WITH_CLICKS
    )
    return sequenced_events.select(
        "recording_id", "seq", "t_ms", "event_type", "source", "node_id", "injected"
    )


def log_retime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each event's playback time after applying its recording's speed edits."""
    retimed_events = timeline.retime(*_load_events_and_recordings(spark, folder))
    return retimed_events.select("recording_id", "pos", "t_ms", "new_t_ms")


def log_compress_idle(spark: SparkSession, folder: str) -> DataFrame:
    """Cap idle gaps at two seconds, then scale playback times to ten minutes per recording."""
    parsed_events, _ = _load_events_and_recordings(spark, folder)
    compressed_events = timeline.compress_idle(parsed_events)
    return compressed_events.select(
        "recording_id", "pos", "t_ms", "compact_ms", "fitted_ms"
    )


def log_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return draft annotations for each recording's key moments."""
    return recording_tables.write_draft_annotations(
        _read_recordings(spark, folder), scratch_store(spark)
    )


def log_annotate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with the annotation active at its timestamp."""
    parsed_events, recordings = _load_events_and_recordings(spark, folder)
    return annotations.annotate(
        parsed_events.select("recording_id", "pos", "t_ms"), recordings
    )


def log_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Build each recording's table of contents, with times adjusted for speed edits."""
    return annotations.build_table_of_contents(
        *_load_events_and_recordings(spark, folder)
    )


def recording_edit_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all edits and redactions, publish the recordings and return their events as written."""
    published = recording_publish.publish_recordings(
        _read_recordings(spark, folder), scratch_store(spark)
    )
    return recording_publish.parse_published_events(published)


def bookmark_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each recording's draft bookmarks as Markdown for the player, and read them back."""
    exported = recording_tables.export_bookmarks(
        _read_recordings(spark, folder), scratch_store(spark)
    )
    return exported.drop("file_name")


def log_page_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the DOM nodes at each annotation so cues can be checked without a player."""
    return _apply_to_recording_tables(
        spark, folder, player.pages_at_cues, player.build_cue_scan_filter()
    )


def log_test_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each recording to browser test steps, with a locator for every target element."""
    return _apply_to_recording_tables(
        spark,
        folder,
        lambda parsed_events, _: player.extract_browser_steps(parsed_events),
    )


def _apply_to_recording_tables(
    spark: SparkSession,
    folder: str,
    operator: Callable[[DataFrame, DataFrame], DataFrame],
    details: Collection[str] = events.DETAIL_TYPES,
) -> DataFrame:
    def apply_to_table(table: str) -> DataFrame:
        df = operator(*_load_events_and_recordings(spark, folder, details, table))
        return df.select(lit(table).alias("table_name"), "*")

    return union_all(map(apply_to_table, RECORDING_TABLES))


def _read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recordings")


def _load_events_and_recordings(
    spark: SparkSession,
    folder: str,
    details: Collection[str] = (),
    table: str = "recordings",
) -> tuple[DataFrame, DataFrame]:
    uploads = read_table(spark, folder, table)
    return events.scan_events(uploads, details), events.deduplicate_recordings(uploads)
