"""Edit, redact and publish raw session recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    try_add,
)

from studwork.operators.recordings import events, timeline
from studwork.operators.recordings.annotations import extract_cues
from studwork.operators.recordings.redaction import redact
from studwork.session import run_concurrently
from studwork.sources.scratch import materialize, scratch_scope
from studwork.sources.store import TableStore

PUBLISHED_RECORDINGS_TABLE = "published_recordings"
PUBLISHED_ANNOTATIONS_TABLE = "published_annotations"
QUARANTINE_TABLE = "recording_quarantine"


def publish_recordings(recordings: DataFrame, store: TableStore) -> DataFrame:
    """Apply cuts, clicks, speed changes and redaction to valid recordings; quarantine the rest.

    Overwrites and returns the published recordings table, which has one JSON array per row. Also
    overwrites the annotations table, retimed to the new timeline. All edits refer to the original
    timeline. The arrays are read back and validated before they replace the previous version. The
    raw JSON is shuffled and parsed once.
    """
    spark = store.spark
    with scratch_scope(spark):
        parsed_df, speed_marks = run_concurrently(
            spark,
            lambda: materialize(
                events.parse(events.deduplicate_recordings(recordings))
            ),
            lambda: materialize(
                timeline.build_speed_marks(events.deduplicate_recordings(recordings))
            ),
        )
        edited_recordings = _assemble_recordings(
            _apply_edits(parsed_df.filter(events.status() == "ok"), speed_marks)
        )
        published, _ = run_concurrently(
            spark,
            lambda: store.replace(
                PUBLISHED_RECORDINGS_TABLE, edited_recordings, check=check_published
            ),
            lambda: store.replace(
                QUARANTINE_TABLE,
                events.summarize_validation(parsed_df).filter("status != 'ok'"),
            ),
        )
        store.replace(
            PUBLISHED_ANNOTATIONS_TABLE,
            _retime_annotations(parsed_df, speed_marks, published),
        )
    return published


def check_published(published: DataFrame) -> None:
    """Raise unless every JSON array parses, contains only events and is in timestamp order."""
    invalid_df = events.validate(published).filter(
        "status = 'malformed' OR bad_elements > 0 OR backward_steps > 0"
    )
    invalid_count, example_id = invalid_df.agg(
        count("*"), F.min("recording_id")
    ).first()
    if invalid_count:
        raise RuntimeError(
            f"{invalid_count} published recordings are unsound, for example {example_id}"
        )


def parse_published_events(published: DataFrame) -> DataFrame:
    """Parse the published JSON arrays, as written, into one row per event."""
    event_with_flag = inline(arrays_zip("events", "injected"))
    return (
        events.parse(published, ["data"])
        .select("recording_id", event_with_flag)
        .selectExpr(
            "recording_id",
            "events.pos + 1 AS seq",
            "events.event_type",
            "injected",
            "events.data.text",
            "events.data.href",
            "events.timestamp_ms",
        )
    )


def _apply_edits(parsed_df: DataFrame, speed_marks: DataFrame) -> DataFrame:
    events_with_clicks = timeline.inject_clicks(
        events.explode_events(parsed_df), parsed_df
    )
    events_with_marks = timeline.with_latest_marks(
        events_with_clicks, cut=timeline.build_cut_marks(parsed_df), speed=speed_marks
    )
    offset_ms = events.coalesce_to_max_time(
        rint(timeline.playback_time()).try_cast("bigint")
    )
    timestamp = events.coalesce_to_max_time(try_add("start_ms", "offset_ms"))
    return (
        redact(events_with_marks.filter(col("injected") | ~timeline.is_cut()))
        .withColumn("offset_ms", offset_ms)
        .withColumn("event_json", events.restamp_expr("event_json", timestamp))
    )


def _assemble_recordings(edited_events: DataFrame) -> DataFrame:
    """Aggregate to one row per recording, with its JSON array and per-event ``injected`` flags."""
    sorted_events = sort_array(
        collect_list(struct(*timeline.ORDER_WITH_CLICKS, "event_json"))
    )
    recordings = edited_events.groupBy("recording_id").agg(
        sorted_events.alias("events"), F.min("offset_ms").alias("lead_in_ms")
    )
    json_array = concat(lit("["), array_join("events.event_json", ","), lit("]"))
    return recordings.select(
        "recording_id", json_array.alias("events_json"), "events.injected", "lead_in_ms"
    )


def _retime_annotations(
    recordings: DataFrame, speed_marks: DataFrame, published: DataFrame
) -> DataFrame:
    """Retime the cues. Player time is relative to the first event, which a cut may have changed."""
    annotations = extract_cues(recordings).select("recording_id", "t_ms", "mark.*")
    retimed_ms = greatest(rint(timeline.playback_time()) - col("lead_in_ms"), lit(0))
    return (
        timeline.with_latest_marks(annotations, speed=speed_marks)
        .join(published.select("recording_id", "lead_in_ms"), "recording_id")
        .withColumn("t_ms", events.coalesce_to_max_time(retimed_ms.try_cast("bigint")))
        .drop("speed", "lead_in_ms")
    )
