"""Ingest session recordings as they are uploaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from studwork.functions.aggregates import total
from studwork.operators.frames import union_all
from studwork.operators.recordings import events
from studwork.operators.recordings.redaction import redact
from studwork.session import run_concurrently
from studwork.sources.scratch import staged
from studwork.sources.store import TableStore
from studwork.streaming.copies import deduplicate_stream
from studwork.streaming.runner import start_stream

ACCEPTED_TABLE = "intake_recordings"
QUARANTINE_TABLE = "intake_quarantine"
EVENTS_TABLE = "intake_events"


def start_recording_intake(
    recordings: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Validate new recordings, store redacted events for valid ones, and quarantine the rest."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("received_on", to_date("received_at"))
        with staged(events.parse(dated_df)) as parsed_df:
            statuses_df = events.summarize_validation(parsed_df, "received_on")
            valid_events_df = events.explode_events(
                parsed_df.filter(events.status() == "ok"), "received_on"
            )
            redacted_df = redact(valid_events_df).select(
                "recording_id",
                "received_on",
                "pos",
                "t_ms",
                "event_type",
                "changed",
                "event_json",
            )
            outputs = {
                EVENTS_TABLE: redacted_df,
                ACCEPTED_TABLE: statuses_df.filter("status = 'ok'"),
                QUARANTINE_TABLE: statuses_df.filter("status != 'ok'"),
            }
            run_concurrently(
                store.spark,
                *(
                    partial(store.append, name, df, batch_id)
                    for name, df in outputs.items()
                ),
            )

    uploads_df = recordings.select("recording_id", "received_at", "events_json")
    new_uploads_df = deduplicate_stream(uploads_df, "recording_id")
    return start_stream(
        "recording_intake", new_uploads_df, store, write_batch, interval
    )


def daily_intake(store: TableStore) -> DataFrame:
    """Aggregate stored recording counts, event counts and playback duration by date received."""
    accepted_df = store.read_appended(
        ACCEPTED_TABLE, "received_on date, status string, duration_ms bigint"
    )
    rejected_df = store.read_appended(
        QUARANTINE_TABLE, "received_on date, status string"
    )
    events_df = store.read_appended(EVENTS_TABLE, "received_on date, changed boolean")
    return (
        union_all([accepted_df, rejected_df, events_df])
        .groupBy("received_on")
        .agg(
            count_if(col("status") == "ok").alias("accepted"),
            count_if(col("status") != "ok").alias("rejected"),
            count("changed").alias("event_count"),
            count_if("changed").alias("redacted_events"),
            total("duration_ms").alias("duration_ms"),
        )
    )
