"""Parse each recording's JSON array into one row per event.

An event is an array element with an integer ``type`` and ``timestamp``. ``pos`` is its 0-based
array index, and ``t_ms`` is its offset from the recording's earliest event. ``event_json`` is its
raw JSON as exported, and ``data`` holds the fields that jobs use.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    col,
    first,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    size,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from studwork.functions.json_text import Reader, as_integer, as_object, as_text
from studwork.functions.python_columns import apply_arrow_udf
from studwork.operators.frames import with_column_evaluated_once
from studwork.session import limit_arrow_batches

# Values of an event's ``type``.
SNAPSHOT, CHANGE, PAGE_LOAD, CUSTOM = 2, 3, 4, 5
# Values of ``data.source`` in a change event.
PAGE_CHANGE = 0
MOUSE_ACTION = 2
SCROLL = 3
INPUT = 5
# The value of ``data.type`` that identifies a mouse action as a click.
CLICK = 2

DATA_FIELD_TYPES = {
    **dict.fromkeys(["source", "type", "id"], "bigint"),
    **dict.fromkeys(["tag", "text", "href", "inputType"], "string"),
}
_DATA_FIELDS_DDL = ", ".join(
    f"{name}: {dtype}" for name, dtype in DATA_FIELD_TYPES.items()
)
# Optional event columns and their types. Position, event type and timestamp are always read.
DETAIL_TYPES = {"data": f"struct<{_DATA_FIELDS_DDL}>", "event_json": "string"}
_FIELD_CONVERTERS = [
    (name, as_text if dtype == "string" else as_integer)
    for name, dtype in DATA_FIELD_TYPES.items()
]
_EVENTS_PER_BATCH = 2_000
_MAX_TIME_MS = 2**63 - 1


class ScanFilter(list[str]):
    """A list of ``details`` columns with row filters to push down into the event scan.

    Events must satisfy ``condition``, a predicate on their type and detail columns, and occur no
    later than ``until_ms``; the scan may drop the rest. ``until_ms`` is evaluated on the recordings,
    and a null value skips the recording.
    """

    def __init__(self, details: Collection[str], condition: Column, until_ms: Column):
        super().__init__(details)
        self.condition = condition
        self.until_ms = until_ms


def recording_window() -> WindowSpec:
    """Return a window over all rows of a recording."""
    return Window.partitionBy("recording_id")


def running_window(*order: Column | str) -> WindowSpec:
    """Return a cumulative window over a recording's rows, in playback order by default."""
    window = recording_window().orderBy(*(order or ("t_ms", "pos")))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def coalesce_to_max_time(time_ms: Column) -> Column:
    """Replace an overflowed (null) time with the maximum, so one outlier cannot fail the job."""
    return coalesce(time_ms, lit(_MAX_TIME_MS))


def is_change(*sources: int) -> Column:
    """Return whether an event is a change from one of the given sources. Never null."""
    return (
        (col("event_type") == CHANGE) & col("data.source").isin(*sources)
    ).eqNullSafe(True)


def is_click() -> Column:
    """Return whether an event is a mouse click."""
    return is_change(MOUSE_ACTION) & (col("data.type") == CLICK)


def deduplicate_recordings(recordings: DataFrame) -> DataFrame:
    """Drop duplicate uploads, keeping one row per ``recording_id``."""
    return recordings.dropDuplicates(["recording_id"])


def parse(recordings: DataFrame, details: Collection[str] = DETAIL_TYPES) -> DataFrame:
    """Replace ``events_json`` with its ``element_count`` and an array of parsed ``events``.

    Both are null unless the text is exactly one well-formed JSON array, of any size or depth.
    """
    limit_arrow_batches(recordings.sparkSession)
    event_ddl = _event_struct_ddl(details)
    return_type = DataType.fromDDL(
        f"struct<element_count: bigint, events: array<{event_ddl}>>"
    )
    reader = Reader()
    arrow_type = to_arrow_type(return_type)

    def parse_batch(json_strings: pa.Array) -> pa.Array:
        return _parse_to_arrow(reader, details, arrow_type, json_strings)

    parsed_col = arrow_udf(parse_batch, return_type)(make_valid_utf8("events_json"))
    parsed_df = with_column_evaluated_once(recordings, "parsed", parsed_col)
    return parsed_df.select("*", "parsed.*").drop("events_json", "parsed")


def explode_events(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed recordings into events, with their earliest timestamp as ``start_ms``."""
    # Generator output is not inlined, so the minimum is computed per recording, not per event.
    return (
        with_column_evaluated_once(
            parsed_df, "start_ms", array_min("events.timestamp_ms")
        )
        .select("recording_id", *passthrough_cols, "start_ms", inline("events"))
        .transform(_with_offsets)
    )


def scan_events(
    recordings: DataFrame, details: Collection[str] = DETAIL_TYPES
) -> DataFrame:
    """Return the events of deduplicated recordings. Malformed recordings produce no rows.

    Deduplication runs after parsing, so only the requested ``details`` are shuffled, and windows
    over the events need no extra shuffle. With a ``ScanFilter``, ``t_ms`` is still relative to the
    recording's earliest event, even if that event is filtered out.
    """
    if isinstance(details, ScanFilter):
        return _scan_in_batches(
            recordings, list(details), details.condition, details.until_ms
        )
    if "event_json" in details:
        return _scan_in_batches(recordings, details, lit(True), lit(_MAX_TIME_MS))
    parsed_df = parse(recordings.select("recording_id", "events_json"), details)
    return explode_events(deduplicate_recordings(parsed_df))


def with_seq(events: DataFrame, *order: str) -> DataFrame:
    """Add ``seq``, a 1-based event number within each recording, in playback order by default."""
    return events.withColumn("seq", row_number().over(running_window(*order)))


def with_data_fields(events: DataFrame) -> DataFrame:
    """Add the most commonly used ``data`` fields as top-level columns."""
    source = col("data.source").try_cast("int").alias("source")
    return events.select(
        "*", source, col("data.id").alias("node_id"), "data.text", "data.href"
    )


def restamp(reader: Reader, event_json: str, timestamp_ms: int) -> str:
    """Replace the timestamp in an event's JSON, leaving the rest of the text unchanged."""
    return reader.edit_member(event_json, "timestamp", lambda *_: str(timestamp_ms))


def restamp_expr(event_json: Column | str, timestamp_ms: Column | str) -> Column:
    """Return a column expression that applies ``restamp``."""
    return apply_arrow_udf(
        partial(restamp, Reader()), "string", event_json, timestamp_ms
    )


def status() -> Column:
    """Return the validation status that indicates whether a parsed recording is playable.

    It is ``malformed`` if the input is not a single JSON array, ``empty`` if there are no events,
    ``no_snapshot`` if there is no snapshot to start playback from, and otherwise ``ok``.
    """
    return (
        when(col("element_count").isNull(), "malformed")
        .when(size("events.event_type") == 0, "empty")
        .when(array_contains("events.event_type", SNAPSHOT), "ok")
        .otherwise("no_snapshot")
    )


def summarize_validation(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each parsed recording's ``status``, event and error counts, and duration."""
    times = col("events.timestamp_ms")
    event_count = array_size(times).cast("bigint")
    out_of_order = zip_with(
        times, F.slice(times, 2, size(times)), lambda prev, curr: curr < prev
    )
    return parsed_df.select(
        "recording_id",
        *passthrough_cols,
        status().alias("status"),
        event_count.alias("event_count"),
        (col("element_count") - event_count).alias("bad_elements"),
        array_size(F.filter(out_of_order, lambda x: x))
        .cast("bigint")
        .alias("backward_steps"),
        try_subtract(array_max(times), array_min(times)).alias("duration_ms"),
    )


def validate(recordings: DataFrame) -> DataFrame:
    """Parse each row of a recordings table and return its ``summarize_validation`` result."""
    return summarize_validation(
        parse(recordings.select("recording_id", "events_json"), details=())
    )


def _event_struct_ddl(details: Collection[str]) -> str:
    fields = {"pos": "int", "event_type": "int", "timestamp_ms": "bigint"}
    fields |= {name: DETAIL_TYPES[name] for name in details}
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    return f"struct<{fields_ddl}>"


def _scan_in_batches(
    recordings: DataFrame, details: Collection[str], condition: Column, until_ms: Column
) -> DataFrame:
    """Stream events for ``scan_events`` without building an array per recording.

    With raw JSON included, that array would be larger than the recording itself. Instead, Python
    emits events as they are parsed, followed by a trailer row with what is known only at the end
    of an upload: its start time and whether it is well-formed. This allows events to be filtered
    before the shuffle.
    """
    limit_arrow_batches(recordings.sparkSession)
    uploads = recordings.where(until_ms.isNotNull()).select(
        "recording_id",
        monotonically_increasing_id().alias("upload"),
        until_ms.alias("until_ms"),
        make_valid_utf8("events_json").alias("events_json"),
    )
    schema = StructType(
        [*uploads.schema[:2], *DataType.fromDDL(_event_struct_ddl(details))]
    )
    parse_partition = partial(
        _iter_event_batches, Reader(), details, to_arrow_schema(schema)
    )
    # Nulls sort first, so a recording's first row is the trailer row of its first upload.
    upload_window = running_window("upload", "pos")
    return (
        uploads.mapInArrow(parse_partition, schema)
        .where(col("pos").isNull() | condition)
        .withColumns(
            {
                "first_upload": first("upload").over(upload_window),
                "start_ms": first("timestamp_ms").over(upload_window),
            }
        )
        .where("upload = first_upload AND start_ms IS NOT NULL AND pos IS NOT NULL")
        .select("recording_id", "start_ms", *schema.names[2:])
        .transform(_with_offsets)
    )


def _with_offsets(events: DataFrame) -> DataFrame:
    t_ms = coalesce_to_max_time(try_subtract("timestamp_ms", "start_ms"))
    return events.withColumn("t_ms", t_ms).drop("timestamp_ms")


def _iter_event_batches(
    reader: Reader,
    details: Collection[str],
    schema: pa.Schema,
    uploads: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of event and trailer rows, skipping events known to be after ``until_ms``.

    An upload's trailer row has a null ``pos``. Its timestamp is the earliest in the upload, or
    null if the upload is malformed.
    """

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.drop_columns("events_json").to_pylist()
        for key, json_bytes in zip(keys, _iter_text_buffers(batch["events_json"])):
            until_ms, start_ms = key.pop("until_ms"), None
            try:
                for event in filter(
                    None, _iter_array_elements(reader, details, json_bytes)
                ):
                    if start_ms is None or event["timestamp_ms"] < start_ms:
                        start_ms = event["timestamp_ms"]
                    # start_ms can only decrease, so an event past the cutoff is safe to drop now.
                    if min(event["timestamp_ms"] - start_ms, _MAX_TIME_MS) <= until_ms:
                        yield key | event
                if start_ms is not None:
                    yield key | {"timestamp_ms": start_ms}
            except ValueError:
                yield key

    for chunk in batched(
        chain.from_iterable(map(iter_rows, uploads)), _EVENTS_PER_BATCH
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _parse_to_arrow(
    reader: Reader,
    details: Collection[str],
    return_type: pa.StructType,
    json_strings: pa.Array,
) -> pa.Array:
    """Parse events into Arrow in batches, limiting how many are held as Python objects."""
    counts, offsets = [], [0]

    def iter_events() -> Iterator[dict]:
        for json_bytes in _iter_text_buffers(json_strings):
            counts.append(0)
            offsets.append(offsets[-1])
            try:
                for event in _iter_array_elements(reader, details, json_bytes):
                    counts[-1] += 1
                    if event:
                        offsets[-1] += 1
                        yield event
            except ValueError:
                counts[-1] = None

    list_type = return_type.field("events").type
    to_array = partial(pa.array, type=list_type.value_type)
    events = pa.concat_arrays(
        [to_array([]), *map(to_array, batched(iter_events(), _EVENTS_PER_BATCH))]
    )
    element_counts = pa.array(counts, pa.int64())
    columns = [element_counts, pa.ListArray.from_arrays(offsets, events, list_type)]
    return pa.StructArray.from_arrays(
        columns, fields=list(return_type), mask=element_counts.is_null()
    )


def _iter_text_buffers(strings: pa.Array) -> Iterator[pa.Buffer | bytes]:
    """Yield a zero-copy slice per string (scalars would copy), or empty bytes for a null."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = pairwise(memoryview(offsets).cast("q")[binary.offset :])
    for is_valid, (start, end) in zip(binary.is_valid().to_pylist(), bounds):
        yield data[start:end] if is_valid and start < end else b""


def _iter_array_elements(
    reader: Reader, details: Collection[str], json_bytes: pa.Buffer | bytes
) -> Iterator[dict | None]:
    """Yield each element of a JSON array as an event, or None if it is not a valid event."""
    # JSON syntax is ASCII, so the array can be split as Latin-1 at one byte per character. If it
    # were decoded as UTF-8, a single emoji would widen the whole string to four bytes per character.
    text = str(json_bytes, "latin-1")
    for pos, (_, element, start, end) in enumerate(reader.entries(text, "[]")):
        fields = as_object(element)
        event_type = as_integer(fields.get("type"))
        timestamp = as_integer(fields.get("timestamp"))
        if event_type is None or timestamp is None:
            yield None
            continue
        event = {
            "pos": pos,
            "event_type": as_integer(event_type, 32),
            "timestamp_ms": timestamp,
        }
        event_json = text[start:end]
        if details and not event_json.isascii():
            event_json = event_json.encode("latin-1").decode()
            fields = reader.members(event_json)
        if "data" in details:
            data = as_object(fields.get("data"))
            event["data"] = {
                name: convert(data[name])
                for name, convert in _FIELD_CONVERTERS
                if name in data
            }
        if "event_json" in details:
            event["event_json"] = event_json
        yield event
