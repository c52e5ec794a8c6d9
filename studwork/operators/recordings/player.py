"""Reconstruct screen state by replaying each recording in a single pass.

Spark filters the relevant events, unions them with the requested points in time, and sorts by
recording and time. Each task then streams its rows, keeping only the current page in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    col,
    count,
    last,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studwork.functions.json_text import Reader, as_integer, as_object, as_text
from studwork.operators.frames import union_all
from studwork.operators.recordings.annotations import extract_cues
from studwork.operators.recordings.events import (
    DETAIL_TYPES,
    INPUT,
    PAGE_CHANGE,
    PAGE_LOAD,
    SCROLL,
    SNAPSHOT,
    ScanFilter,
    is_change,
    is_click,
    running_window,
)
from studwork.operators.recordings.page_tree import Page
from studwork.session import limit_arrow_batches

# One recording's rows in order, each paired with the page state after applying it.
Playback = Iterator[tuple[dict, Page]]

_ROWS_PER_BATCH = 2_000
_NODE_SCHEMA = (
    "recording_id bigint, annotation_pos int, node_id bigint, parent_id bigint, child_no int,"
    " tag_name string, text_content string, input_text string, scroll_x int, scroll_y int"
)
_STEP_SCHEMA = (
    "recording_id bigint, step_no int, pos int, t_ms bigint, action string, href string,"
    " typed_text string, node_id bigint, found boolean, text_content string, locator string"
)


def alters_page() -> Column:
    """Return whether an event is a snapshot or a DOM mutation. Never null."""
    return col("event_type").eqNullSafe(SNAPSHOT) | is_change(PAGE_CHANGE)


def alters_screen() -> Column:
    """Return whether an event changes the DOM, an input value or a scroll position. Never null."""
    return alters_page() | is_change(INPUT, SCROLL)


def play(
    df: DataFrame,
    order_by: Sequence[Column | str],
    extract: Callable[[Playback], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Replay each recording sorted by ``order_by`` and return the rows that ``extract`` yields.

    Only events that alter the screen keep their ``event_json``. Input and scroll rows are stored
    with their parsed ``data`` in the target node's ``state``, keyed by source.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        recordings = groupby(sorted_rows, itemgetter("recording_id"))
        reader = Reader()
        results = (
            row
            for _, group in recordings
            for row in extract(_iter_playback(group, reader))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    # The window forces Spark to keep each recording in one partition. A repartition would not:
    # after a union it can be optimized away, and the union's inputs are then coalesced differently.
    return (
        df.withColumn("event_json", when(alters_screen(), col("event_json")))
        .drop("data")
        .withColumn("turn", row_number().over(running_window(*order_by)))
        .sortWithinPartitions("recording_id", *order_by)
        .mapInArrow(replay_partition, schema)
    )


def build_cue_scan_filter() -> ScanFilter:
    """Build the scan filter for ``pages_at_cues``: screen-altering events up to the last cue."""
    return ScanFilter(
        DETAIL_TYPES, alters_screen(), until_ms=array_max("annotations.t_ms")
    )


def pages_at_cues(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return one row per timed annotation and DOM node, after replaying events up to that time."""
    cues = extract_cues(recordings).select(
        "recording_id", "t_ms", "mark.annotation_pos"
    )
    replay_df = union_all([events.where(alters_screen()), cues])
    return play(
        replay_df, ["t_ms", asc_nulls_last("pos")], _iter_nodes_at_cues, _NODE_SCHEMA
    )


def extract_browser_steps(events: DataFrame) -> DataFrame:
    """Return one row per page load, click and input, with the URL and target node's locator.

    ``found`` indicates whether the node is on the page at that time. Typed text is not redacted.
    """
    is_load = col("event_type") == PAGE_LOAD
    is_input = is_change(INPUT)
    action = when(is_load, "open").when(is_click(), "click").when(is_input, "type")
    latest_load = last(when(is_load, col("data")), ignorenulls=True).over(
        running_window()
    )
    replay_df = events.where(alters_page() | action.isNotNull()).withColumns(
        {
            "action": action,
            "step_no": count(action).over(running_window()),
            "href": latest_load["href"],
            "typed_text": when(is_input, col("data.text")),
            "node_id": when(~is_load, col("data.id")),
        }
    )
    return play(replay_df, ["t_ms", "pos"], _iter_steps_with_locators, _STEP_SCHEMA)


def _iter_playback(rows: Iterable[dict], reader: Reader) -> Playback:
    page = Page()
    for row in rows:
        if row["event_json"]:
            data = row["data"] = as_object(
                reader.members(row["event_json"]).get("data")
            )
            if row["event_type"] == SNAPSHOT:
                page = Page(data.get("node"))
            elif data["source"] == PAGE_CHANGE:
                page.apply(data)
            elif node := page.find(data.get("id")):
                node.state[data["source"]] = row
        yield row, page


def _iter_nodes_at_cues(playback: Playback) -> Iterator[dict]:
    for row, page in playback:
        if row["annotation_pos"] is None:
            continue
        for node, sibling_index in page.walk():
            data_by_source = {
                source: event["data"] for source, event in node.state.items()
            }
            input_data = data_by_source.get(INPUT, {})
            scroll_data = data_by_source.get(SCROLL, {})
            yield row | {
                "node_id": node.id,
                "parent_id": node.parent and node.parent.id,
                "child_no": sibling_index,
                "tag_name": node.text("tagName"),
                "text_content": node.text("textContent"),
                "input_text": as_text(input_data.get("text")),
                "scroll_x": as_integer(scroll_data.get("x"), 32),
                "scroll_y": as_integer(scroll_data.get("y"), 32),
            }


def _iter_steps_with_locators(playback: Playback) -> Iterator[dict]:
    for row, page in playback:
        if row["action"] == "open":
            yield row
        elif row["action"] and (node := page.find(row["node_id"])):
            node_fields = {
                "text_content": node.text("textContent"),
                "locator": node.locator(),
            }
            yield row | node_fields | {"found": True}
        elif row["action"]:
            yield row | {"found": False}
