"""Replay-safe cuts for recordings.

A player builds the screen from a snapshot and the subsequent mutations, inputs and scrolls, so
dropping one of them breaks every later event that depends on it. This module ends each gap with the
minimal set of bridge events needed to restore the screen state at that point.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_add, when

from studwork.functions import json_text
from studwork.operators.frames import union_all
from studwork.operators.recordings.events import (
    PAGE_LOAD,
    SNAPSHOT,
    coalesce_to_max_time,
    restamp,
    restamp_expr,
    running_window,
    with_seq,
)
from studwork.operators.recordings.player import (
    Playback,
    alters_page,
    alters_screen,
    play,
)
from studwork.operators.recordings.timeline import with_cut_flag
from studwork.sources.scratch import materialize

_BRIDGE_SCHEMA = (
    "recording_id bigint, resume_seq int, resume_ms bigint,"
    " step int, pos int, event_type int, origin string, event_json string"
)


def replay_safe_cut(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Apply cuts while preserving the screen state that each remaining event depends on.

    Returns the resulting events as ``event_json``, with their playback order in ``seq``. ``origin``
    is ``kept``, ``rebuilt`` for a new snapshot after a gap that altered the page, or ``moved`` for
    a gap's last page load and each node's last input and scroll. A snapshot resets the input and
    scroll state of all nodes, so those events are re-emitted after it even if they preceded the
    gap. Bridge events take the timestamp of the first event after the gap, so no event remains
    inside a cut range. ``pos`` is null for a rebuilt snapshot.
    """
    gap_plan = materialize(_plan_gaps(with_cut_flag(events, recordings)))
    timed_df = gap_plan.withColumn(
        "resume_at", coalesce_to_max_time(try_add("start_ms", "resume_ms"))
    )
    page_loads = timed_df.filter("ends_loads").withColumns(
        {
            "origin": lit("moved"),
            "step": lit(-1),
            "event_json": restamp_expr("event_json", "resume_at"),
        }
    )
    emit_bridges = partial(_iter_bridge_events, json_text.Reader())
    screen_events = play(
        timed_df.filter("builds_screen"), ["seq"], emit_bridges, _BRIDGE_SCHEMA
    )
    bridge_events = union_all(
        [page_loads.select(screen_events.columns), screen_events]
    ).withColumns({"seq": col("resume_seq") - 1, "t_ms": col("resume_ms")})
    uncut_events = gap_plan.filter("NOT is_cut").withColumn("origin", lit("kept"))
    return with_seq(union_all([uncut_events, bridge_events]), "seq", "step").select(
        "recording_id", "seq", "pos", "t_ms", "event_type", "origin", "event_json"
    )


def _plan_gaps(events: DataFrame) -> DataFrame:
    """Identify gaps (runs of consecutive cut events) and flag the events needed to bridge them.

    ``resume_seq`` and ``resume_ms`` come from the first event after the gap. ``ends_loads`` and
    ``ends_changes`` flag a gap's last page load and last screen-altering event. ``builds_screen``
    flags the screen-altering events from a snapshot through an ``ends_changes`` event; only these
    need to be replayed.
    """
    event_type = col("event_type")
    seq = col("seq")
    reverse_window = running_window(seq.desc())
    next_uncut = F.min(when(~col("is_cut"), struct("seq", "t_ms"))).over(reverse_window)

    def is_last_in_gap(condition: Column) -> Column:
        lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
        next_match_seq = F.min(when(condition, seq)).over(lookahead_window)
        is_last_match = coalesce(next_match_seq, "resume_seq") >= col("resume_seq")
        return col("is_cut") & condition & is_last_match

    page_window = Window.partitionBy("recording_id", "page_no")
    last_required_seq = F.max(when(col("ends_changes"), seq)).over(page_window)
    is_required = (col("page_no") > 0) & (seq <= last_required_seq)
    return (
        with_seq(events)
        .withColumn("page_no", count_if(event_type == SNAPSHOT).over(running_window()))
        .withColumns({"resume_seq": next_uncut["seq"], "resume_ms": next_uncut["t_ms"]})
        .withColumns(
            {
                "alters_page": alters_page(),
                "ends_loads": is_last_in_gap(event_type == PAGE_LOAD),
                "ends_changes": is_last_in_gap(alters_screen()),
            }
        )
        .withColumn("builds_screen", alters_screen() & is_required)
    )


def _iter_bridge_events(reader: json_text.Reader, playback: Playback) -> Iterator[dict]:
    """Yield the events that restore the screen at the end of each gap, numbered by ``step``.

    Gaps can be arbitrarily long, so only a gap's start and the nodes it touched are held in memory.
    """
    start_seq, page_changed, dirty_nodes = None, False, set()
    for row, page in playback:
        if row["is_cut"]:
            start_seq = start_seq or row["seq"]
            page_changed = page_changed or row["alters_page"]
            if not page_changed and (target_node := page.find(row["data"].get("id"))):
                dirty_nodes.add(target_node)
        if not row["ends_changes"]:
            continue
        timestamp = row["resume_at"]
        if page_changed:
            snapshot = {
                "type": SNAPSHOT,
                "timestamp": timestamp,
                "data": {"node": page.snapshot()},
            }
            rebuilt_event = {
                "pos": None,
                "event_type": SNAPSHOT,
                "event_json": json_text.write(snapshot),
            }
            yield row | rebuilt_event | {"origin": "rebuilt", "step": 0}
            start_seq, dirty_nodes = 0, {node for node, _ in page.walk()}
        for latest_event in (
            event for node in dirty_nodes for event in node.state.values()
        ):
            if latest_event["seq"] >= start_seq:
                moved_event = {
                    name: latest_event[name] for name in ("pos", "event_type")
                }
                moved_event["event_json"] = restamp(
                    reader, latest_event["event_json"], timestamp
                )
                yield row | moved_event | {
                    "origin": "moved",
                    "step": latest_event["seq"],
                }
        start_seq, page_changed, dirty_nodes = None, False, set()
