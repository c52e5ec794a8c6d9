"""Timeline edits for recordings: cuts, click injection, speed changes and idle compression."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    posexplode,
    struct,
    to_json,
    try_add,
    try_divide,
    when,
)

from studwork.functions.aggregates import alias_expressions
from studwork.operators.frames import union_all
from studwork.operators.recordings.events import (
    CHANGE,
    CLICK,
    DATA_FIELD_TYPES,
    MOUSE_ACTION,
    coalesce_to_max_time,
    running_window,
    recording_window,
)

# On timestamp ties, recorded events sort before injected clicks.
ORDER_WITH_CLICKS = ("t_ms", "injected", "pos")


def with_latest_marks(df: DataFrame, **marks: DataFrame) -> DataFrame:
    """As-of join each row to its recording's latest marks at or before its ``t_ms``, in one pass.

    Each marks DataFrame has ``recording_id``, ``t_ms`` and a ``mark`` struct, which is added as a
    column named after its keyword argument. Timestamp ties resolve to the greatest mark.
    """
    as_of_window = running_window("t_ms", *map(asc_nulls_last, marks))
    mark_dfs = [
        mark_df.withColumnRenamed("mark", name) for name, mark_df in marks.items()
    ]
    return (
        union_all([df.withColumn("is_row", lit(True)), *mark_dfs])
        .withColumns(
            {name: last(name, ignorenulls=True).over(as_of_window) for name in marks}
        )
        .filter("is_row")
        .select(*df.columns, *marks)
    )


def extract_edits(recordings: DataFrame, action: str) -> DataFrame:
    """Return one row per edit with the given ``action``; ``pos`` is its index in ``edits``."""
    return (
        recordings.select("recording_id", posexplode("edits").alias("pos", "edit"))
        .select("recording_id", "pos", "edit.*")
        .filter(col("action") == action)
    )


def build_cut_marks(recordings: DataFrame) -> DataFrame:
    """Build a mark at the start of each cut, holding the running maximum of cut end times."""
    max_end_ms = F.max("to_ms").over(running_window("from_ms"))
    return (
        extract_edits(recordings, "cut")
        .filter("from_ms <= to_ms")
        .select(
            "recording_id",
            col("from_ms").alias("t_ms"),
            struct(max_end_ms.alias("until")).alias("mark"),
        )
    )


def is_cut() -> Column:
    """Return whether a row falls within its latest ``cut`` mark. Both bounds are inclusive."""
    return expr("(t_ms <= cut.until) IS TRUE")


def with_cut_flag(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``is_cut``, which is true for events within a cut range."""
    marked_df = with_latest_marks(events, cut=build_cut_marks(recordings))
    return marked_df.withColumn("is_cut", is_cut()).drop("cut")


def cut(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Drop events within a cut range without shifting later timestamps."""
    return with_cut_flag(events, recordings).filter("NOT is_cut").drop("is_cut")


def inject_clicks(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add the requested clicks, flagged as ``injected``, to recordings that have events.

    A click's ``pos`` is its index in the list of edits; see ``ORDER_WITH_CLICKS``.
    """
    click_edits = (
        extract_edits(recordings, "click")
        .filter("node IS NOT NULL AND from_ms >= 0")
        .select(
            "recording_id",
            "pos",
            col("from_ms").alias("t_ms"),
            lit(CHANGE).alias("event_type"),
            "node",
        )
    )
    fields = {"source": lit(MOUSE_ACTION), "type": lit(CLICK), "id": col("node")}
    data = {
        name: fields.get(name, lit(None)).cast(dtype)
        for name, dtype in DATA_FIELD_TYPES.items()
    }
    click_event = struct(
        col("event_type").alias("type"),
        coalesce_to_max_time(try_add("start_ms", "t_ms")).alias("timestamp"),
        struct(alias_expressions(fields)).alias("data"),
    )
    payload = {
        "data": struct(alias_expressions(data)),
        "event_json": to_json(click_event),
    }
    filled_cols = {
        name: coalesce(name, payload[name]) for name in payload.keys() & events.columns
    }
    return (
        union_all([events, click_edits])
        .withColumn("start_ms", F.max("start_ms").over(recording_window()))
        .filter("start_ms IS NOT NULL")
        .withColumns({**filled_cols, "injected": col("node").isNotNull()})
        .drop("node")
    )


def compute_speed_changes(recordings: DataFrame) -> DataFrame:
    """Compute the highest active ``factor`` from each ``t_ms`` where a speed edit starts or ends.

    Avoids comparing edits pairwise. At one level, each edit spans the boundary between two aligned
    blocks of ``2**level`` ms, covering a suffix of the first and a prefix of the second. Within a
    block, two running maxima therefore give the fastest edit of that level at any time, and there
    are at most 63 levels to check.
    """
    endpoints = (
        extract_edits(recordings, "speed")
        .filter(
            "0 <= from_ms AND from_ms < to_ms AND 0 < factor AND factor < double('infinity')"
        )
        .withColumn("own_level", expr("length(bin(from_ms ^ to_ms)) - 1"))
        .withColumn("levels", collect_set("own_level").over(recording_window()))
        .withColumn("level", explode("levels"))
        .withColumn("t_ms", explode(array("from_ms", "to_ms")))
    )

    def max_factor_at(endpoint_col: str) -> Column:
        return F.max(
            when(expr(f"level = own_level AND t_ms = {endpoint_col}"), col("factor"))
        )

    block_window = Window.partitionBy(
        "recording_id", "level", expr("shiftright(t_ms, level)")
    )
    lookahead_window = block_window.orderBy(-col("t_ms")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_max = max_factor_at("from_ms").over(block_window.orderBy("t_ms"))
    suffix_max = max_factor_at("to_ms").over(lookahead_window)
    return (
        endpoints.withColumn("fastest", greatest(prefix_max, suffix_max))
        .groupBy("recording_id", "t_ms")
        .agg(coalesce(F.max("fastest"), lit(1.0)).alias("factor"))
    )


def build_speed_marks(recordings: DataFrame) -> DataFrame:
    """Build a mark at each speed change, with the new ``factor`` and cumulative playback time."""
    time_window = recording_window().orderBy("t_ms")
    elapsed_ms = col("t_ms") - lag("t_ms", default=0).over(time_window)
    new_t_ms = F.sum("playing_time").over(time_window).alias("new_t_ms")
    return (
        compute_speed_changes(recordings)
        .withColumn(
            "playing_time", elapsed_ms / lag("factor", default=1.0).over(time_window)
        )
        .select(
            "recording_id", "t_ms", struct("t_ms", "factor", new_t_ms).alias("mark")
        )
    )


def playback_time() -> Column:
    """Convert a row's ``t_ms`` to playback time using its latest ``speed`` mark."""
    adjusted_ms = expr("speed.new_t_ms + (t_ms - speed.t_ms) / speed.factor")
    return coalesce(adjusted_ms, col("t_ms").cast("double"))


def retime(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``new_t_ms``, the playback time of each row's ``t_ms`` after applying speed edits."""
    marked_df = with_latest_marks(df, speed=build_speed_marks(recordings))
    return marked_df.withColumn("new_t_ms", playback_time()).drop("speed")


def compress_idle(
    events: DataFrame, max_gap_ms: int = 2_000, target_ms: int = 600_000
) -> DataFrame:
    """Add ``compact_ms``, with idle gaps capped, and ``fitted_ms``, scaled to span ``target_ms``."""
    gap_ms = col("t_ms") - lag("t_ms").over(recording_window().orderBy("t_ms", "pos"))
    duration_ms = F.max("compact_ms").over(recording_window())
    scaled_ms = try_divide(col("compact_ms") * float(target_ms), duration_ms)
    return (
        events.withColumn("wait", least(coalesce(gap_ms, lit(0)), lit(max_gap_ms)))
        .withColumn("compact_ms", F.sum("wait").over(running_window()))
        .withColumn("fitted_ms", coalesce(scaled_ms, lit(0.0)))
        .drop("wait")
    )
