"""Generate presenter cues, attach them to events and build a table of contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    lag,
    last,
    lead,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    when,
)

from studwork.functions.masking import mask_secrets
from studwork.functions.python_columns import apply_arrow_udf
from studwork.operators.frames import union_all
from studwork.operators.recordings.events import (
    CUSTOM,
    PAGE_LOAD,
    is_click,
    running_window,
    recording_window,
)
from studwork.operators.recordings.timeline import retime, with_latest_marks

# Custom event tags that produce a bookmark, mapped to their captions.
_TAG_CAPTIONS = {
    "submit": "Form submitted",
    "modal": "Dialog opened",
    "error": "Error shown",
    "success": "Step completed",
}
# The color and description shown in the player for each kind of bookmark.
_BOOKMARK_STYLES = {
    "navigation": ("#1F6FEB", "A new page loads."),
    "click": ("#6E7781", "The presenter clicks."),
    "submit": ("#8250DF", "The presenter sends a form."),
    "modal": ("#BF8700", "A dialog covers the page."),
    "error": ("#CF222E", "The page reports an error."),
    "success": ("#1A7F37", "The page confirms a finished step."),
}
_URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def extract_cues(recordings: DataFrame) -> DataFrame:
    """Return annotations with a non-null time as timeline marks.

    When times are equal, the annotation later in the array takes precedence.
    """
    exploded_annotations = posexplode("annotations").alias("annotation_pos", "cue")
    return (
        recordings.select("recording_id", exploded_annotations)
        .filter("cue.t_ms IS NOT NULL")
        .selectExpr(
            "recording_id",
            "cue.t_ms",
            "struct(annotation_pos, cue.section, cue.title, cue.color,"
            " cue.autopause IS TRUE AS autopause) AS mark",
        )
    )


def annotate(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add the latest annotation as of each event, or nulls before the first annotation."""
    return with_latest_marks(events, cue=extract_cues(recordings)).select(
        *events.columns, "cue.*"
    )


def generate_bookmarks(events: DataFrame) -> DataFrame:
    """Generate draft annotations for key events, starting a new section at every page load."""
    event_type = col("event_type")
    tag = col("data.tag")
    kind = (
        when(event_type == PAGE_LOAD, "navigation")
        .when(is_click(), "click")
        .when((event_type == CUSTOM) & tag.isin(*_TAG_CAPTIONS), tag)
    )
    bookmarks = (
        events.withColumn("kind", kind)
        .filter("kind IS NOT NULL")
        .withColumns(
            {
                "bookmark_no": row_number().over(running_window()),
                "section_no": count_if(event_type == PAGE_LOAD)
                .over(running_window())
                .cast("int"),
            }
        )
    )

    masked_url = apply_arrow_udf(mask_secrets, "string", coalesce("data.href", lit("")))
    url_path = nullif(regexp_extract(masked_url, _URL_PATH_PATTERN, 1), lit(""))
    captions = {
        "navigation": concat(lit("Opened "), coalesce(url_path, lit("a page"))),
        "click": concat_ws(" on element ", lit("Click"), "data.id"),
        **_TAG_CAPTIONS,
    }
    title = coalesce(
        *(when(col("kind") == name, text) for name, text in captions.items())
    )
    return bookmarks.select(
        "recording_id",
        "pos",
        "bookmark_no",
        "section_no",
        "t_ms",
        "kind",
        title.alias("title"),
    )


def bookmarks_as_cues(bookmarks: DataFrame) -> DataFrame:
    """Convert bookmarks to cues with display fields, naming each section after its page load."""
    navigation_title = when(col("kind") == "navigation", col("title"))
    section = last(navigation_title, ignorenulls=True).over(
        running_window("bookmark_no")
    )
    color_map, description_map = (
        create_map(
            [lit(value) for pair in zip(_BOOKMARK_STYLES, values) for value in pair]
        )
        for values in zip(*_BOOKMARK_STYLES.values())
    )
    return bookmarks.select(
        "recording_id",
        col("bookmark_no").alias("cue_no"),
        "section_no",
        coalesce(section, lit("Start")).alias("section"),
        "title",
        "t_ms",
        color_map[col("kind")].alias("color"),
        lit(False).alias("autopause"),
        description_map[col("kind")].alias("description"),
    )


def build_numbered_cues(annotations: DataFrame) -> DataFrame:
    """Convert presenter annotations to numbered cues like those from ``bookmarks_as_cues``.

    A new section starts whenever the section name changes.
    """
    cue_window = recording_window().orderBy("t_ms", "annotation_pos")
    is_section_start = ~col("section").eqNullSafe(lag("section").over(cue_window))
    return annotations.withColumn("opens_section", is_section_start).withColumns(
        {
            "cue_no": row_number().over(cue_window),
            "section_no": count_if("opens_section").over(cue_window),
            "description": lit(None).cast("string"),
        }
    )


def build_table_of_contents(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return each annotation's start and end times after speed edits, and its event count."""
    events_and_cues = union_all(
        [
            events.select("recording_id", "t_ms"),
            extract_cues(recordings)
            .filter("t_ms >= 0")
            .withColumnRenamed("mark", "cue"),
        ]
    )
    entry_no = count("cue").over(
        running_window("t_ms", asc_nulls_last("cue.annotation_pos"))
    )
    next_start = lead("start_ms").over(recording_window().orderBy("entry_no"))
    return (
        retime(events_and_cues, recordings)
        .withColumn("entry_no", entry_no.cast("int"))
        .groupBy("recording_id", "entry_no")
        .agg(
            F.max("cue").alias("cue"),
            F.min("t_ms").alias("t_ms"),
            F.min("new_t_ms").alias("start_ms"),
            F.max("new_t_ms").alias("last_ms"),
            count_if(col("cue").isNull()).alias("event_count"),
        )
        .withColumns(
            {
                "end_ms": coalesce(next_start, "last_ms"),
                "recording_events": F.sum("event_count").over(recording_window()),
            }
        )
        .filter("entry_no > 0 AND recording_events > 0")
        .select(
            "recording_id",
            "cue.annotation_pos",
            "entry_no",
            "cue.section",
            "cue.title",
            "t_ms",
            "start_ms",
            "end_ms",
            "event_count",
        )
    )
