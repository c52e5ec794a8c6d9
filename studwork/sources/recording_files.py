"""Read recorder exports, and write recordings and their cues in the player's file formats."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    lag,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

from studwork.sources.files import escape_glob
from studwork.sources.schemas import SCHEMAS
from studwork.sources.task_files import write_text_files

# Templates for the player's annotation format.
_FRONT_MATTER_TEMPLATE = "---\nversion: 1\ntitle: %s\n---"
_SECTION_TEMPLATE = "## Section: %s {#section-%s}\n"
_ANNOTATION_TEMPLATE = "### Annotation: %s {#cue-%s}\n---\ntimestamp: %s"

# Output files are sharded across this many folders by recording id.
_NUM_SHARDS = 1_000


def read_recording_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.json`` files as a recordings table with no annotations or edits.

    The title is the file name and the id is a hash of that name, so ids are stable across imports.
    """
    exports = spark.read.text(
        escape_glob(folder), wholetext=True, pathGlobFilter="*.json"
    )
    return exports.selectExpr(
        "xxhash64(_metadata.file_name) AS recording_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS title",
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),"
        " TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "value AS events_json",
    ).to(SCHEMAS["recordings"])


def write_recording_files(recordings: DataFrame, folder: str) -> None:
    """Write each recording's JSON event array to ``<shard>/<id>.json`` in an empty folder."""
    write_text_files(recordings, folder, _file_name("json"), "events_json")


def build_annotation_documents(cues: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the ``title``, counts, ``file_name`` and ``markdown`` for each recording with cues.

    ``cues`` must be numbered by ``cue_no`` and ``section_no``. The title is the recording's title
    collapsed to a single line, or ``Untitled`` if it is null or blank.
    """
    cue_window = Window.partitionBy("recording_id").orderBy("cue_no")
    section_heading = when(
        ~col("section_no").eqNullSafe(lag("section_no").over(cue_window)),
        format_string(_SECTION_TEMPLATE, _sanitize_heading("section"), "section_no"),
    )
    entry = concat_ws(
        "\n",
        "heading",
        format_string(
            _ANNOTATION_TEMPLATE, _sanitize_heading("title"), "cue_no", "t_ms"
        ),
        when(col("color") != "", concat(lit("color: "), _sanitize_heading("color"))),
        when(col("autopause"), "autopause: true"),
        lit("---"),
        "description",
    )
    documents = (
        cues.withColumn("heading", section_heading)
        .groupBy("recording_id")
        .agg(
            count("heading").cast("int").alias("section_count"),
            count("*").cast("int").alias("cue_count"),
            sort_array(collect_list(struct("cue_no", entry.alias("text")))).alias(
                "entries"
            ),
        )
    )
    titles = recordings.select(
        "recording_id", _to_single_line("title", r"[ \t\r\n]+").alias("title")
    )
    markdown = concat_ws(
        "\n\n", format_string(_FRONT_MATTER_TEMPLATE, "title"), "entries.text"
    )
    return documents.join(titles.distinct(), "recording_id").select(
        "recording_id",
        "title",
        "section_count",
        "cue_count",
        _file_name("annotations.md").alias("file_name"),
        concat(markdown, lit("\n")).alias("markdown"),
    )


def write_annotation_files(documents: DataFrame, folder: str) -> None:
    """Write each document from ``build_annotation_documents`` to a file in an empty folder."""
    write_text_files(documents, folder, "file_name", "markdown")


def _file_name(extension: str) -> Column:
    shard = lpad(pmod("recording_id", lit(_NUM_SHARDS)).cast("string"), 3, "0")
    return format_string(f"%s/%s.{extension}", shard, "recording_id")


def _sanitize_heading(column: str) -> Column:
    """Sanitize heading text, since a line break would end the heading and a brace start its id."""
    return _to_single_line(column, r"[\x00-\x20\x85\u2028\u2029{}]+")


def _to_single_line(column: str, separator_pattern: str) -> Column:
    normalized = trim(regexp_replace(column, separator_pattern, " "))
    return coalesce(nullif(normalized, lit("")), lit("Untitled"))
