"""Parse CSV files in parallel, including files with multiline quoted fields.

Files are read as lines using Spark's normal input splits. A line break is inside quotes if and only
if an odd number of quotes precedes it in the file. A prescan therefore finds each file's header and
counts its unbalanced lines: those with an odd number of quotes. Files without any are parsed line
by line. The rest are divided into blocks, and a running count of unbalanced lines determines
whether each block starts inside a field. Only blocks that contain part of a multiline field are
shuffled to merge their lines.

When multiline fields are unlikely, ``SinglePass`` limits the prescan to the headers.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    format_string,
    get,
    left,
    length,
    lit,
    min_by,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from studwork.functions.csv_text import split_fields
from studwork.operators.frames import (
    create_metadata_df,
    union_all,
    with_column_evaluated_once,
)
from studwork.session import map_concurrently, clone_session
from studwork.sources import files
from studwork.sources.scratch import materialize

UNSPLITTABLE = (".gz", ".deflate", ".lz4", ".snappy", ".zst", ".zstd")
LINES_PER_BLOCK = 1 << 16
# Longer headers fall back to the full prescan.
_HEADER_BYTES = 4096


class _FileLayout(NamedTuple):
    """Positions of the requested columns in a file. ``is_simple`` means one record per line."""

    file: str
    is_simple: bool
    field_count: int
    places: list[int]


class CsvPrescan(NamedTuple):
    """The lines read from a path, with a prescan summary for each file."""

    lines: DataFrame
    summaries: list[Row]


class AmbiguousHeaderError(ValueError):
    """Raised when a single-pass read treats a line other than a file's first as a header."""


class SinglePass:
    """Read a path in a single pass, assuming that every line is a complete record.

    The first line of a multiline record has malformed quoting and fails the job that reads it. A
    record that looks like a header makes ``confirm`` fail. In either case, rereading the path with
    a full prescan returns the records or reports the actual error.
    """

    def __init__(self, spark: SparkSession, path: str, headers: Mapping[str, str]):
        rows = [(file, 0, 0, line) for file, line in headers.items()]
        self.headers = create_metadata_df(
            spark, rows, "file string, split long, place long, line string"
        )
        self.path = path
        self._file_count = len(rows)
        self._skipped = Observation()

    @classmethod
    def over(cls, spark: SparkSession, path: str) -> Self | None:
        """Return a reader if the path has files that all share the same first line, else None."""

        def read_header(file: str) -> str | None:
            return files.read_first_line(
                spark, files.uri_to_path(spark, file), _HEADER_BYTES
            )

        input_files = spark.read.text(files.escape_glob(path)).inputFiles()
        headers = map_concurrently(spark, read_header, input_files)
        headers_match = len(set(headers.values())) == 1 and all(headers.values())
        return cls(spark, path, headers) if headers_match else None

    def lines(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Return all lines, with an observation that counts those that look like a header."""
        header_count = count_if(_matches_header(columns)).alias("lines")
        return _lines(clone_session(spark), self.path).observe(
            self._skipped, header_count
        )

    def confirm(self) -> None:
        """Verify that only headers were skipped. Blocks until the job reading the records ends."""
        if self._skipped.get["lines"] != self._file_count:
            raise AmbiguousHeaderError(
                f"{self.path} has a record that is like its header"
            )


def prescan_inputs(
    spark: SparkSession,
    columns_by_path: Mapping[str, Sequence[str]],
    single_pass: SinglePass | None = None,
) -> dict[str, CsvPrescan]:
    """Prescan multiple paths in a single query, given the requested columns for each path."""
    if not columns_by_path:
        return {}
    headers_by_path = {single_pass.path: single_pass.headers} if single_pass else {}

    def load_lines(path: str) -> DataFrame:
        if path in headers_by_path:
            return single_pass.lines(spark, columns_by_path[path])
        return _lines(spark, path)

    lines_by_path = map_concurrently(spark, load_lines, columns_by_path)
    prescans = {path: CsvPrescan(lines_by_path[path], []) for path in columns_by_path}
    for summary in _summarize_files(lines_by_path | headers_by_path, columns_by_path):
        prescans[summary.path].summaries.append(summary)
    return prescans


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    source_label: str,
    prescan: CsvPrescan | None = None,
) -> DataFrame:
    """Read the named columns from CSV files with headers as strings, adding ``source_file``.

    Column order may differ between files. A missing column or an unclosed quote raises immediately.
    A record with malformed quoting, or a field count that differs from its header, fails the job
    that reads it. All of these errors include the file name. Empty lines are skipped.

    The path is prescanned here unless ``prescan`` is provided.
    """
    lines, summaries = prescan or prescan_inputs(spark, {path: columns})[path]
    layouts = [
        _resolve_layout(spark, summary, columns, source_label) for summary in summaries
    ]

    needs_merge = col("file").isin(
        [layout.file for layout in layouts if not layout.is_simple]
    )
    records = lines.filter(~needs_merge & ~_matches_header(columns)).select(
        "file", "line"
    )
    if not all(layout.is_simple for layout in layouts):
        records = records.union(
            _merge_multiline_records(materialize(lines.filter(needs_merge)))
        )
    records = _with_layout(records.filter(~col("line").isin("", "\r")), layouts)

    records = with_column_evaluated_once(records, "fields", _split_line(col("line")))
    reason = when(col("fields").isNull(), "is misquoted").otherwise(
        format_string("has %s fields instead of %s", size("fields"), "field_count")
    )
    is_valid = when(size("fields") == col("field_count"), True).otherwise(
        _raise_record_error(reason)
    )
    projection = [
        get("fields", get("places", i)).alias(name) for i, name in enumerate(columns)
    ]
    return records.filter(is_valid).select(
        *projection, col("file").alias("source_file")
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file``; ``split`` and ``place`` give its order in that file.

    An unsplittable compressed file can only be read by one task, so its lines are rebalanced and
    materialized to decompress it just once.
    """
    text_df = spark.read.text(files.escape_glob(path), lineSep="\n")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    has_unsplittable_files = any(
        file.endswith(UNSPLITTABLE) for file in text_df.inputFiles()
    )
    return (
        materialize(lines.hint("rebalance", "place"))
        if has_unsplittable_files
        else lines
    )


def _matches_header(columns: Sequence[str]) -> Column:
    contains_all_names = lit(True)
    for name in sorted(columns, key=len, reverse=True):
        contains_all_names &= col("line").contains(name)
    return contains_all_names


def _has_unbalanced_quotes() -> Column:
    line = col("line")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def _split_line(line: Column) -> Column:
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return split_fields(without_cr)


def _raise_record_error(reason: Column) -> Column:
    return raise_error(format_string("A record of %s %s: %s", "file", reason, "line"))


def _summarize_files(
    lines_by_path: Mapping[str, DataFrame], columns_by_path: Mapping[str, Sequence[str]]
) -> list[Row]:
    """Collect one row per path and file. ``names`` is null unless line 1 looks like a header."""
    paths = list(lines_by_path)
    unbalanced_count = count_if(_has_unbalanced_quotes())

    def tag_lines(path_index: int, path: str) -> DataFrame:
        header = when(_matches_header(columns_by_path[path]), col("line"))
        return lines_by_path[path].withColumns(
            {"path_no": lit(path_index), "header": header}
        )

    return (
        union_all(tag_lines(path_index, path) for path_index, path in enumerate(paths))
        .groupBy("path_no", "file", "split", "header")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("n"),
            unbalanced_count.alias("odd"),
        )
        .groupBy(get(lit(paths), "path_no").alias("path"), "file")
        .agg(
            _split_line(min_by("header", struct("split", "place"))).alias("names"),
            expr("sum(n) FILTER (WHERE header IS NOT NULL) AS headers"),
            F.sum("odd").alias("odd_lines"),
        )
        .collect()
    )


def _resolve_layout(
    spark: SparkSession, summary: Row, columns: Sequence[str], source_label: str
) -> _FileLayout:
    _, file, header_names, header_count, unbalanced_count = summary
    if header_names is None:
        first_line = spark.read.text(
            files.escape_glob(files.uri_to_path(spark, file))
        ).limit(1)
        header_names = first_line.select(split_fields(col("value"))).first()[0] or []
    if missing := [name for name in columns if name not in header_names]:
        raise ValueError(
            f"{source_label} lacks the column(s) {', '.join(missing)}, in {file}"
        )
    if duplicates := [name for name in columns if header_names.count(name) > 1]:
        raise ValueError(
            f"{source_label} repeats the column(s) {', '.join(duplicates)}, in {file}"
        )
    if unbalanced_count % 2 or summary.names is None:
        raise ValueError(f"{source_label} has a stray or unclosed quote, in {file}")
    return _FileLayout(
        file,
        header_count == 1 and not unbalanced_count,
        len(header_names),
        [*map(header_names.index, columns)],
    )


def _with_layout(records: DataFrame, layouts: list[_FileLayout]) -> DataFrame:
    """Add each file's ``field_count`` and ``places``.

    The join is skipped in the common case where all files share the same layout.
    """
    spark = records.sparkSession
    if layouts and all(layout[2:] == layouts[0][2:] for layout in layouts):
        _, _, field_count, positions = layouts[0]
        return records.withColumns(
            {"field_count": lit(field_count), "places": lit(positions)}
        )
    layout_schema = "file string, is_simple boolean, field_count int, places array<int>"
    return records.join(create_metadata_df(spark, layouts, layout_schema), "file")


def _merge_multiline_records(materialized_lines: DataFrame) -> DataFrame:
    """Drop each file's header and merge multiline records, returning one ``line`` per record.

    The input must be materialized, since Spark may choose different splits when it rereads a file.
    """
    block = struct("split", expr(f"place DIV {LINES_PER_BLOCK} AS part"))
    lines = materialized_lines.withColumns(
        {"block": block, "is_odd": _has_unbalanced_quotes()}
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_window = Window.partitionBy("file", "block").orderBy("place")
    block_stats = materialize(
        lines.groupBy("file", "block")
        .agg(count_if("is_odd").alias("odd"), F.min("place").alias("first_place"))
        .withColumns(
            {
                "odd_before": F.sum("odd").over(file_window) - col("odd"),
                "header_place": first("first_place").over(file_window),
            }
        )
    )
    lines = lines.join(block_stats, ["file", "block"]).filter("place != header_place")
    is_simple_block = expr("odd = 0 AND odd_before % 2 = 0")

    # A multiline record runs from one unbalanced line to the next; other lines are whole records.
    running_unbalanced_count = col("odd_before") + count_if("is_odd").over(block_window)
    ends_in_quotes = col("odd_so_far") % 2 == 1
    record_key = [
        expr("(odd_so_far + 1) DIV 2"),
        when(~ends_in_quotes & ~col("is_odd"), col("place")),
    ]
    # Fail on a stray quote here, before all lines up to the next one are aggregated in one task.
    has_stray_quote = (
        ends_in_quotes & col("is_odd") & split_fields(concat("line", lit('"'))).isNull()
    )
    validated_line = when(
        has_stray_quote, _raise_record_error(lit("is misquoted"))
    ).otherwise(col("line"))
    sorted_lines = sort_array(
        collect_list(struct("split", "place", validated_line.alias("line")))
    )
    merged_records = (
        lines.filter(~is_simple_block)
        .withColumn("odd_so_far", running_unbalanced_count)
        .groupBy("file", *record_key)
        .agg(array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return (
        lines.filter(is_simple_block)
        .select("file", "line")
        .union(merged_records.select("file", "line"))
    )
