"""Parse the weekly supplier feed, given one row per landed CSV file with its full contents.

Each file is split into records within its partition. Its header is matched against the table's
schema once, and each record's fields are then selected by position. Once redelivered files are
deduplicated, none of these steps needs a shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from studwork.functions import csv_text
from studwork.functions.flags import is_invalid_flag
from studwork.operators.frames import with_column_evaluated_once
from studwork.sources.catalog import decode_flags
from studwork.sources.schemas import CATALOG_SCHEMAS, FLAG_COLUMNS

# The tables that the supplier delivers. The first column of each is its upsert key.
FEED_TABLES = ("brick_sets", "inventories", "inventory_parts")

_LINEAGE_COLUMNS = ("file_id", "line_no", "table_name", "feed_week")


def get_upsert_key(table: str) -> str:
    """Return the key column on which delivered records replace stored rows."""
    return CATALOG_SCHEMAS[table].names[0]


def filter_files_by_table(files: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the files that belong to any of ``tables``."""
    return files.filter(col("table_name").isin(*tables))


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate redelivered files by ``file_id``."""
    return files.dropDuplicates(["file_id"])


def delivery_timeliness(files: DataFrame) -> DataFrame:
    """Report deliveries, delays and gaps per table and feed week.

    A file is late if it first arrived after its week was over. ``weeks_skipped`` counts the weeks
    without any file since the table's previous delivery. File contents are not read.
    """
    table_window = Window.partitionBy("table_name").orderBy("feed_week")
    weeks_apart = ceil(datediff("feed_week", lag("feed_week").over(table_window)) / 7)
    delay_days = datediff(to_date("received_at"), "feed_week")
    return (
        filter_files_by_table(files, FEED_TABLES)
        .groupBy("file_id", "table_name", "feed_week", delay_days.alias("delay_days"))
        .agg(count("*").alias("deliveries"))
        .groupBy("table_name", "feed_week")
        .agg(
            count("*").alias("file_count"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            count_if(col("delay_days") >= 7).alias("late_files"),
            F.max("delay_days").alias("longest_delay_days"),
        )
        .withColumn("weeks_skipped", coalesce(weeks_apart - 1, lit(0)))
    )


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Return every non-empty data line, unparsed, with its lineage columns and header."""
    files_with_header = files.withColumn(
        "header_line", csv_text.first_line(col("csv_text"))
    )
    return _explode_records(files_with_header).select(
        *_LINEAGE_COLUMNS, "header_line", "record_line"
    )


def build_header_report(files: DataFrame) -> DataFrame:
    """Report schema drift in each file's header and whether the file can be loaded."""
    expected = col("expected")
    header = col("header")
    return _with_header(files, FEED_TABLES).select(
        "file_id",
        "table_name",
        array_join(array_except(expected, header), ",").alias("missing_columns"),
        (size(header) - size("known")).alias("extra_columns"),
        (array_distinct("known") != array_intersect(expected, header)).alias(
            "reordered"
        ),
        "loadable",
    )


def validate_records(
    files: DataFrame, tables: Sequence[str] = FEED_TABLES
) -> DataFrame:
    """Parse and validate the records of the files for ``tables``. Bad input never raises.

    Each record gets its ``values``, in the order of its table's columns, and a ``reason``, which
    is null for accepted records and otherwise names the first failed check:

    - ``header``: the header has invalid quoting, or lacks or repeats one of the table's columns
    - ``shape``: the record has invalid quoting, or more or fewer fields than the header
    - ``key``: the upsert key (the table's first column) is empty
    - ``number``: an integer column holds a non-integer or out-of-range value
    - ``flag``: a flag is neither ``t``, ``f`` nor empty

    Only rejected records keep their ``record_line``.
    """
    positions = transform(
        "expected", lambda name: array_position("header", name).cast("int") - 1
    )
    files_with_layout = _with_header(files, tables).select(
        *files.columns,
        "loadable",
        size("header").alias("field_count"),
        positions.alias("places"),
    )
    max_columns = max(len(CATALOG_SCHEMAS[table]) for table in tables)
    value_exprs = [
        F.expr(f"nullif(get(fields, get(places, {i})), '')") for i in range(max_columns)
    ]
    reason = (
        when(~col("loadable"), "header")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "shape")
        .when(_value_at(0).isNull(), "key")
        .otherwise(
            _select_by_table(
                {table: _value_rejection_reason(table) for table in tables}
            )
        )
    )

    records = _explode_records(files_with_layout)
    records = with_column_evaluated_once(
        records, "fields", csv_text.split_fields(col("record_line"))
    )
    records = with_column_evaluated_once(records, "values", struct(*value_exprs))
    records = with_column_evaluated_once(records, "reason", reason)
    rejected_line = when(col("reason").isNotNull(), col("record_line"))
    return records.select(
        *_LINEAGE_COLUMNS, "reason", rejected_line.alias("record_line"), "values"
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation and should be quarantined."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "table_name", "reason", "record_line"
    )


def get_accepted_records(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the valid records for ``table`` as typed rows with lineage columns."""
    columns = [
        _value_at(i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(CATALOG_SCHEMAS[table])
    ]
    accepted_df = validated_df.filter(
        col("reason").isNull() & (col("table_name") == table)
    )
    return decode_flags(accepted_df.select("file_id", "line_no", "feed_week", *columns))


def with_catalog_match_flags(
    lines: DataFrame, parts: DataFrame, colors: DataFrame
) -> DataFrame:
    """Add ``known_part`` and ``known_color``: whether the part and colour exist in the catalog."""
    known_parts = parts.select("part_num", lit(True).alias("known_part"))
    known_colors = colors.select(
        col("id").alias("color_id"), lit(True).alias("known_color")
    )
    return (
        lines.join(known_parts, "part_num", "left")
        .join(known_colors, "color_id", "left")
        .select(*lines.columns, "known_part", "known_color")
        .fillna(False, ["known_part", "known_color"])
    )


def _explode_records(files: DataFrame) -> DataFrame:
    lines = posexplode(csv_text.split_lines(col("csv_text"))).alias(
        "index", "record_line"
    )
    return (
        files.select("*", lines)
        .filter("index > 0 AND record_line != ''")
        .withColumn("line_no", col("index") + 1)
        .drop("csv_text", "index")
    )


def _with_header(files: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Add the ``expected`` column names, the parsed ``header`` and the ``known`` names in it."""
    table_files = filter_files_by_table(files, tables)
    files_with_header = with_column_evaluated_once(
        table_files, "line", csv_text.first_line(col("csv_text"))
    )
    fields = when(col("line") != "", csv_text.split_fields(col("line")))
    header_names = coalesce(fields, array().cast("array<string>"))
    expected = _select_by_table(
        {table: lit(CATALOG_SCHEMAS[table].names) for table in tables}
    )
    return (
        with_column_evaluated_once(files_with_header, "header", header_names)
        .withColumn("expected", expected)
        .withColumn(
            "known", F.filter("header", lambda name: array_contains("expected", name))
        )
        .withColumn("loadable", sort_array("known") == sort_array("expected"))
    )


def _select_by_table(exprs_by_table: dict[str, Column]) -> Column:
    table_name = col("table_name")
    return coalesce(
        *(when(table_name == name, expr) for name, expr in exprs_by_table.items())
    )


def _value_at(index: int) -> Column:
    return col(f"values.col{index + 1}")


def _value_rejection_reason(table: str) -> Column:
    fields = list(enumerate(CATALOG_SCHEMAS[table]))
    invalid_integer_conditions = [
        _value_at(i).isNotNull()
        & csv_text.parse_integer(_value_at(i), field.dataType).isNull()
        for i, field in fields
        if isinstance(field.dataType, IntegralType)
    ]
    reason = when(reduce(or_, invalid_integer_conditions), "number")
    for i, field in fields:
        if field.name in FLAG_COLUMNS:
            reason = reason.when(is_invalid_flag(_value_at(i)), "flag")
    return reason
