"""Read and write catalog tables as plain or compressed CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, raise_error, when
from pyspark.sql.types import IntegralType, StructField

from studwork.functions.csv_text import parse_integer
from studwork.sources import files
from studwork.sources.csv_records import CsvPrescan, read_records
from studwork.sources.schemas import CATALOG_SCHEMAS

# RFC 4180: embedded quotes are doubled, and spaces and backslashes are treated literally.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The bulk download uses shorter file names for two tables.
_DOWNLOAD_NAMES = {"brick_sets": "sets", "brick_parts": "parts"}


def find_csv(spark: SparkSession, landing_folder: str, table: str) -> str:
    """Return the input path: ``<table>.csv``, ``<table>.csv.gz`` or a ``<table>`` folder."""
    stems = ",".join(sorted({table, _DOWNLOAD_NAMES.get(table, table)}))
    matches = files.find(spark, landing_folder, f"{{{stems}}}{{,.csv,.csv.gz}}")
    if not matches:
        raise FileNotFoundError(f"{landing_folder} holds no CSV input for {table}")
    if len(matches) > 1:
        raise ValueError(f"{table} has several CSV inputs: {', '.join(matches)}")
    return matches[0]


def read_csv(
    spark: SparkSession, path: str, table: str, prescan: CsvPrescan | None = None
) -> DataFrame:
    """Read a table's CSV input with its declared schema, matching columns by header name.

    No row is dropped, merged or padded: malformed quoting, a wrong field count or an invalid
    integer fails the read. Flags remain strings, and a ``source_file`` column is added.
    """
    schema = CATALOG_SCHEMAS[table]
    raw_df = read_records(spark, path, schema.names, f"The input for {table}", prescan)
    return raw_df.select(
        *(_cast_field(table, field).alias(field.name) for field in schema),
        "source_file",
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` to a new folder in the CSV dialect that ``read_csv`` expects."""
    df.write.options(**_DIALECT, compression=compression).csv(path)


def _cast_field(table: str, field: StructField) -> Column:
    raw_value = col(field.name)
    if not isinstance(field.dataType, IntegralType):
        return nullif(raw_value, lit(""))
    error_prefix = (
        f"{table}.{field.name} must be {field.dataType.simpleString()}, but holds: "
    )
    cast_error = raise_error(
        concat(lit(error_prefix), raw_value, lit(", in "), "source_file")
    )
    return when(
        raw_value != "", coalesce(parse_integer(raw_value, field.dataType), cast_error)
    )
