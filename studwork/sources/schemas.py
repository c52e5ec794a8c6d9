"""Schemas, primary keys and foreign keys for the input tables. Types are never inferred."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DAY = DateType()
INSTANT = TimestampNTZType()
PRICE = DecimalType(12, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CATALOG_SCHEMAS = {
    "brick_sets": _columns(
        set_num=TEXT, name=TEXT, year=INT, theme_id=BIGINT, num_parts=INT
    ),
    "themes": _columns(id=BIGINT, name=TEXT, parent_id=BIGINT),
    "brick_parts": _columns(
        part_num=TEXT, name=TEXT, part_cat_id=BIGINT, part_material=TEXT
    ),
    "colors": _columns(id=BIGINT, name=TEXT, rgb=TEXT, is_trans=TEXT),
    "inventories": _columns(id=BIGINT, version=INT, set_num=TEXT),
    "inventory_parts": _columns(
        inventory_id=BIGINT, part_num=TEXT, color_id=BIGINT, quantity=INT, is_spare=TEXT
    ),
    "minifigs": _columns(fig_num=TEXT, name=TEXT, num_parts=INT),
    "inventory_minifigs": _columns(inventory_id=BIGINT, fig_num=TEXT, quantity=INT),
}
CATALOG_TABLES = tuple(CATALOG_SCHEMAS)

# Strings in the source data, converted to booleans on load.
FLAG_COLUMNS = ("is_trans", "is_spare")

SCHEMAS = {
    **CATALOG_SCHEMAS,
    "set_lifecycle": _columns(set_num=TEXT, released_on=DAY, retired_on=DAY),
    "set_prices": _columns(
        quote_id=BIGINT,
        set_num=TEXT,
        reporter_id=BIGINT,
        original_rrp=PRICE,
        secondary_price=PRICE,
        quoted_at=INSTANT,
        received_at=INSTANT,
    ),
    "supplier_files": _columns(
        file_id=BIGINT,
        table_name=TEXT,
        feed_week=DAY,
        received_at=INSTANT,
        csv_text=TEXT,
    ),
    "recordings": _columns(
        recording_id=BIGINT,
        title=TEXT,
        received_at=INSTANT,
        events_json=TEXT,
        annotations=ArrayType(
            _columns(
                section=TEXT,
                title=TEXT,
                t_ms=BIGINT,
                color=TEXT,
                autopause=BooleanType(),
            )
        ),
        edits=ArrayType(
            _columns(
                action=TEXT, from_ms=BIGINT, to_ms=BIGINT, factor=DoubleType(), node=INT
            )
        ),
    ),
}
# Recordings of deeply nested pages are stored in a separate table.
SCHEMAS["nested_recordings"] = SCHEMAS["recordings"]
RECORDING_TABLES = ("recordings", "nested_recordings")


class PrimaryKey(NamedTuple):
    """Columns that should uniquely identify a row in a table."""

    table: str
    columns: tuple[str, ...]


class ForeignKey(NamedTuple):
    """A column whose values should reference a key in a parent table."""

    table: str
    column: str
    parent: str
    parent_key: str


PRIMARY_KEYS = (
    PrimaryKey("brick_sets", ("set_num",)),
    PrimaryKey("themes", ("id",)),
    PrimaryKey("brick_parts", ("part_num",)),
    PrimaryKey("colors", ("id",)),
    PrimaryKey("minifigs", ("fig_num",)),
    PrimaryKey("inventories", ("id",)),
    PrimaryKey("inventories", ("set_num", "version")),
    PrimaryKey("inventory_parts", ("inventory_id", "part_num", "color_id", "is_spare")),
    PrimaryKey("inventory_minifigs", ("inventory_id", "fig_num")),
)

FOREIGN_KEYS = (
    ForeignKey("themes", "parent_id", "themes", "id"),
    ForeignKey("brick_sets", "theme_id", "themes", "id"),
    ForeignKey("inventories", "set_num", "brick_sets", "set_num"),
    ForeignKey("inventory_parts", "inventory_id", "inventories", "id"),
    ForeignKey("inventory_parts", "part_num", "brick_parts", "part_num"),
    ForeignKey("inventory_parts", "color_id", "colors", "id"),
    ForeignKey("inventory_minifigs", "inventory_id", "inventories", "id"),
    ForeignKey("inventory_minifigs", "fig_num", "minifigs", "fig_num"),
)
