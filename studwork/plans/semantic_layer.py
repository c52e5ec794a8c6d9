"""Publish the catalog for analysts: documented tables, the licence flag and metric views."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studwork.operators.frames import create_metadata_df
from studwork.operators.metrics import resolve_theme_licences
from studwork.operators.profiling import count_table_rows
from studwork.parameters import LICENSED_THEME_IDS
from studwork.plans import descriptions
from studwork.plans.metric_views import (
    PREMIUM_QUERY,
    PREMIUM_VIEW,
    THEME_LICENCES_TABLE,
    VIEWS,
)
from studwork.session import map_concurrently
from studwork.sources.catalog import decode_flags, flag_licensed_roots
from studwork.sources.database import Database, DatabaseObject, column_description
from studwork.sources.schemas import CATALOG_TABLES
from studwork.sources.scratch import scratch_scope


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database_name: str,
    location: str | None = None,
    licensed_ids: Collection[int] = LICENSED_THEME_IDS,
) -> Database:
    """Add descriptions to the eight tables, flag licensed themes and create the three metric views.

    The given ``tables`` are written first, with their flags decoded. The remaining tables must
    already be loaded, and their descriptions are updated in place.
    """
    database = Database(spark, database_name, location)

    def publish_table(table: str) -> None:
        df = decode_flags(tables[table]) if table in tables else database.read(table)
        if table == "themes":
            replace_themes(database, df, licensed_ids)
        elif table in tables:
            write_with_descriptions(database, table, df)
        else:
            database.redescribe(
                table,
                _with_column_comments(df, table).schema,
                descriptions.OBJECT_DESCRIPTIONS[table],
            )

    def create_view(view: str) -> None:
        query = VIEWS[view].format(db=database.name)
        database.replace_view(view, query, descriptions.OBJECT_DESCRIPTIONS[view])

    map_concurrently(spark, publish_table, CATALOG_TABLES)
    map_concurrently(spark, create_view, VIEWS)
    return database


def publish_premiums(
    spark: SparkSession,
    prices: DataFrame,
    database_name: str,
    location: str | None = None,
) -> Database:
    """Write the resale quotes, and create the fourth certified metric as a view over them.

    The view reflects any quotes written later. All other objects are left unchanged.
    """
    database = Database(spark, database_name, location)
    write_with_descriptions(database, "set_prices", prices)
    query = PREMIUM_QUERY.format(db=database.name)
    database.replace_view(
        PREMIUM_VIEW, query, descriptions.ALL_OBJECT_DESCRIPTIONS[PREMIUM_VIEW]
    )
    return database


def read_premiums_with_metrics(database: Database) -> DataFrame:
    """Join each quoted set's premium to its name and other metrics, reading each source by name."""
    column_by_source = {"brick_sets": "name", "ip_dependency_flag": "ip_dependent"}
    column_by_source |= {
        view: view for view in ("set_complexity_score", "figure_density")
    }
    df = database.table(PREMIUM_VIEW)
    for source, column in column_by_source.items():
        df = df.join(
            database.table(source).select("set_num", column), "set_num", "left"
        )
    name_column, *metric_columns = column_by_source.values()
    return df.select(
        "set_num", name_column, "quote_id", "premium", "underperformer", *metric_columns
    )


def write_with_descriptions(database: Database, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, attaching its analyst-facing table and column descriptions."""
    return database.replace(
        table,
        _with_column_comments(df, table),
        descriptions.ALL_OBJECT_DESCRIPTIONS[table],
    )


def is_published(database: Database) -> bool:
    """Return whether the database has a licences table to keep in sync with its themes."""
    return database.exists(THEME_LICENCES_TABLE)


def replace_themes(
    database: Database, themes: DataFrame, licensed_ids: Collection[int]
) -> DataFrame:
    """Overwrite the themes with ``is_licensed_root`` populated, and rebuild the licences table."""
    stored_df = write_with_descriptions(
        database, "themes", flag_licensed_roots(themes, licensed_ids)
    )
    with scratch_scope(database.spark):
        database.replace(THEME_LICENCES_TABLE, resolve_theme_licences(stored_df))
    return stored_df


def set_licensed_roots(
    database: Database, licensed_ids: Collection[int] = LICENSED_THEME_IDS
) -> DataFrame:
    """Add or recompute ``is_licensed_root`` on the stored themes using ``licensed_ids``."""
    themes = database.read("themes")
    if is_published(database):
        return replace_themes(database, themes, licensed_ids)
    return database.replace("themes", flag_licensed_roots(themes, licensed_ids))


def get_published_objects(database: Database) -> list[DatabaseObject]:
    """Return Spark catalog metadata for the eight tables and three views."""
    return list(
        map_concurrently(
            database.spark, database.describe, [*CATALOG_TABLES, *VIEWS]
        ).values()
    )


def list_published(database: Database) -> DataFrame:
    """Return one row per published object, with row and column counts and description coverage."""

    def to_metadata_row(obj: DatabaseObject) -> tuple:
        description_count = sum(bool(column_description(field)) for field in obj.schema)
        described_columns = description_count if obj.kind == "table" else None
        return obj.name, obj.kind, len(obj.schema), described_columns, obj.description

    objects = get_published_objects(database)
    metadata_df = create_metadata_df(
        database.spark,
        map(to_metadata_row, objects),
        "object_name string, object_kind string, column_count int, described_columns int,"
        " description string",
    )
    row_counts = count_table_rows(
        {obj.name: database.table(obj.name) for obj in objects}
    )
    return row_counts.join(metadata_df, col("table_name") == col("object_name")).select(
        "object_name",
        "object_kind",
        "row_count",
        "column_count",
        "described_columns",
        "description",
    )


def _with_column_comments(df: DataFrame, table: str) -> DataFrame:
    comments = descriptions.COLUMN_DESCRIPTIONS[table]
    columns = [
        (
            col(name).alias(name, metadata={"comment": comments[name]})
            if name in comments
            else name
        )
        for name in df.columns
    ]
    return df.select(*columns)
