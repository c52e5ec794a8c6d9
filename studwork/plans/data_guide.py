"""Generate a data guide for analysts from the published database's metadata and column profile."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from studwork.operators.frames import create_metadata_df
from studwork.operators.profiling import profile_columns
from studwork.plans.semantic_layer import get_published_objects
from studwork.sources import files
from studwork.sources.database import Database, DatabaseObject, column_description

PROFILE_TABLE = "column_profile"
GUIDE = "data_guide"

_STANDARD_JOIN_EXAMPLE = """\
```sql
SELECT set_num, name, year, ip_dependent, set_complexity_score, figure_density
FROM {db}.brick_sets
JOIN {db}.ip_dependency_flag USING (set_num)
JOIN {db}.set_complexity_score USING (set_num)
JOIN {db}.figure_density USING (set_num)
```"""


def write_data_guide(database: Database) -> DataFrame:
    """Profile every published column and write the result as a table and a Markdown guide.

    Returns the profile. A column with no description falls back to that of its table or view.
    """
    spark = database.spark
    objects = get_published_objects(database)
    descriptions_df = create_metadata_df(
        spark,
        (
            (
                obj.name,
                field.name,
                obj.kind,
                column_description(field) or obj.description,
            )
            for obj in objects
            for field in obj.schema
        ),
        "object_name string, column_name string, object_kind string, description string",
    )
    stats_df = profile_columns({obj.name: database.table(obj.name) for obj in objects})
    profile_df = database.replace(
        PROFILE_TABLE,
        stats_df.withColumnRenamed("table_name", "object_name")
        .join(descriptions_df, ["object_name", "column_name"])
        .select(
            "object_name",
            "column_name",
            "object_kind",
            "column_type",
            "row_count",
            "null_count",
            "distinct_count",
            "description",
        ),
    )
    markdown = (
        "\n".join(_render_guide_lines(database.name, objects, profile_df.collect()))
        + "\n"
    )
    database.save(
        GUIDE, lambda folder: files.write_text(spark, f"{folder}/guide.md", markdown)
    )
    return profile_df


def guide_path(database: Database) -> str:
    """Return the path of the latest guide."""
    return f"{database.location(GUIDE)}/guide.md"


def _render_guide_lines(
    database_name: str, objects: Sequence[DatabaseObject], profile_rows: Sequence[Row]
) -> Iterable[str]:
    stats_by_column = {(row.object_name, row.column_name): row for row in profile_rows}
    yield f"# Guide to {database_name}\n"
    yield "## A set with all its certified metrics\n"
    yield _STANDARD_JOIN_EXAMPLE.format(db=database_name)
    for obj in objects:
        column_stats = [stats_by_column[obj.name, name] for name in obj.schema.names]
        yield f"\n## {obj.name} ({obj.kind}, {column_stats[0].row_count:,} rows)\n"
        yield f"> {obj.description}\n"
        yield "| Column | Type | Nulls | Distinct values | Description |"
        yield "| --- | --- | ---: | ---: | --- |"
        for field, stats in zip(obj.schema, column_stats):
            description = " ".join((column_description(field) or "").split()).replace(
                "|", "\\|"
            )
            yield (
                f"| {field.name} | {stats.column_type} | {stats.null_count:,} "
                f"| {stats.distinct_count:,} | {description} |"
            )
