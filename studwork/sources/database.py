"""A table store that registers its tables and their descriptions in the Spark catalog."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from studwork.sources import files
from studwork.sources.store import Check, TableStore, quote_identifier


class DatabaseObject(NamedTuple):
    """Spark catalog metadata for a table or view."""

    name: str
    kind: str
    description: str | None
    schema: StructType


def column_description(field: StructField) -> str | None:
    """Return the column's comment, if any."""
    return field.metadata.get("comment")


class Database(TableStore):
    """A database in the Spark catalog, created if it does not exist.

    Tables are external and point to the latest completed write, so replacing one is a metadata
    operation and analysts never see a partial load. A table with patches is exposed as a view that
    applies them. Descriptions are also stored with the data, so they outlive the catalog entry.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.name = ".".join(quote_identifier(part) for part in name.split("."))
        # The Spark catalog resolves relative paths against its warehouse, not the working directory.
        location = location and files.qualify_path(spark, location)
        location_clause = f"LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} {location_clause}")
        super().__init__(
            spark, location or spark.catalog.getDatabase(self.name).locationUri
        )

    def qualified(self, name: str) -> str:
        """Return an object's quoted, database-qualified name for use in SQL."""
        return f"{self.name}.{quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the Spark catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def describe(self, name: str) -> DatabaseObject:
        """Return an object's kind, description and schema from the Spark catalog."""
        entry = self.spark.catalog.getTable(self.qualified(name))
        kind = "view" if entry.tableType == "VIEW" else "table"
        return DatabaseObject(name, kind, entry.description, self.table(name).schema)

    def replace(
        self,
        name: str,
        df: DataFrame,
        description: str | None = None,
        *,
        check: Check | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema.

        Column descriptions come from the ``comment`` in their metadata. If no description is
        given, the table or column keeps its existing one.
        """
        existing = self._replaceable(name)
        self._write(name, df, self._next_number(name), check=check)
        self._point(DatabaseObject(name, "table", description, df.schema), existing)
        return self.table(name)

    def patch(self, name: str, key: str, df: DataFrame) -> DataFrame:
        """Replace all rows for the keys in ``df``, keeping the table's name and descriptions."""
        patched_df = super().patch(name, key, df)
        self.redescribe(name, df.schema)
        return patched_df

    def redescribe(
        self, name: str, schema: StructType, description: str | None = None
    ) -> None:
        """Update a stored table's descriptions and register it if needed, without copying data."""
        self._point(
            DatabaseObject(name, "table", description, schema), self._replaceable(name)
        )

    def replace_view(self, name: str, query: str, description: str) -> None:
        """Create or replace a view with a description. The query is evaluated on every read."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"COMMENT {_sql_literal(description)} AS {query}"
        )

    def _replaceable(self, name: str) -> DatabaseObject | None:
        """Return the existing catalog entry, if any, and raise if it is unsafe to replace.

        Dropping a managed table would delete its files.
        """
        if not self.has(name):
            return None
        table_type = self.spark.catalog.getTable(self.qualified(name)).tableType
        if table_type != "EXTERNAL" and not (
            table_type == "VIEW" and self.exists(name)
        ):
            raise ValueError(
                f"{self.qualified(name)} is not an external table, so it is kept"
            )
        return self.describe(name)

    def _point(self, table: DatabaseObject, existing: DatabaseObject | None) -> None:
        """Create or update the catalog entry to point to the stored table's current data."""
        qualified_name = self.qualified(table.name)
        location = self.location(table.name)
        patch_query = self._patched_query(table.name)
        kind = "view" if patch_query else "table"
        target = self._with_descriptions(table._replace(kind=kind), existing)
        _, _, description, schema = target
        if target == existing and not patch_query:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_literal(location)}"
            )
            self.spark.catalog.refreshTable(qualified_name)
            return
        if existing and not existing.kind == kind == "view":
            self.spark.sql(f"DROP {existing.kind} {qualified_name}")
        if patch_query:
            columns = ", ".join(
                quote_identifier(f.name) + _comment_clause(column_description(f))
                for f in schema
            )
            view_spec = f"{qualified_name} ({columns}){_comment_clause(description)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {patch_query}")
        else:
            self.spark.catalog.createTable(
                qualified_name, location, "parquet", schema, description
            )

    def _with_descriptions(
        self, table: DatabaseObject, existing: DatabaseObject | None
    ) -> DatabaseObject:
        """Merge new and existing descriptions and persist them before the catalog entry changes."""
        note_name = f"_descriptions/{table.name}"
        stored = json.loads(self.read_note(note_name) or "{}")
        merged = (
            stored
            | (_get_descriptions(existing) if existing else {})
            | _get_descriptions(table)
        )
        if merged != stored:
            self.write_note(note_name, json.dumps(merged))
        comments = {name: {"comment": text} for name, text in merged.items()}
        fields = [
            StructField(f.name, f.dataType, True, comments.get(f.name))
            for f in table.schema
        ]
        return table._replace(description=merged.get(""), schema=StructType(fields))


def _get_descriptions(table: DatabaseObject) -> dict[str, str]:
    """Return non-empty descriptions by column name, with the table's own under the empty key."""
    descriptions = {field.name: column_description(field) for field in table.schema}
    return {
        name: text
        for name, text in (descriptions | {"": table.description}).items()
        if text
    }


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {_sql_literal(text)}" if text else ""


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
