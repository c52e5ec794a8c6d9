"""Temporary output locations for jobs that are run only for their returned result.

The files are deleted when the application ends. A persistent metastore retains the database
entries, which are all prefixed with ``studwork_`` and can be dropped.
"""

from uuid import uuid4

from pyspark.sql import SparkSession

from studwork.sources.database import Database
from studwork.sources.scratch import create_scratch_folder
from studwork.sources.store import TableStore


def scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the shared checkpoint directory."""
    return TableStore(spark, create_scratch_folder(spark))


def unique_database_name() -> str:
    """Generate a unique database name."""
    return f"studwork_{uuid4().hex}"


def scratch_database(spark: SparkSession) -> Database:
    """Return an empty database whose tables are stored in the shared checkpoint directory."""
    return Database(spark, unique_database_name(), create_scratch_folder(spark))
