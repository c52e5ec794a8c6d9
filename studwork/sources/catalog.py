"""The typed catalog used as the input for all metrics."""

from collections.abc import Callable, Collection
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from studwork.functions.flags import decode_flag
from studwork.parameters import LICENSED_THEME_IDS
from studwork.sources.parquet import read_table
from studwork.sources.schemas import FLAG_COLUMNS


def decode_flags(df: DataFrame) -> DataFrame:
    """Convert any string-typed flag columns to booleans."""
    flag_columns = [
        name for name, dtype in df.dtypes if name in FLAG_COLUMNS and dtype == "string"
    ]
    return (
        df.withColumns({name: decode_flag(col(name)) for name in flag_columns})
        if flag_columns
        else df
    )


def flag_licensed_roots(themes: DataFrame, licensed_ids: Collection[int]) -> DataFrame:
    """Set ``is_licensed_root`` to whether the theme's own id is in ``licensed_ids``. Never null."""
    is_licensed = col("id").isin(list(licensed_ids))
    return themes.withColumn("is_licensed_root", coalesce(is_licensed, lit(False)))


class Catalog:
    """The eight catalog tables, with boolean flags and ``themes.is_licensed_root``.

    ``catalog["inventories"]`` loads a table lazily, so a job only requires the tables it reads.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def with_tables(self, **overrides: DataFrame) -> "Catalog":
        """Return a copy of this catalog with the given tables overridden."""
        return Catalog(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    @classmethod
    def from_tables(
        cls,
        load_table: Callable[[str], DataFrame],
        licensed_ids: Collection[int] = LICENSED_THEME_IDS,
    ) -> Self:
        """Create a catalog from raw tables, decoding string flags and adding the licence flag."""

        def load_typed_table(table: str) -> DataFrame:
            df = decode_flags(load_table(table))
            return flag_licensed_roots(df, licensed_ids) if table == "themes" else df

        return cls(load_typed_table)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        licensed_ids: Collection[int] = LICENSED_THEME_IDS,
    ) -> Self:
        """Create a catalog from a folder of Parquet tables."""
        return cls.from_tables(
            lambda table: read_table(spark, folder, table), licensed_ids
        )
