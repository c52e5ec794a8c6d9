"""Parsing and validation of the catalog's boolean flags, encoded as ``t`` and ``f``."""

from pyspark.sql import Column


def decode_flag(text: Column) -> Column:
    """Return true for exactly ``t``, null for null, and false for anything else, even ``True``."""
    return text == "t"


def is_invalid_flag(text: Column) -> Column:
    """Check whether a flag is non-null but neither ``t`` nor ``f``. The result is never null."""
    return text.isNotNull() & ~text.isin("t", "f")
