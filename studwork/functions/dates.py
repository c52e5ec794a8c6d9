"""Age and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, month, when, year

# Lower bound of each age bin, in years. Ages are binned because retirement risk is not linear in age.
AGE_BIN_STARTS = {"0-1": 0, "2-3": 2, "4-5": 4, "6-10": 6, "11+": 11}
UNKNOWN_AGE = "unknown"
AGE_BINS = (*AGE_BIN_STARTS, UNKNOWN_AGE)


def age_in_years(release_year: Column, as_of_year: int) -> Column:
    """Return the years from release to ``as_of_year``, negative for a future release."""
    return as_of_year - release_year.cast("bigint")


def age_bin(release_year: Column, as_of_year: int) -> Column:
    """Bucket the age into ``AGE_BINS``. A null or future release year maps to ``UNKNOWN_AGE``."""
    bins = [
        when(release_year <= as_of_year - min_age, label)
        for label, min_age in reversed(AGE_BIN_STARTS.items())
    ]
    return coalesce(*bins, lit(UNKNOWN_AGE))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
