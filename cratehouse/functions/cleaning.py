"""Cleaning rules that normalize manually entered values for reporting."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, trim, upper, when


def tidy(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and line breaks are preserved."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def display_name(text: Column | str) -> Column:
    """Trim and uppercase a name for the dimension tables. Empty names become null."""
    return upper(tidy(text))


def non_negative(number: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(number, lit(0))


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def review_rating() -> Column:
    """Return the order line's rating if it is between 1 and 5, otherwise null."""
    return when(col("rating").between(1, 5), col("rating"))
