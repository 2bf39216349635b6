"""Numeric parsing and aggregation functions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column

DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, or return null if invalid. A plain cast would also accept NaN, Infinity and 1d."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{DECIMAL_NUMBER}\z"), text.try_cast("double"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of ASCII digits as a count, defaulting to 0 for any other input."""
    text = as_column(text)
    return zero_if_null(F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def at_least_one(count: ColumnOrName) -> Column:
    """Clamp a count to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    count = as_column(count)
    return F.when(count < 1, 1).otherwise(count)


def to_int32(value: ColumnOrName) -> Column:
    """Truncate to a 32-bit integer, returning null on overflow."""
    return as_column(value).try_cast("int")


def sum_if_complete(value: ColumnOrName) -> Column:
    """Return the sum of a group, or null if any value is null, since the total is then unknown."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value))
