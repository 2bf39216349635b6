"""Column expressions for chart scale positions, categories and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column
from turnout.functions.text import join_text
from turnout.settings import Limits


def null_if_out_of_range(value: ColumnOrName, limits: Limits) -> Column:
    """Return the value if it is within ``limits``, otherwise null. Clamping would misrepresent the data."""
    value = as_column(value)
    return F.when(value.between(*limits), value)


def scale_position(value: ColumnOrName, limits: Limits) -> Column:
    """Normalize the value to [0, 1] for a colour scale, returning null if it is out of range."""
    low, high = limits
    return (null_if_out_of_range(value, limits) - low) / (high - low)


def category_rank(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Return the value's 1-based index among the keys of ``labels``, or null if it is not listed."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value == category, rank) for rank, category in enumerate(labels, 1)]
    )


def category_label(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Return the value's display name from ``labels``, or null if it is not listed."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value == category, label) for category, label in labels.items()]
    )


def plain_number(value: ColumnOrName) -> Column:
    """Format a number without thousands separators, an exponent or trailing decimal zeros, e.g. 100 or 22.5."""
    return F.call_function("format_number", as_column(value), F.lit("0.##########"))


def dollar_label(value: ColumnOrName) -> Column:
    """Format an amount as whole dollars with thousands separators and half-even rounding, e.g. $1,250."""
    return F.call_function("format_number", as_column(value), F.lit("$#,##0"))


def month_label(day: ColumnOrName) -> Column:
    """Return the three-letter English month abbreviation, e.g. Apr."""
    return F.monthname(day)


def format_tooltip_line(caption: str, value: ColumnOrName) -> Column:
    """Format a caption and value as a tooltip line, e.g. ``Amount: 22.5``."""
    return join_text(": ", F.lit(caption), plain_number(value))


def tooltip(*lines: ColumnOrName) -> Column:
    return join_text("\n", *lines)
