"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName, as_column

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if invalid. Any time or time zone suffix is ignored."""
    text = as_column(text)
    return F.when(text.rlike(f"^{ISO_DATE}"), F.substring(text, 1, 10).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz`` without time zone conversion, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(f"^{ISO_DATE}"), text.try_cast("timestamp_ntz"))


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(as_column(value).cast("date"), "month")


def serial_to_date(serial: ColumnOrName, from_1904: ColumnOrName) -> Column:
    """Convert an Excel date serial to a date, returning null outside Excel's supported range.

    The 1900 date system includes the nonexistent 29 February 1900 (serial 60), which maps to null.
    """
    days = F.floor(serial)
    days_since_epoch = (
        F.when(as_column(from_1904), F.when(days.between(0, 2_957_003), days - 24_107))
        .when(days.between(61, 2_958_465), days - 25_569)
        .when(days.between(0, 59), days - 25_568)
    )
    return F.date_from_unix_date(days_since_epoch.cast("int"))
