"""Programme-specific report defaults and performance tuning settings."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

Limits = tuple[float, float]

# The country treated as domestic, the programme start date, and the states excluded from the mainland map.
HOME_COUNTRY = "United States"
PROGRAMME_START = date(2020, 4, 1)
OFF_MAP_STATES = ("Hawaii", "Alaska", "Puerto Rico")

# Chart scale limits: dollars per date, dollars per donation, and households per county.
DONATION_TOTAL_LIMITS = (0, 3000)
DONATION_SPREAD_LIMITS = (0, 1050)
MAP_FILL_LIMITS = (1, 200)

# Placeholder for nulls in labels, identifiers and CSV files.
MISSING_TEXT = "NA"


class Setting(NamedTuple):
    """An integer setting that the session config can override. It affects execution, never results."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size, in bytes, of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.turnout.broadcastBytes", 10 * 1024 * 1024)

# Minimum row count for a hot key. Smaller groups are never worth splitting across tasks.
MIN_HOT_ROWS = Setting("spark.turnout.minHotRows", 5_000)

# Approximate number of registration-sized rows that one task can sort or aggregate in memory.
TASK_ROWS = Setting("spark.turnout.taskRows", 250_000)
