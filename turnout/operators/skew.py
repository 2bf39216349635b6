"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.settings import MIN_HOT_ROWS
from turnout.workspace import estimate_size_bytes

# Maximum number of keys in a condition's IN list.
_MAX_HOT_KEYS = 2_000

# Groups above this size are split even if the session has so few partitions that they fit in an average task.
_ALWAYS_HOT_ROWS = 5_000_000

# Target sample size and minimum sampling fraction.
_SAMPLE_BYTES = 1024 * 1024
_MIN_FRACTION = 1e-5


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_condition(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int | None = None,
    complete: bool = False,
) -> Column | None:
    """Return a condition matching keys with more than half the average rows per task, or None if there are none.

    Group sizes are estimated from a sample. The condition only selects between two exact execution strategies,
    so a bad estimate affects performance but never results. If there are too many hot keys to list, the
    condition matches every key when ``complete`` is set, and only the most frequent keys otherwise.
    """
    return sample_keys(df, keys, min_rows, complete)[0]


def sample_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int | None = None,
    complete: bool = False,
) -> tuple[Column | None, float]:
    """Return the ``hot_key_condition`` and a row count estimated from the same sample (0 for small inputs)."""
    if min_rows is None:
        min_rows = MIN_HOT_ROWS.value(df.sparkSession)
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= min_rows:
        return None, 0
    fraction = min(1.0, max(_MIN_FRACTION, _SAMPLE_BYTES / size_bytes))
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = df.select(*keys).sample(fraction, seed=0).selectExpr(f"{key_hash} AS key")
    # The rollup adds a null-key row holding the total sample count.
    frequent_keys = (
        sample.rollup("key").count().filter(f"count > {min_rows * fraction}")
    )
    top_key_counts = dict(
        frequent_keys.orderBy(F.desc("count")).head(_MAX_HOT_KEYS + 2)
    )
    row_count = top_key_counts.pop(None, 0) / fraction
    rows_per_task = row_count / shuffle_partitions(df)
    threshold = max(min_rows, min(rows_per_task / 2, _ALWAYS_HOT_ROWS))
    hot_keys = [
        str(value)
        for value, sample_count in top_key_counts.items()
        if sample_count / fraction > threshold
    ]
    if complete and len(hot_keys) > _MAX_HOT_KEYS:
        return F.lit(True), row_count
    return (
        F.expr(f"{key_hash} IN ({', '.join(hot_keys)})") if hot_keys else None
    ), row_count
