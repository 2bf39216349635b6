"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for a step that explodes its rows or
holds them all in a hash table.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.skew import shuffle_partitions
from turnout.session import MAX_PARTITIONS
from turnout.settings import TASK_ROWS
from turnout.workspace import (
    get_default_parallelism,
    materialize,
    session_options,
    spread,
)


def estimate_task_count(df: DataFrame, row_count: float) -> int | None:
    """Return the required task count, rounded up to a multiple of the core count, or None if the defaults suffice."""
    required_tasks = ceil(row_count / TASK_ROWS.value(df.sparkSession))
    if required_tasks <= min(get_default_parallelism(df), shuffle_partitions(df)):
        return None
    return min(
        ceil(required_tasks / get_default_parallelism(df))
        * get_default_parallelism(df),
        MAX_PARTITIONS,
    )


def repartition_for_rows(
    df: DataFrame, row_count: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``keys``, or by all columns if none are given, for a step with ``row_count`` total rows."""
    if num_partitions := estimate_task_count(df, row_count):
        # A round-robin shuffle would sort each partition in memory. The partition ID avoids skew from duplicate rows.
        return df.repartition(
            num_partitions, *(keys or [*df.columns, F.spark_partition_id()])
        )
    return df.repartition(*keys) if keys else spread(df)


def materialize_with_sized_shuffles(df: DataFrame, row_count: float) -> DataFrame:
    """Materialize ``df`` with its join and aggregation shuffles sized for ``row_count`` rows.

    Unlike ``repartition_for_rows`` by key, this allows partial aggregation of hot keys before the shuffle.
    """
    if not (num_partitions := estimate_task_count(df, row_count)):
        return materialize(df)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(df.sparkSession, shuffle_conf):
        return materialize(df)
