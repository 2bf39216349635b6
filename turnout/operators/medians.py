"""Exact medians from value counts. Spark's built-in ``median`` holds all of a group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.joins import null_safe_join

# True if a run of `n` values, preceded by `before` smaller values, contains a median position.
_IS_MEDIAN_ROW = "2 * before <= total AND total <= 2 * (before + n)"


def with_median_flag(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add before, total and is_middle to a table of value counts (``n``) per group.

    Null values are excluded from the totals. Each group is processed in one task, so it must have few rows.
    """
    window = Window.partitionBy(*keys)
    count = F.sum(F.expr(f"IF({column} IS NULL, 0, n)"))
    ranked = counts.withColumns(
        {
            "before": count.over(window.orderBy(column)) - F.col("n"),
            "total": count.over(window),
        }
    )
    return ranked.withColumn(
        "is_middle", F.expr(f"{column} IS NOT NULL AND {_IS_MEDIAN_ROW}")
    )


def median_from_flags(column: str) -> Column:
    """Return an aggregate that averages the one or two flagged values. Exact for integers and decimals."""
    return F.expr(
        f"(min({column}) FILTER (WHERE is_middle) + max({column}) FILTER (WHERE is_middle)) * 0.5"
    )


def exact_min_median_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return min_<column>, median_<column> and max_<column> for each group that has a non-null value.

    One scan counts each value. The counts are rolled up into logarithmic buckets 0.4% wide, about 20,000 of which
    cover the full 64-bit range. Only the one or two buckets that contain the median are sorted by value.
    """
    bucket = F.expr(f"int(signum({column}) * floor(log1p(abs({column})) * 256))")
    non_null_df = df.filter(f"{column} IS NOT NULL")
    counts = (
        non_null_df.groupBy(*keys, column)
        .agg(F.count("*").alias("n"))
        .withColumn("band", bucket)
    )
    buckets = counts.groupBy(*keys, "band").agg(
        F.sum("n").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
    )
    window = Window.partitionBy(*keys)
    median_buckets = (
        with_median_flag(buckets, keys, "band")
        .withColumns(
            {"low": F.min("low").over(window), "high": F.max("high").over(window)}
        )
        .filter("is_middle")
        .select(*keys, "band", "before", "total", "low", "high")
    )
    preceding_count = (
        F.min("before").over(window)
        + F.sum("n").over(window.orderBy(column))
        - F.col("n")
    )
    return (
        null_safe_join(counts, median_buckets, [*keys, "band"], "inner")
        .withColumn("before", preceding_count)
        .withColumn("is_middle", F.expr(_IS_MEDIAN_ROW))
        .groupBy(*keys)
        .agg(
            F.min("low").alias(f"min_{column}"),
            median_from_flags(column).alias(f"median_{column}"),
            F.max("high").alias(f"max_{column}"),
        )
    )
