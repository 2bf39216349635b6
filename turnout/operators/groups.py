"""Grouped operations that stay parallel under data skew.

A window function processes each group in one task. That is the cheapest plan for regular groups, but fails for
a group that holds a third of the table. ``apply_group_windows`` runs the same calculation two ways: regular
groups are shuffled once and processed whole, while hot groups are range-partitioned into slices whose results
are combined using one summary row per slice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName
from turnout.operators.joins import is_broadcastable, null_safe_join
from turnout.operators.skew import sample_keys, shuffle_partitions
from turnout.operators.tasks import repartition_for_rows
from turnout.workspace import materialize


class OrderedGroups:
    """Window calculations over groups that each fit in one task. Each ``expr`` is a SQL expression."""

    def __init__(self, keys: Sequence[str], order: Sequence[ColumnOrName]):
        self.keys, self.order = list(keys), list(order)
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for the window calculations. May add temporary columns prefixed with ``_``."""
        return rows

    def with_running_total(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        """Add the group's cumulative sum of ``expr``, including the current row. ``expr`` must not be null."""
        running_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn(name, F.expr(f"sum({expr})").over(running_window))

    def with_previous(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        """Add the last non-null value of ``expr`` before the current row."""
        return rows.withColumn(
            name, F.expr(f"lag({expr}) IGNORE NULLS").over(self._window)
        )

    def with_next(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        """Add the first non-null value of ``expr`` after the current row."""
        return rows.withColumn(
            name, F.expr(f"lead({expr}) IGNORE NULLS").over(self._window)
        )


class SlicedGroups(OrderedGroups):
    """Window calculations over a few hot groups that each span many partitions."""

    def __init__(self, keys: Sequence[str], order: Sequence[ColumnOrName]):
        super().__init__(keys, order)
        self._window = Window.partitionBy(*keys, "_slice").orderBy("_serial")

    def arrange(self, rows: DataFrame) -> DataFrame:
        # The first ID is a tiebreaker that lets long runs of equal rows be split. Both sets of IDs are
        # materialized before use because a retried task may generate different values.
        indexed = materialize(
            rows.withColumn("_serial", F.monotonically_increasing_id())
        )
        num_partitions = shuffle_partitions(rows)
        order = [*self.keys, *self.order, "_serial"]
        slices = indexed.repartitionByRange(
            2 * num_partitions, *order
        ).sortWithinPartitions(*order)
        id_columns = {
            "_slice": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        return materialize(slices.withColumns(id_columns)).repartitionById(
            num_partitions, "_slice"
        )

    def with_running_total(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        rows = self._carry(
            super().with_running_total(rows, expr, name), f"sum({expr})", "sum(_own)"
        )
        return rows.withColumn(name, F.expr(f"{name} + _carried - _own")).drop(
            "_own", "_carried"
        )

    def with_previous(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        last_non_null = f"max_by({expr}, nvl2({expr}, _serial, NULL))"
        rows = self._carry(
            super().with_previous(rows, expr, name),
            last_non_null,
            "lag(_own) IGNORE NULLS",
        )
        return rows.withColumn(name, F.coalesce(name, "_carried")).drop(
            "_own", "_carried"
        )

    def with_next(self, rows: DataFrame, expr: str, name: str) -> DataFrame:
        first_non_null = f"min_by({expr}, nvl2({expr}, _serial, NULL))"
        rows = self._carry(
            super().with_next(rows, expr, name),
            first_non_null,
            "lead(_own) IGNORE NULLS",
        )
        return rows.withColumn(name, F.coalesce(name, "_carried")).drop(
            "_own", "_carried"
        )

    def _carry(self, rows: DataFrame, agg_expr: str, window_expr: str) -> DataFrame:
        """Add ``_own`` (``agg_expr`` per slice) and ``_carried`` (``window_expr`` across the group's slices)."""
        slice_keys = [*self.keys, "_slice"]
        summary = (
            rows.groupBy(*slice_keys)
            .agg(F.expr(agg_expr).alias("_own"))
            .withColumn(
                "_carried",
                F.expr(window_expr).over(
                    Window.partitionBy(*self.keys).orderBy("_slice")
                ),
            )
        )
        summary = materialize(summary)
        return null_safe_join(
            rows,
            F.broadcast(summary) if is_broadcastable(summary) else summary,
            slice_keys,
        )


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups, partitioned by key, and hot groups (None if there are none).

    Grouping the first DataFrame by the keys, or a superset of them, needs no further shuffle. Those downstream
    steps share one task's memory, so the partition count scales with the row count to bound partition size.
    """
    is_hot, row_count = sample_keys(rows, keys, min_rows, complete=True)
    if is_hot is None:
        return repartition_for_rows(rows, row_count, keys), None
    return repartition_for_rows(rows.filter(~is_hot), row_count, keys), rows.filter(
        is_hot
    )


def apply_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    min_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to regular and hot groups separately and union the results."""
    regular_df, hot_df = split_hot_groups(rows, keys, min_rows)
    result = transform(regular_df, OrderedGroups(keys, order))
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, SlicedGroups(keys, order)))
    )


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run chained aggregations, with a single shuffle for regular groups and one per step for hot groups."""
    regular_df, hot_df = split_hot_groups(rows, keys)
    return (
        aggregate(regular_df)
        if hot_df is None
        else aggregate(regular_df).unionByName(aggregate(hot_df))
    )


def distinct_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct value of each of ``columns``, with the other columns set to null.

    Counting a column of the result gives its distinct count. Unlike multiple ``count_distinct`` calls in
    one aggregation, this preserves the partitioning of rows that are already partitioned by key.
    """
    stack_args = ", ".join(
        column if column == selected else "NULL"
        for selected in columns
        for column in columns
    )
    return rows.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({', '.join(columns)})"
    ).distinct()


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key by ``order``. With partial aggregation, each task shuffles one row per key."""
    latest = F.max_by(
        F.struct(*[name for name in rows.columns if name not in keys]), F.struct(*order)
    )
    return rows.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in the column ``name``.

    For ``k`` up to 1,000, Spark limits each task to ``k`` rows per key before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(f"{name} <= {k}")
