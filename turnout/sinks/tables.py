"""Versioned Parquet tables. Each overwrite, append or upsert commits a new edition."""

from collections.abc import Sequence
from copy import copy
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.files import Folder
from turnout.operators.groups import latest_per_key
from turnout.operators.joins import anti_join_on_keys
from turnout.sinks.editions import Metadata, Output
from turnout.workspace import (
    resolve_output_path,
    session_options,
    create_small_dataframe,
)

# Once a table has this many parts, the newer ones are compacted before the next append.
MAX_PARTS = 12

# A task sorts all its rows by output partition before writing, unless the writer limit exceeds the partition count.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class Table(Output):
    """A table that is read as the union of its parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.layout = {
            "kind": type(self).__name__,
            "schema": self.schema.toDDL(),
            "keys": self.keys,
        }

    def read(self) -> DataFrame:
        return self.rows_of(self.parts)

    def rows_of(self, parts: Sequence[str]) -> DataFrame:
        """Read consecutive parts and merge them into one DataFrame."""
        return self._scan(parts)

    def replace(self, rows: DataFrame, facts: Metadata | None = None) -> None:
        """Overwrite the table, exposing the data to any Parquet reader in the ``current`` subfolder."""
        self.replace_with(self._write(rows), facts)

    def supersede(self, rows: DataFrame, facts: Metadata | None = None) -> None:
        """Overwrite the table without moving any files, for tables with concurrent readers."""
        self.publish([self._write(rows)], facts)

    def append(self, rows: DataFrame, facts: Metadata | None = None) -> None:
        self.merge_newer_parts()
        self.publish([*self.parts, self._write(rows)], facts)

    def merge_newer_parts(self) -> None:
        """Compact newer parts. An old part is only rewritten once the newer ones add up to at least its size."""
        if len(self.parts) >= MAX_PARTS:
            sizes = [self.folder.size(self.place_of(part)) for part in self.parts]
            eligible_indices = [
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ]
            start_index = min([*eligible_indices, len(sizes) - 2])
            self.publish(
                [
                    *self.parts[:start_index],
                    self._write(self.rows_of(self.parts[start_index:])),
                ],
                self.facts,
            )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path_of, parts))

    def _columns(self) -> list[str]:
        """Return the column names as quoted SQL identifiers, since they may contain dots or spaces."""
        return [f"`{name.replace('`', '``')}`" for name in self.schema.names]

    def _write(self, rows: DataFrame) -> str:
        part = self.new_part()
        rows.selectExpr(*self._columns()).write.parquet(self.path_of(part))
        return part


class ScreenedTable(Table):
    """A table of valid and quarantined rows, written in one pass and committed together.

    Input rows must have a ``rejection`` struct column, which is null for valid rows.
    """

    def read(self) -> DataFrame:
        return self._halves(self.parts, "false").drop("rejection")

    def quarantine(self) -> DataFrame:
        return self._halves(self.parts, "true").select("rejection.*")

    def rows_of(self, parts: Sequence[str]) -> DataFrame:
        return self._halves(parts, "false", "true")

    def _halves(self, parts: Sequence[str], *partition_values: str) -> DataFrame:
        partition_dirs = [
            f"{self.place_of(part)}/quarantined={value}"
            for part in parts
            for value in partition_values
        ]
        return self._scan(
            [
                partition_dir
                for partition_dir in partition_dirs
                if self.folder.has(partition_dir)
            ]
        )

    def _write(self, rows: DataFrame) -> str:
        part = self.new_part()
        flagged_df = rows.selectExpr(
            *self._columns(), "rejection IS NOT NULL AS quarantined"
        )
        with session_options(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
            flagged_df.write.partitionBy("quarantined").parquet(self.path_of(part))
        return part


class KeyedTable(Table):
    """A merge-on-read table with one row per key, taken from the newest part that contains the key."""

    def upsert(self, rows: DataFrame, facts: Metadata | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Other rows are not rewritten."""
        self.append(rows, facts)

    def rows_of(self, parts: Sequence[str]) -> DataFrame:
        base_df = self._scan(parts[:1])
        delta_parts = parts[1:]
        if not delta_parts:
            return base_df
        updates_df = self._scan(delta_parts)
        unchanged_df = anti_join_on_keys(base_df, updates_df, self.keys)
        if len(delta_parts) > 1:
            delta_dfs = [
                self._scan([part]).withColumn("_part", F.lit(index))
                for index, part in enumerate(delta_parts)
            ]
            updates_df = latest_per_key(
                reduce(DataFrame.union, delta_dfs), self.keys, ["_part"]
            ).drop("_part")
        return unchanged_df.unionByName(updates_df)


class SortedTable(KeyedTable):
    """A keyed table stored in key order, which enables data skipping for filters on the first key."""

    def _write(self, rows: DataFrame) -> str:
        # Input that is already range-partitioned by the keys is not shuffled again.
        return super()._write(rows.orderBy(*self.keys))


class DailyTable(Table):
    """A table partitioned by month and sorted by its non-null ``day`` column."""

    _days: Sequence[date] | None = None

    def on_days_of(self, rows: DataFrame) -> Self:
        """Return a view filtered to the days in ``rows``. Its scan prunes other months and skips other days."""
        view = copy(self)
        view._days = [day for (day,) in rows.select("day").distinct().collect()]
        return view

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths, predicate = list(map(self.path_of, parts)), "true"
        if self._days is not None:
            # Also match daily partitions, so that parts written with that layout stay readable.
            partition_names = {
                f"on={period}"
                for day in map(str, self._days)
                for period in (day[:7], day)
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Folder(self.spark, path).names()
                if name in partition_names
            ]
            predicate = f"day IN ({', '.join(f"DATE '{day}'" for day in self._days)})"
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths).filter(predicate) if paths else super()._scan([])

    def _write(self, rows: DataFrame) -> str:
        part = self.new_part()
        rows = rows.selectExpr(*self._columns(), "left(string(day), 7) AS `on`")
        # Salt with a row hash so that a skewed day can be written by several tasks.
        sorted_df = rows.repartitionByRange(
            "day", F.xxhash64(*self._columns())
        ).sortWithinPartitions("on", "day")
        sorted_df.write.partitionBy("on").parquet(self.path_of(part))
        return part


class DailyKeyedTable(KeyedTable, DailyTable):
    """A keyed table sorted by ``day``, which must be one of the keys."""


class TallyTable(Table):
    """A table of counts per key, summed across all parts. Keys whose counts are all 0 are dropped."""

    def upsert(self, deltas: DataFrame, facts: Metadata | None = None) -> None:
        """Insert new keys and increment existing counts. ``deltas`` holds one row of signed increments per key."""
        self.append(deltas, facts)

    def rows_of(self, parts: Sequence[str]) -> DataFrame:
        rows = self._scan(parts)
        count_columns = [name for name in self.schema.names if name not in self.keys]
        if len(parts) > 1:
            rows = rows.groupBy(*self.keys).agg(
                *[F.sum(name).alias(name) for name in count_columns]
            )
        return rows.filter(" OR ".join(f"{name} != 0" for name in count_columns))


def publish_table(
    rows: DataFrame, output_dir: str | None, name: str, facts: Metadata | None = None
) -> DataFrame:
    """Overwrite table ``name`` and read it back, so that downstream steps do not recompute it."""
    table = Table(
        rows.sparkSession,
        resolve_output_path(rows.sparkSession, output_dir, name),
        rows.schema,
    )
    table.replace(rows, facts)
    return table.read()


def publish_with_quarantine(
    rows: DataFrame, output_dir: str | None, name: str
) -> ScreenedTable:
    """Overwrite table ``name`` and its quarantined rows."""
    table = ScreenedTable(
        rows.sparkSession,
        resolve_output_path(rows.sparkSession, output_dir, name),
        rows.schema,
    )
    table.replace(rows)
    return table


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current edition of a published table of any type."""
    return _reopen(spark, path).read()


def open_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows quarantined when the table at ``path`` was loaded, with their rejection reasons."""
    return _reopen(spark, path).quarantine()


def _reopen(spark: SparkSession, path: str) -> Table:
    layout = Output(spark, path).layout
    if not layout:
        raise FileNotFoundError(f"No table has been published at {path}.")
    table_classes = (
        Table,
        ScreenedTable,
        KeyedTable,
        SortedTable,
        DailyTable,
        DailyKeyedTable,
        TallyTable,
    )
    (table_class,) = (
        table_class
        for table_class in table_classes
        if table_class.__name__ == layout["kind"]
    )
    return table_class(spark, path, layout["schema"], layout["keys"])
