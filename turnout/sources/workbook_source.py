"""A Spark data source with filter pushdown for a folder of ``.xlsx`` workbooks.

Filters on ``file_name`` prune files before they are opened. Filters on ``event_date`` are applied while reading a
sheet, so non-matching rows are never transferred from Python to Spark. Spark evaluates all other filters.
"""

import heapq
import math
import operator
import re
from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.files import Folder, resolve_path
from turnout.functions.dates import ISO_DATE
from turnout.functions.numbers import DECIMAL_NUMBER
from turnout.sources.sheets import Cell, read_first_sheet
from turnout.sources.tables import InputError
from turnout.sources.workbooks import Layout
from turnout.workspace import materialize, session_options

_TASK_BYTES = 32 * 1024**2

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def scan_workbooks(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Return a single-use scan of the folder with file_name, sheet_row, the layout's columns and ``problem``.

    The layout's first column must be event_date. An invalid workbook yields one row with only file_name and
    ``problem`` set. Spark caches the filters pushed down to a Python data source, so call this again for each query,
    or use ``read_workbook_rows``. Requires ``spark.sql.python.filterPushdown.enabled`` on the session.
    """
    if not (location := Folder(spark, folder)).has(""):
        raise InputError(f"Unusable input: the folder {folder} is missing.")
    spark.dataSource.register(WorkbookSource)
    options = {
        "headers": "\n".join(layout),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    df = spark.read.format(WorkbookSource.name()).options(**options).load(location.path)
    typed_columns = [
        parse(df["cells"][index]).alias(name)
        for index, (name, parse) in enumerate(list(layout.values())[1:])
    ]
    return df.select("file_name", "sheet_row", "event_date", *typed_columns, "problem")


def read_workbook_rows(
    spark: SparkSession, folder: str, layout: Layout, predicate: Column
) -> DataFrame:
    """Return the ``scan_workbooks`` rows that match ``predicate``, materialized so they can be reused."""
    with session_options(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        return materialize(scan_workbooks(spark, folder, layout).where(predicate))


def parse_cell_date(cell: Cell | None, uses_1904_epoch: bool) -> date | None:
    """Parse a date with the same rules as ``date_cell``, so the reader can filter rows before they reach Spark."""
    text, is_numeric = cell or ("", False)
    try:
        if not is_numeric:
            return date.fromisoformat(text[:10]) if re.match(ISO_DATE, text) else None
        days = math.floor(float(text)) if re.fullmatch(DECIMAL_NUMBER, text) else -1
        if days < 0 or (days == 60 and not uses_1904_epoch):
            return None
        return (
            date(1904, 1, 1)
            if uses_1904_epoch
            else date(1899, 12, 31 if days < 60 else 30)
        ) + timedelta(days)
    except (ValueError, OverflowError):
        return None


class WorkbookSource(DataSource):
    """Workbook data source. Options: ``headers`` (one per line, date header first) and ``tasks`` (minimum task count)."""

    @classmethod
    def name(cls) -> str:
        return "turnout_workbooks"

    def schema(self) -> str:
        cells_field = "cells array<struct<text:string, numeric:boolean>>"
        return f"file_name string, sheet_row int, event_date date, {cells_field}, problem string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(
            self.options["path"],
            self.options["headers"].split("\n"),
            int(self.options["tasks"]),
            schema,
        )


class _WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, headers: list[str], tasks: int, schema: StructType):
        self._folder = folder
        self._headers = headers
        self._tasks = tasks
        self._row_type = pa.struct(to_arrow_schema(schema))
        self._filters: dict[str, list[Filter]] = {"file_name": [], "event_date": []}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            if (
                isinstance(predicate, (datasource.IsNotNull, *_COMPARISONS))
                and predicate.attribute[0] in self._filters
            ):
                self._filters[predicate.attribute[0]].append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[InputPartition]:
        """Assign matching files, largest first, to the partition with the fewest bytes."""
        filesystem, folder = resolve_path(self._folder)
        all_files = [
            file
            for file in filesystem.get_file_info(FileSelector(folder))
            if file.is_file
        ]
        workbooks = [
            file for file in all_files if re.fullmatch(r"[^._].*\.xlsx", file.base_name)
        ]
        files = sorted(
            (file.size, file.base_name)
            for file in workbooks
            if self._passes("file_name", file.base_name)
        )
        target_partitions = max(
            self._tasks, sum(size for size, _ in files) // _TASK_BYTES
        )
        partition_heap = [
            (0, partition_id, [])
            for partition_id in range(max(min(target_partitions, len(files)), 1))
        ]
        for size, file_name in reversed(files):
            assigned_bytes, partition_id, file_names = partition_heap[0]
            file_names.append(file_name)
            heapq.heapreplace(
                partition_heap, (assigned_bytes + size, partition_id, file_names)
            )
        return [InputPartition(file_names) for *_, file_names in partition_heap]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, folder = resolve_path(self._folder)
        for file_name in partition.value:
            with filesystem.open_input_stream(f"{folder}/{file_name}") as stream:
                sheet = read_first_sheet(stream.read(), self._headers)
            rows = (
                [(file_name, None, None, None, sheet.problem)] if sheet.problem else []
            )
            for row_number, (raw_date, *cells) in sheet.rows:
                rows.append(
                    (
                        file_name,
                        row_number,
                        parse_cell_date(raw_date, sheet.dates_from_1904),
                        cells,
                        None,
                    )
                )
            if matching_rows := [
                row for row in rows if self._passes("event_date", row[2])
            ]:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(matching_rows, self._row_type)
                )

    def _passes(self, column: str, value: str | date | None) -> bool:
        return all(
            value is not None
            and (
                isinstance(predicate, datasource.IsNotNull)
                or _COMPARISONS[type(predicate)](value, predicate.value)
            )
            for predicate in self._filters[column]
        )
