"""Read uploaded ``.xlsx`` workbooks. Workbooks are not splittable, so parsing is parallelized across files."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.functions.dates import parse_date, serial_to_date
from turnout.functions.numbers import parse_number
from turnout.functions.text import null_if_empty
from turnout.sources.sheets import read_first_sheet
from turnout.sources.tables import read_table
from turnout.workspace import spread

_BATCH_ROWS = 20_000
_SHEET_ROWS_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "numeric": pa.bool_()})),
        "dates_from_1904": pa.bool_(),
        "rejection": pa.struct(
            {"workbook_id": pa.int64(), "file_name": pa.string(), "reason": pa.string()}
        ),
    }
)


def date_cell(cell: Column) -> Column:
    date_from_serial = serial_to_date(parse_number(cell["text"]), "dates_from_1904")
    return F.when(cell["numeric"], date_from_serial).otherwise(parse_date(cell["text"]))


def text_cell(cell: Column) -> Column:
    return cell["text"]


def name_cell(cell: Column) -> Column:
    return null_if_empty(F.btrim(cell["text"], F.lit(" \t")))


def count_cell(cell: Column) -> Column:
    return F.when(
        cell["numeric"], cell["text"].try_cast("decimal(38,19)").try_cast("bigint")
    )


def money_cell(cell: Column) -> Column:
    """Cast the raw text directly to a two-place decimal. Going through floating point would round 1.005 to 1.00."""
    return F.when(cell["numeric"], cell["text"].try_cast("decimal(18,2)"))


# Maps each header to its output column name and cell parser, for each kind of sheet.
Layout = Mapping[str, tuple[str, Callable[[Column], Column]]]
METRICS_SHEET: Layout = {
    "Date": ("event_date", date_cell),
    "Name": ("name", name_cell),
    "Registered": ("registered", count_cell),
    "Zoom Unique Viewers": ("zoom", count_cell),
    "Youtube Views": ("youtube", count_cell),
    "Facebook Views": ("facebook", count_cell),
}
DONATIONS_SHEET: Layout = {
    "Event Date": ("event_date", date_cell),
    "Donation Amount": ("amount", money_cell),
}


def read_workbook_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a folder's ``.xlsx`` files into the ``workbooks`` schema. Each ID is a hash of the file path."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(path)
        .select(
            F.xxhash64("path").alias("workbook_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.lit(kind).alias("kind"),
            "content",
        )
    )


def read_uploads(
    spark: SparkSession, data_dir: str, folder: str | None, kind: str
) -> DataFrame:
    """Read workbooks from ``folder`` if given, tagged with ``kind``. Otherwise read the full ``workbooks`` table."""
    return (
        read_workbook_folder(spark, folder, kind)
        if folder
        else read_table(spark, data_dir, "workbooks")
    )


def parse_workbooks(workbooks: DataFrame, layout: Layout) -> DataFrame:
    """Return one typed row per sheet row, plus one ``rejection`` row per invalid workbook."""
    headers = list(layout)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SHEET_ROWS_SCHEMA))
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for upload in zip(*batch.columns):
                workbook_id, file_name, content = (value.as_py() for value in upload)
                sheet = read_first_sheet(content, headers)
                if sheet.problem:
                    rows.append(
                        (
                            workbook_id,
                            None,
                            None,
                            None,
                            (workbook_id, file_name, sheet.problem),
                        )
                    )
                rows += [
                    (workbook_id, row_number, cells, sheet.dates_from_1904, None)
                    for row_number, cells in sheet.rows
                ]
                if len(rows) >= _BATCH_ROWS:
                    yield to_record_batch(rows)
                    rows = []
        yield to_record_batch(rows)

    files = spread(workbooks.select("workbook_id", "file_name", "content"))
    raw_rows = files.mapInArrow(parse_partition, from_arrow_schema(_SHEET_ROWS_SCHEMA))
    typed_columns = [
        parse(raw_rows["cells"][index]).alias(name)
        for index, (name, parse) in enumerate(layout.values())
    ]
    return raw_rows.select("workbook_id", "sheet_row", *typed_columns, "rejection")


def parse_metrics_workbooks(workbooks: DataFrame) -> DataFrame:
    return parse_workbooks(workbooks.where("kind = 'metrics'"), METRICS_SHEET)


def parse_donation_workbooks(workbooks: DataFrame) -> DataFrame:
    return parse_workbooks(workbooks.where("kind = 'donations'"), DONATIONS_SHEET)
