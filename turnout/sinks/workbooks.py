"""Report workbooks, written to shared storage by the executors."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.files import write_atomically
from turnout.functions.text import null_if_empty
from turnout.operators.groups import OrderedGroups, apply_group_windows
from turnout.sinks.editions import Metadata, Output
from turnout.sinks.sheets import serialize_workbook

# A sheet holds 1,048,576 rows, one of which is the header.
MAX_SHEET_ROWS = 1_048_575


def safe_file_name(column: str) -> Column:
    """Slugify ``column`` and append a hash, so that names stay unique even on case-insensitive file systems."""
    slug = F.array_join(F.regexp_extract_all(column, F.lit("[A-Za-z0-9]+"), 0), "-")
    file_name = F.concat_ws(
        "-",
        null_if_empty(F.left(slug, F.lit(40))),
        F.left(F.sha2(column, 256), F.lit(16)),
    )
    return F.when(F.isnull(column), "unknown").otherwise(file_name)


def write_workbooks(
    df: DataFrame,
    output: Output,
    name: Column | str,
    order_by: Sequence[Column],
    facts: Metadata | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> str:
    """Overwrite ``output`` with one workbook per value of ``name``, and return the folder that contains them.

    If ``name`` is a string, a single ``<name>.xlsx`` is written, even for empty input. Rows beyond ``sheet_rows``
    roll over to ``<name>.2.xlsx`` and so on, which also bounds memory use per task.
    """
    header, part = df.columns, output.new_part()
    folder = output.path_of(part)

    def paginate_rows(named_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        numbered_df = groups.with_running_total(groups.arrange(named_df), "1", "_row")
        return numbered_df.select(
            "_name", "_row", F.expr(f"ceil(_row / {sheet_rows}) AS _page"), *header
        )

    def write_page(key: tuple, sheet: pa.Table) -> pa.Table:
        stem, page = (value.as_py() for value in key)
        path = f"{folder}/{stem}.xlsx" if page == 1 else f"{folder}/{stem}.{page}.xlsx"
        columns = sheet.sort_by("_row").select(header).to_pydict().values()
        write_atomically(path, serialize_workbook(header, zip(*columns)))
        return pa.table({"path": [path]})

    named_df = df.withColumn("_name", F.lit(name))
    pages = apply_group_windows(
        named_df, ["_name"], order_by, paginate_rows, min_rows=sheet_rows
    ).groupBy("_name", "_page")
    pages.applyInArrow(write_page, "path string").write.save(
        format="noop", mode="append"
    )
    if not output.folder.has(part):
        output.folder.make(part)
        if isinstance(name, str):
            write_atomically(f"{folder}/{name}.xlsx", serialize_workbook(header, []))
    output.replace_with(part, facts)
    return output.path_of(part).removeprefix("file:")
