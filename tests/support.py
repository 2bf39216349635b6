"""Test helpers for writing small input tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.sinks.editions import Output
from turnout.sources.tables import SCHEMAS


def append_parquet_file(
    data_dir: Path | str, name: str, rows: Iterable[tuple] | pa.Table
) -> None:
    """Append one Parquet file to a table to simulate a new input batch."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    pq.write_table(rows, table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        append_parquet_file(data_dir, name, rows)
    return str(data_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_published_files(spark: SparkSession, path: Path) -> list[Path]:
    """List the data files in an output's current version, sorted by name within each directory."""
    directories = [
        Path(uri.removeprefix("file:")) for uri in Output(spark, path).paths()
    ]
    return [
        file for directory in directories for file in sorted(directory.glob("[!._]*"))
    ]


def read_published_rows(spark: SparkSession, path: Path) -> list[dict]:
    """Read a published table's rows in storage order."""
    return [
        row
        for file in list_published_files(spark, path)
        for row in pq.read_table(file).to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting nested lists and structs to tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [_normalize_value(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nbut expected {expected_row!r:.600}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each file scan."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each non-empty partition."""
    return list(
        Counter(
            row[-1]
            for row in collect_tuples(df.selectExpr("*", "spark_partition_id()"))
        ).values()
    )


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute ``df`` and return (records written, partition count) for each shuffle."""

    def iter_shuffle_metrics(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        for i in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(i))

    df = df.select("*")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    return list(iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that the enclosed job writes as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield written_dfs


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def interrupted(name: str, editions: int = 0, at_once: bool = False) -> Iterator[None]:
    """Inject and expect a crash after the enclosed job publishes ``editions`` versions of the output ``name``.

    The crash occurs when the next version is written but not yet published, or immediately if ``at_once`` is set.
    """
    original_publish, published = Output.publish, []

    def publish_or_crash(output: Output, *args) -> None:
        is_target = output.folder.path.endswith(f"/{name}")
        if not is_target or len(published) < editions:
            original_publish(output, *args)
            published.extend([name] * is_target)
            if not (is_target and at_once and len(published) == editions):
                return
        raise SimulatedCrash("interrupted on purpose")

    with patch.object(Output, "publish", publish_or_crash), pytest.raises(
        Exception, match="interrupted on purpose"
    ):
        yield


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        floats_last = sorted(value, key=lambda item: isinstance(item, float))
        return 3, [_sort_key(item) for item in floats_last]
    if value is None:
        return 0, 0
    return (1, value) if hasattr(value, "as_integer_ratio") else (2, str(value))


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, tuple) and isinstance(theirs, tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
