"""Scratch space on the cluster's shared storage, and size estimates used for query planning."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.files import ScratchFolder

_scoped_stages: ContextVar[list[ScratchFolder]] = ContextVar("scoped_stages")

# For each overridden session option: its original value, followed by the value of each active override.
_option_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_options_lock = Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/turnout-{spark.sparkContext.applicationId}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for ``name``: under ``output_dir`` if given, else a unique path on shared storage."""
    return (
        f"{output_dir}/{name}"
        if output_dir
        else f"{_get_application_folder(spark)}/{name}-{uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size statistics. Its
    files are deleted when the application ends or an enclosing ``temporary_stages`` block exits.
    """
    spark = rows.sparkSession
    staging_dir = ScratchFolder(spark, _get_application_folder(spark))
    _scoped_stages.get([]).append(staging_dir)
    rows.write.option("compression", compression).parquet(f"{staging_dir.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{staging_dir.path}/rows")


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, so that streams do not exhaust storage."""
    token = _scoped_stages.set([])
    try:
        yield
    finally:
        for staging_dir in _scoped_stages.get():
            staging_dir.discard()
        _scoped_stages.reset(token)


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session options for actions run inside the block, and restore them on exit.

    Overrides from multiple threads may overlap. An option's original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in options.items():
            stack.enter_context(_session_option(spark, key, value))
        yield


@contextmanager
def _session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _options_lock:
        previous_value = spark.conf.get(key, None)
        token = object()
        spark.conf.set(key, value)
        values = _option_values.setdefault((spark, key), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _options_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _option_values[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    struct_array = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), schema)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan for ``rows`` contains a shuffle, which makes recomputation expensive."""
    return " Exchange " in rows._jdf.queryExecution().executedPlan().toString()


def get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def spread(rows: DataFrame, megabytes_per_core: int = 64) -> DataFrame:
    """Repartition an input within the size threshold across all cores before expensive per-row processing.

    A few compressed files produce only a few tasks, regardless of decoding cost. Larger inputs already have a
    split for every core and are returned unchanged. So are streams, whose micro-batches can be any size.
    """
    if (
        not rows.isStreaming
        and estimate_size_bytes(rows)
        <= get_default_parallelism(rows) * megabytes_per_core * 1024**2
    ):
        return rows.repartition(get_default_parallelism(rows))
    return rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that one job's straggler tasks do not leave the cluster idle.

    All steps finish before the first failure is raised. They inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
