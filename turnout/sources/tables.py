"""Read input tables: Parquet files or folders named ``<name>.parquet``, or tables published by other jobs."""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.files import Folder
from turnout.functions.geometry import SHAPE_TYPE
from turnout.sinks.editions import Output
from turnout.sinks.tables import open_table

SCHEMAS = {
    "registrations": (
        "registration_id bigint, event string, event_date string, participants int, street string, "
        "city string, state string, zip string, country string, changed_at timestamp_ntz, "
        "fetched_at timestamp_ntz"
    ),
    "feed_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
    "address_points": "address string, lon double, lat double",
    "event_metrics": (
        "event_date date, name string, registered bigint, zoom bigint, youtube bigint, facebook bigint"
    ),
    "donations": "donation_id bigint, event_date date, amount decimal(18,2), received_at timestamp_ntz",
    "workbooks": "workbook_id bigint, file_name string, kind string, content binary",
    "lookup_files": "file_id bigint, kind string, published date, body string",
    "zip_lookup": "zip string, zip_city string, zip_state string, lat double, lon double",
    "zip_county": "zip string, state_code string, county_code string, population string",
    "region_codes": (
        "state_abbr string, state_code string, state_name string, county_code string, county string"
    ),
    "county_shapes": f"state_code string, county_code string, geometry {SHAPE_TYPE}",
    "zcta_shapes": f"zip string, geometry {SHAPE_TYPE}",
}

# Columns that identify and order standalone files. Rows from ``lookup_files`` have a date but no ``arrival``.
FILE_METADATA_COLUMNS = (
    "xxhash64(_metadata.file_path) AS file_id",
    "date(_metadata.file_modification_time) AS published",
    "struct(_metadata.file_modification_time AS time, _metadata.file_path AS path) AS arrival",
)
NULL_ARRIVAL_COLUMN = "cast(NULL AS struct<time:timestamp, path:string>) AS arrival"

# Downloaded files: a DataFrame with the ``lookup_files`` schema, or the path to a standalone file or folder.
Downloads = DataFrame | str


class InputError(ValueError):
    """An input table is missing, or lacks a column of the expected type."""


class Inputs(str):
    """A data directory with per-table path overrides. Any job accepts it as its ``data_dir``.

    For example: ``Inputs("data", registrations="reports/current_registrations", zip_lookup="reports/zip_lookup")``.
    """

    def __new__(cls, data_dir: str, **elsewhere: str):
        inputs = super().__new__(cls, data_dir)
        inputs.elsewhere = elsewhere
        return inputs

    def places(self, name: str) -> list[str]:
        """Return the candidate paths for a table, in search order."""
        return (
            [str(self.elsewhere[name])]
            if name in self.elsewhere
            else [f"{self}/{name}.parquet", f"{self}/{name}"]
        )

    def opened(self, name: str, df: DataFrame) -> None:
        """Hook called for each table that a job reads."""


def as_inputs(data_dir: str) -> Inputs:
    return data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)


def find_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    for path in as_inputs(data_dir).places(name):
        if (location := Folder(spark, path)).has(""):
            return location
    raise InputError(f"Unusable input in {data_dir}: table {name} is missing.")


def is_published(location: Folder) -> bool:
    return location.is_folder() and location.has("_editions")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Raise ``InputError`` on a missing table, missing column or type mismatch."""
    location = find_table(spark, data_dir, name)
    if is_published(location):
        df = open_table(spark, location.path)
        # Cleaned registrations store event_date as a date, while the feed schema uses a string.
        if name == "registrations" and ("event_date", "date") in df.dtypes:
            df = df.withColumn("event_date", F.col("event_date").cast("string"))
        _check_columns(df, name, location.path)
        df = df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    else:
        _check_files(spark, name, location.path, location.version())
        df = spark.read.schema(SCHEMAS[name]).parquet(location.path)
    as_inputs(data_dir).opened(name, df)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, raising a single ``InputError`` that lists all validation failures."""
    tables, errors = [], []
    for name in names:
        try:
            tables.append(read_table(spark, data_dir, name))
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("\n".join(errors))
    return tables


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Validate a table's schema and read it as a file stream.

    A backlog is processed in micro-batches of about 1 GiB per core, unless ``files_per_batch`` is set.
    """
    location = find_table(spark, data_dir, name)
    if is_published(location):
        raise InputError(
            f"{location.path} changes its rows, so it cannot be followed as a stream of files."
        )
    # By default Spark skips files more than a week older than the newest one, which could exclude restored files.
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 1024**3
        )
    # A file stream requires a directory or a glob; the braces form a glob that also matches a single file.
    parent, _, basename = location.path.rpartition("/")
    return reader.parquet(f"{parent}/{{{basename}}}")


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return the path, length and modificationTime of every file under ``paths``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str], **folders: str | None
) -> str:
    """Return a short fingerprint that changes whenever a file in these tables is added, removed or rewritten.

    ``folders`` maps table names to folders of standalone files to use instead of those tables.
    """
    paths = []
    for name in names:
        location = (
            Folder(spark, folders[name])
            if folders.get(name)
            else find_table(spark, data_dir, name)
        )
        paths += (
            Output(spark, location.path).paths()
            if is_published(location)
            else [location.path]
        )
    files = list_files(spark, paths)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return f"{count}:{digest}"


@lru_cache(maxsize=256)
def _check_files(spark: SparkSession, name: str, path: str, version: tuple) -> None:
    """Validate the Parquet schema once per table version. A folder with no files yet is valid."""
    try:
        _check_columns(spark.read.parquet(path), name, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def _check_columns(df: DataFrame, name: str, path: str) -> None:
    """Validate column names and types. Otherwise a missing column would be read as nulls and produce empty reports."""
    actual_types, errors = dict(df.dtypes), []
    for field in StructType.fromDDL(SCHEMAS[name]):
        actual = actual_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual != expected:
            errors.append(f"{name}.{field.name} should be {expected} but is {actual}")
    if errors:
        raise InputError(f"Unusable input in {path}: {'; '.join(errors)}.")
