"""Read downloaded CSV corrections to the lookup tables.

Column order varies between files, and Spark's CSV source matches columns by position. Each file is therefore split
into records, and fields are selected by header name. A file stored in a table row is split in one pass; a standalone
file, which may be arbitrarily large, is split block by block.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName
from turnout.functions.numbers import parse_number
from turnout.functions.text import null_if_empty
from turnout.operators.joins import join_lookup
from turnout.settings import MISSING_TEXT
from turnout.sources.csv_blocks import FIELD_PATTERN, split_records
from turnout.sources.tables import NULL_ARRIVAL_COLUMN, Downloads, read_table
from turnout.workspace import materialize, spread

# Maps CSV header names to output column names for each kind of file.
ZIP_LOOKUP_HEADERS = {
    "Zipcode": "zip",
    "City": "zip_city",
    "State": "zip_state",
    "Lat": "lat",
    "Long": "lon",
}
CROSSWALK_HEADERS = {
    "ZCTA5": "zip",
    "STATE": "state_code",
    "COUNTY": "county_code",
    "POPPT": "population",
}
REGION_CODE_HEADERS = {
    "state": "state_abbr",
    "state_code": "state_code",
    "state_name": "state_name",
    "county_code": "county_code",
    "county": "county",
}
HEADERS = {
    "zip_lookup": ZIP_LOOKUP_HEADERS,
    "zip_county": CROSSWALK_HEADERS,
    "region_codes": REGION_CODE_HEADERS,
}

_CSV_RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def read_downloads(spark: SparkSession, data_dir: str, folder: str | None) -> Downloads:
    """Return the ``folder`` path if given, otherwise the full ``lookup_files`` table."""
    return str(folder) if folder else read_table(spark, data_dir, "lookup_files")


def _fields(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )


def _parse_field_value(field: Column) -> Column:
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(trimmed.like('"%"'), F.trim(unquoted)).otherwise(trimmed)
    return F.nullif(null_if_empty(text), F.lit(MISSING_TEXT))


def _with_header_positions(
    files: DataFrame, header: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Add ``places``: the zero-based position of each expected header, or -1 if it is missing."""
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in headers]
    )
    return (
        files.withColumn("names", F.transform(_fields(header), _parse_field_value))
        .withColumn("places", positions)
        .drop("names")
    )


def _select_header_columns(records: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    values = [
        _parse_field_value(F.get("fields", F.col("places")[index])).alias(column)
        for index, column in enumerate(headers.values())
    ]
    return records.withColumn("fields", _fields("record")).select(
        *records.drop("places", "record").columns, *values
    )


def _cast_coordinates(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: parse_number(name) for name in ("lat", "lon") if name in records.columns}
    )


def _split_into_records(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with a ``records`` array whose first element is the header."""
    records = F.regexp_extract_all(
        F.ltrim("body", F.lit("\ufeff")), F.lit(_CSV_RECORD_PATTERN), 0
    )
    return spread(files).withColumn("records", records).drop("body")


def parse_csv_records(
    files: DataFrame, kind: str, headers: Mapping[str, str]
) -> DataFrame:
    """Parse files of the given kind into one row of strings per record, plus file_id, published and record_no."""
    split_files = _split_into_records(files.filter(F.col("kind") == kind))
    records = _with_header_positions(
        split_files, F.get("records", 0), headers
    ).selectExpr(
        "file_id",
        "published",
        "places",
        "posexplode_outer(records) AS (record_no, record)",
    )
    return _select_header_columns(records.filter("record_no > 0"), headers)


def read_csv_records(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or folder into the same columns as ``parse_csv_records``, plus each file's ``arrival``."""
    files, records = split_records(spark, path)
    header_positions = materialize(
        _with_header_positions(files, F.col("header"), headers).drop("header")
    )
    return _select_header_columns(
        join_lookup(records, header_positions, ["file_id"], "inner"), headers
    )


def _with_column_names(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's ``names``. Empty names default to ``column_<position>``, and repeated names become null."""
    filled_names = F.expr(
        "transform(names, (name, place) -> nvl(name, 'column_' || (place + 1)))"
    )
    unique_names = F.expr(
        "transform(names, (name, place) -> IF(array_position(names, name) > place, name, NULL))"
    )
    parsed = files.withColumn("names", F.transform(_fields(header), _parse_field_value))
    return parsed.withColumn("names", filled_names).withColumn("names", unique_names)


def read_raw_csv_records(spark: SparkSession, downloads: Downloads) -> DataFrame:
    """Read CSV records as kind (null for standalone files), file_id, record_no, header ``names`` and field ``texts``."""
    if isinstance(downloads, DataFrame):
        files = _with_column_names(
            _split_into_records(downloads.filter(F.col("kind").isin(*HEADERS))),
            F.get("records", 0),
        )
        records = files.selectExpr(
            "kind",
            "file_id",
            "names",
            "posexplode_outer(records) AS (record_no, record)",
        )
    else:
        files, records = split_records(spark, downloads)
        files = _with_column_names(files, F.col("header")).selectExpr(
            "string(NULL) AS kind", "file_id", "names"
        )
        records = join_lookup(records, materialize(files), ["file_id"], "inner")
    parsed = records.filter("record_no > 0").withColumn(
        "texts", F.transform(_fields("record"), _parse_field_value)
    )
    return parsed.selectExpr(
        "kind", "file_id", "bigint(record_no) AS record_no", "names", "texts"
    )


def read_lookup_records(
    spark: SparkSession, downloads: Downloads, kind: str
) -> DataFrame:
    """Read typed records for the lookup ``kind``, with file_id, published, arrival and record_no as leading columns."""
    if isinstance(downloads, DataFrame):
        records = parse_csv_records(downloads, kind, HEADERS[kind]).selectExpr(
            "*", NULL_ARRIVAL_COLUMN
        )
    else:
        records = read_csv_records(spark, downloads, HEADERS[kind])
    metadata_columns = [
        "file_id",
        "published",
        "arrival",
        "bigint(record_no) AS record_no",
    ]
    return _cast_coordinates(records).selectExpr(
        *metadata_columns, *HEADERS[kind].values()
    )


def parse_zip_lookup_records(files: DataFrame) -> DataFrame:
    return _cast_coordinates(parse_csv_records(files, "zip_lookup", ZIP_LOOKUP_HEADERS))


def parse_crosswalk_records(files: DataFrame) -> DataFrame:
    return parse_csv_records(files, "zip_county", CROSSWALK_HEADERS)


def parse_region_code_records(files: DataFrame) -> DataFrame:
    return parse_csv_records(files, "region_codes", REGION_CODE_HEADERS)
