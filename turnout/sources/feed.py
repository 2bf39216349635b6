"""Read and parse raw registration feed responses: JSON documents of the form ``{"value": [record, ...]}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName
from turnout.functions.dates import parse_timestamp
from turnout.functions.json_text import parse_strict_json
from turnout.sources.tables import SCHEMAS, read_table
from turnout.workspace import spread

# Maps the feed's JSON field names to output column names.
FIELD_TO_COLUMN = {
    "RecordId": "registration_id",
    "RegistrantEventEventname": "event",
    "RegistrantEventEventstartdate": "event_date",
    "RegistrantNumberofguests": "participants",
    "AddressPrimaryAddressline1": "street",
    "AddressPrimaryCity": "city",
    "AddressPrimaryState": "state",
    "AddressPrimaryZIP": "zip",
    "AddressPrimaryCountry": "country",
    "DateChanged": "changed_at",
}
RECORD_COLUMNS = tuple(FIELD_TO_COLUMN.values())

# Output schemas of ``screen_responses`` and ``screen_whole_records``.
_REJECTION_FIELD = "rejection struct<response_id:bigint, fetched_at:timestamp_ntz, reason:string, body:string>"
VALIDATED_RECORDS_SCHEMA = (
    f"response_id bigint, record_no int, {SCHEMAS['registrations']}, {_REJECTION_FIELD}"
)
RAW_RECORDS_SCHEMA = f"response_id bigint, record_no int, fetched_at timestamp_ntz, record variant, {_REJECTION_FIELD}"

# Fields are parsed as strings and cast later, so one invalid value does not affect the others.
_RECORD_TYPE = f"struct<{', '.join(f'{field}:string' for field in FIELD_TO_COLUMN)}>"

# Captures either a JSON key with its colon, or the opening and closing quotes of a string value.
_JSON_STRING_CHARS_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_KEY_OR_STRING_PATTERN = (
    rf'("{_JSON_STRING_CHARS_PATTERN}"\s*+:)|("){_JSON_STRING_CHARS_PATTERN}(")'
)


def read_response_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder with one response per file into the ``feed_responses`` schema.

    The response ID is a hash of the file's path and content, so a corrected file counts as a new response.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "content").alias("response_id"),
            F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            F.col("content").cast("string").alias("body"),
        )
    )


def read_responses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read responses from ``folder`` if given, otherwise from the ``feed_responses`` table."""
    return (
        read_response_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "feed_responses")
    )


def parse_record_array(body: ColumnOrName = "body") -> Column:
    """Parse a response body into an array of records with string fields, or null if the response is invalid."""

    def parse_elements(element_type: str) -> Column:
        return parse_strict_json(body, f"struct<value:array<{element_type}>>")[
            "document"
        ]["value"]

    # A single pass handles nearly every response. Fall back to per-element parsing for arrays with non-objects.
    fallback = F.transform(
        parse_elements("string"), lambda element: F.from_json(element, _RECORD_TYPE)
    )
    return F.coalesce(parse_elements(_RECORD_TYPE), fallback)


def get_rejection_reason() -> Column:
    """Return the reason the ``body`` column could not be parsed into a record array."""
    return (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull(parse_strict_json("body", "string")), "bad_json")
        .otherwise("no_value")
    )


def _starts_with_bracket(sql_expr: str) -> str:
    return f"left({sql_expr}, 1) IN ('{{', '[')"


def _blank_string_values() -> Column:
    """Reparse ``records`` with all string values blanked, or return null if no value starts with a bracket.

    Spark reads a nested object or array as JSON text. Blanking distinguishes it from a string that looks like JSON.
    """
    ambiguous_condition = " OR ".join(
        _starts_with_bracket(f"record.{field}") for field in FIELD_TO_COLUMN
    )
    blanked_body = F.regexp_replace("body", _JSON_KEY_OR_STRING_PATTERN, "$1$2$3")
    return F.when(
        F.expr(f"exists(records, record -> {ambiguous_condition})"),
        parse_record_array(blanked_body),
    )


def _with_records(responses: DataFrame, records: Column) -> DataFrame:
    rejection = F.struct(
        "response_id", "fetched_at", get_rejection_reason().alias("reason"), "body"
    )
    parsed = spread(responses).withColumn("records", records)
    return parsed.withColumn("rejection", F.when(F.isnull("records"), rejection))


def screen_whole_records(responses: DataFrame) -> DataFrame:
    """Return one VARIANT row per object in a response's array, plus one ``rejection`` row per invalid response."""
    records = parse_strict_json("body", "struct<value:array<variant>>")["document"][
        "value"
    ]
    return (
        _with_records(responses, records)
        .selectExpr(
            "response_id",
            "fetched_at",
            "rejection",
            "posexplode_outer(records) AS (place, record)",
        )
        .filter(
            "startswith(schema_of_variant(record), 'OBJECT') OR rejection IS NOT NULL"
        )
        .selectExpr(
            "response_id", "place + 1 AS record_no", "fetched_at", "record", "rejection"
        )
    )


def screen_responses(responses: DataFrame) -> DataFrame:
    """Return one typed row per record, plus one ``rejection`` row per invalid response."""
    exploded = (
        _with_records(responses, parse_record_array())
        .withColumn("outlines", F.coalesce(_blank_string_values(), F.array()))
        .withColumn("pairs", F.arrays_zip("records", "outlines"))
        .selectExpr(
            "response_id",
            "fetched_at",
            "rejection",
            "posexplode_outer(pairs) AS (place, pair)",
        )
        .filter("place IS NOT NULL OR rejection IS NOT NULL")
    )
    field_exprs = [
        f"IF({_starts_with_bracket(f'pair.outlines.{field}')}, NULL, pair.records.{field}) AS {column}"
        for field, column in FIELD_TO_COLUMN.items()
    ]
    raw_records = exploded.selectExpr(
        "response_id", "place + 1 AS record_no", *field_exprs, "fetched_at", "rejection"
    )
    return cast_record_columns(raw_records)


def cast_record_columns(raw_records: DataFrame) -> DataFrame:
    """Cast ``RECORD_COLUMNS`` from strings to their target types. Values that cannot be cast become null."""
    return raw_records.withColumns(
        {
            "registration_id": F.col("registration_id").try_cast("bigint"),
            "participants": F.col("participants").try_cast("int"),
            "changed_at": parse_timestamp("changed_at"),
        }
    )
