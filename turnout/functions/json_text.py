"""Strict parsing of JSON strings that may be truncated or have trailing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type`` and return a struct with the result in its ``document`` field.

    The struct is null unless the entire input is a single standard JSON value of that type; ``string``
    accepts any value. On its own, ``from_json`` ignores data after the first value and returns partial
    results for malformed input. To detect both, the input is wrapped in an envelope with a trailing
    checksum, which only parses and matches if the input ends exactly where its value does.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"items array<{data_type}>, seal bigint, error string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(record: Column) -> Column:
        is_valid = (
            record["error"].isNull()
            & (F.size(record["items"]) == 1)
            & (record["seal"] == checksum)
        )
        return F.when(is_valid, F.struct(F.get(record["items"], 0).alias("document")))

    # Bind the parsed envelope to a lambda variable so that its four references share one from_json call.
    return F.get(F.transform(F.array(parsed), extract_document), 0)
