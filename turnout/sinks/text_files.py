"""CSV and GeoJSON exports. Each export is a folder of files written in parallel by the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.functions.text import null_if_empty
from turnout.settings import MISSING_TEXT
from turnout.sinks.editions import Metadata, Output

# CSV dialect for reports: a header row, NA for null, doubled quotes, ISO dates, and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": MISSING_TEXT,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap their size.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output: Output, facts: Metadata | None = None) -> None:
    """Overwrite ``output`` with CSV files. Sort order is preserved when the files are read in name order."""
    part = output.new_part()
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        output.path_of(part)
    )
    output.replace_with(part, facts)


def read_csv(output: Output, schema: StructType | str) -> DataFrame:
    """Read the current edition of a CSV output. Empty strings and ``NA`` are read as null."""
    reader = output.spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    df = reader.csv(output.paths())
    return df.withColumns(
        {name: null_if_empty(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def write_point_features(points: DataFrame, output: Output) -> None:
    """Overwrite ``output`` with newline-delimited GeoJSON, one feature per row that has ``lon`` and ``lat``.

    Features contain only their geometry, so no personal details are exported.
    """
    geometry = F.expr(
        "to_json(named_struct('type', 'Point', 'coordinates', array(lon, lat)))"
    )
    feature = F.concat(
        F.lit('{"type":"Feature","properties":{},"geometry":'), geometry, F.lit("}")
    )
    part = output.new_part()
    points.dropna(subset=["lon", "lat"]).select(feature).write.text(
        output.path_of(part)
    )
    output.replace_with(part)
