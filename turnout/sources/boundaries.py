"""Readers for county and ZIP-area boundaries downloaded as newline-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.geometry import map_vertices, point
from turnout.functions.json_text import parse_strict_json
from turnout.operators.joins import join_lookup
from turnout.sources.tables import FILE_METADATA_COLUMNS, NULL_ARRIVAL_COLUMN, Downloads
from turnout.workspace import materialize, spread

# For each kind of file, maps the properties that identify a feature to their output columns.
CODE_PROPERTIES = {
    "county_shapes": {"STATEFP": "state_code", "COUNTYFP": "county_code"},
    "zcta_shapes": {"ZCTA5CE10": "zip"},
}

_STATUS_EXPR = """
    CASE
        WHEN feature IS NULL THEN 'bad_json'
        WHEN lacks_code THEN 'no_codes'
        WHEN coordinates IS NULL OR size(flatten(polygons)) = 0 THEN 'not_polygon'
        WHEN forall(polygons, polygon -> size(polygon) > 0 AND forall(polygon, ring ->
            size(ring) >= 4 AND get(ring, 0) = try_element_at(ring, -1)
            AND forall(ring, place -> get(place, 0) IS NOT NULL AND get(place, 1) IS NOT NULL)
        )) IS NOT TRUE THEN 'bad_ring'
        WHEN exists(flatten(flatten(polygons)), place -> abs(place[0]) > 180 OR abs(place[1]) > 90)
            THEN 'out_of_range'
        ELSE 'ok'
    END
"""

# The coordinates as a JSON string, with a Polygon normalized to a single-element MultiPolygon.
_COORDINATES_EXPR = """
    CASE
        WHEN shape.coordinates = '[]' THEN NULL
        WHEN shape.type = 'MultiPolygon' THEN shape.coordinates
        WHEN shape.type = 'Polygon' THEN concat('[', shape.coordinates, ']')
    END
"""


def split_downloads_into_lines(
    files: DataFrame, kind: str = "county_shapes"
) -> DataFrame:
    """Explode downloads of the given kind into lines, with columns file_id, published, arrival, line_no and line."""
    matching_files = spread(files.filter(F.col("kind") == kind))
    lines = matching_files.select(
        "file_id",
        "published",
        F.posexplode(F.split("body", "\n")).alias("line_no", "line"),
    )
    return lines.selectExpr(
        "file_id", "published", NULL_ARRIVAL_COLUMN, "line_no + 1 AS line_no", "line"
    )


def read_line_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files into the same schema as ``split_downloads_into_lines``.

    Files can be of any size, since tasks read and number the lines in blocks.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            *FILE_METADATA_COLUMNS,
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        F.max("serial").alias("last"), F.count("*").alias("count")
    )
    line_offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("last")
    joined_df = join_lookup(
        spread(lines),
        materialize(blocks.withColumn("shift", line_offset)),
        ["file_id", "block"],
    )
    return joined_df.selectExpr(
        "file_id", "published", "arrival", "int(serial + shift) AS line_no", "line"
    )


def parse_boundary_features(lines: DataFrame, kind: str = "county_shapes") -> DataFrame:
    """Parse each non-empty line into a row with a validation status and, if valid, its geometry."""
    code_columns = CODE_PROPERTIES[kind]
    features = (
        lines.filter("line != ''")
        .withColumn(
            "feature",
            parse_strict_json("line", "struct<properties:string, geometry:string>")[
                "document"
            ],
        )
        .withColumn(
            "codes",
            F.from_json(
                "feature.properties",
                ", ".join(f"{name} string" for name in code_columns),
            ),
        )
        .withColumn(
            "lacks_code",
            F.expr(" OR ".join(f"codes.{name} IS NULL" for name in code_columns)),
        )
        .withColumn(
            "shape", F.from_json("feature.geometry", "type string, coordinates string")
        )
        .withColumn("coordinates", F.expr(_COORDINATES_EXPR))
        .withColumn(
            "polygons", F.from_json("coordinates", "array<array<array<array<double>>>>")
        )
        .withColumn("status", F.expr(_STATUS_EXPR))
    )
    geometry = map_vertices("polygons", lambda vertex: point(vertex[0], vertex[1]))
    return features.select(
        "file_id",
        "published",
        "arrival",
        "line_no",
        *[F.col("codes")[name].alias(column) for name, column in code_columns.items()],
        "status",
        F.when(F.expr("status = 'ok'"), geometry).alias("geometry"),
        "line",
    )


def validate_boundaries(
    spark: SparkSession, downloads: Downloads, kind: str
) -> DataFrame:
    """Parse and validate features, recording each invalid line and the reason in the ``rejection`` column."""
    lines = (
        split_downloads_into_lines(downloads, kind)
        if isinstance(downloads, DataFrame)
        else read_line_folder(spark, downloads)
    )
    rejection = F.expr(
        "IF(status = 'ok', NULL, struct(file_id, line_no, status AS reason, line))"
    )
    return (
        parse_boundary_features(lines, kind)
        .withColumn("rejection", rejection)
        .drop("line")
    )


def parse_downloaded_shapes(files: DataFrame) -> DataFrame:
    """Return the valid features in the ``county_shapes`` schema."""
    # Materialize first, or Spark would push the filter down and re-parse the JSON for every use of a parsed field.
    features = materialize(
        parse_boundary_features(split_downloads_into_lines(files)).drop("line")
    )
    return features.filter("status = 'ok'").select(
        "state_code", "county_code", "geometry"
    )
