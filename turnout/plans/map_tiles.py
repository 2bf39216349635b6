"""The county map as a stored tile pyramid, so that a zoomable map loads only the tiles in its viewport.

Tiles are sorted by zoom level and Hilbert index, so each file covers a compact region. A small index table
stored with the files records their bounding boxes, and a viewport query reads only the files it intersects.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.projection import Albers
from turnout.operators.addresses import COUNTY
from turnout.operators.tiles import clip_to_tiles, hilbert_index
from turnout.plans.maps import county_map_table
from turnout.settings import HOME_COUNTRY, Limits
from turnout.sinks.editions import Output
from turnout.sinks.tables import Table
from turnout.sources.tables import InputError
from turnout.workspace import materialize, resolve_output_path, create_small_dataframe

# Side length of a tile at zoom 0, in metres.
ROOT_TILE_SIZE_M = 4_096_000

# Clipped county fragments up to this area, in square metres, are dropped.
MIN_AREA = 1.0

ROWS_PER_FILE = 2_000

# The projected globe fits within 2**4 root tiles per axis, and the Hilbert index must fit in 64 bits.
_TOP_BITS, _DEEPEST_ZOOM = 4, 27

_FILE_EXTENTS_PATH = "_extents/files"


def build_tile_pyramid(county_map: DataFrame, max_zoom: int) -> DataFrame:
    """Clip counties to tiles, returning each fragment with its area, centre in degrees and county-level shading."""
    if not 0 <= max_zoom <= _DEEPEST_ZOOM:
        raise InputError(f"The deepest zoom must be from 0 to {_DEEPEST_ZOOM}.")
    attributes = [*COUNTY, "n", "fill", "label"]
    clipped = clip_to_tiles(
        county_map.select(*attributes, "geometry"),
        ROOT_TILE_SIZE_M,
        range(max_zoom + 1),
        MIN_AREA,
    )
    with_lon_lat = clipped.withColumn(
        "degrees", Albers().unproject("centre.x", "centre.y")
    )
    measures = ["area / 1e6 AS area_km2", "degrees.x AS lon", "degrees.y AS lat"]
    return with_lon_lat.selectExpr(
        "zoom", "tile_x", "tile_y", *attributes, *measures, "geometry"
    )


def publish_tiles(
    tiles: DataFrame, path: str, max_zoom: int, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite the table at ``path`` with the tiles in Hilbert order, along with an index of file extents."""
    spark = tiles.sparkSession
    table = Table(spark, path, tiles.schema)
    part = table.new_part()
    # Materialize first: the sort samples its input, which would otherwise clip every shape twice.
    indexed = materialize(
        tiles.withColumn(
            "place", hilbert_index("tile_x", "tile_y", _TOP_BITS + max_zoom)
        )
    )
    sorted_tiles = indexed.orderBy("zoom", "place", *COUNTY).drop("place")
    sorted_tiles.write.option("maxRecordsPerFile", rows_per_file).parquet(
        table.path_of(part)
    )

    stored = spark.read.schema(tiles.schema).parquet(table.path_of(part))
    extent_exprs = [
        F.expr(f"{agg}(tile_{axis}) AS {agg}_{axis}")
        for axis in "xy"
        for agg in ("min", "max")
    ]
    stored.groupBy("_metadata.file_name", "zoom").agg(*extent_exprs).write.parquet(
        f"{table.path_of(part)}/{_FILE_EXTENTS_PATH}"
    )
    table.replace_with(part, {"top_side": ROOT_TILE_SIZE_M, "max_zoom": max_zoom})
    return table.read()


def county_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_zoom: int = 8,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Publish the county map and its square tiles for every zoom level up to ``max_zoom``."""
    tiles = build_tile_pyramid(
        county_map_table(spark, data_dir, output_dir, home_country=home_country),
        max_zoom,
    )
    return publish_tiles(
        tiles, resolve_output_path(spark, output_dir, "county_tiles"), max_zoom
    )


def read_viewport(
    spark: SparkSession, path: str, zoom: int, x_range: Limits, y_range: Limits
) -> DataFrame:
    """Read the tiles at ``path`` that intersect a bounding box, in projected metres, at the given zoom level."""
    output = Output(spark, path)
    if not 0 <= zoom <= output.facts.get("max_zoom", -1):
        raise InputError(f"No tiles of zoom {zoom} have been published at {path}.")
    tile_size, (folder,) = output.facts["top_side"] / 2**zoom, output.paths()
    (west, east), (south, north) = (
        [math.floor(bound / tile_size) for bound in bounds]
        for bounds in (x_range, y_range)
    )
    extent_filter = f"zoom = {zoom} AND max_x >= {west} AND min_x <= {east} AND max_y >= {south} AND min_y <= {north}"
    files = [
        f"{folder}/{row.file_name}"
        for row in spark.read.parquet(f"{folder}/{_FILE_EXTENTS_PATH}")
        .filter(extent_filter)
        .collect()
    ]
    if not files:
        return create_small_dataframe(spark, [], output.layout["schema"])
    tile_filter = f"zoom = {zoom} AND tile_x BETWEEN {west} AND {east} AND tile_y BETWEEN {south} AND {north}"
    return (
        spark.read.schema(output.layout["schema"]).parquet(*files).filter(tile_filter)
    )


def county_map_viewport(
    spark: SparkSession,
    data_dir: str,
    tiles: str | None = None,
    zoom: int = 6,
    x_range: Limits = (-2_500_000, 2_500_000),
    y_range: Limits = (0, 3_500_000),
) -> DataFrame:
    """Return the tiles at one zoom level that intersect a bounding box in projected metres (default: the mainland).

    Tiles are read from the published ``tiles`` path if given, and are generated otherwise.
    """
    if not tiles:
        folder = resolve_output_path(spark, None, "viewport")
        county_map_tiles(spark, data_dir, folder, zoom)
        tiles = f"{folder}/county_tiles"
    return read_viewport(spark, tiles, zoom, x_range, y_range)
