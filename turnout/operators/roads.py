"""Address interpolation between house numbers with known coordinates on the same road."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import tokenize_street
from turnout.operators.addresses import located
from turnout.operators.groups import OrderedGroups, apply_group_windows
from turnout.workspace import materialize


def house_number() -> Column:
    """Extract the leading house number (up to nine digits) from ``address``, or null if there is none."""
    return F.regexp_extract("address", r"(?s)\A([0-9]{1,9}) .*, ", 1).try_cast("int")


def with_road(df: DataFrame) -> DataFrame:
    """Add the house ``number`` and ``road`` key parsed from ``address``. Both are null if there is no number.

    The key combines the address tokens, including town and state, with the first five characters of the ZIP code.
    It is insensitive to case, punctuation, street type spelling and apartment number.
    """
    normalized_street = F.array_join(
        F.array_remove(tokenize_street("address"), "apt"), " "
    )
    road_key = F.concat(
        normalized_street,
        F.lit(","),
        F.expr("left(substring_index(address, ', ', -1), 5)"),
    )
    return df.withColumn("number", house_number()).withColumn(
        "road", F.when(F.isnotnull("number"), road_key)
    )


def known_house_numbers(address_points: DataFrame) -> DataFrame:
    """Return one reference point per geocoded road and number. ``mark`` holds the number and its mean coordinates."""
    numbered = with_road(located(address_points)).filter("number IS NOT NULL")
    return numbered.groupBy("road", "number").agg(
        F.expr("struct(number, avg(lon) AS lon, avg(lat) AS lat) AS mark")
    )


def with_neighbours(
    addresses: DataFrame, address_points: DataFrame, exclude_own_number: bool = False
) -> DataFrame:
    """Add road, number and the nearest reference points ``below`` and ``above``. An exact match counts as below.

    Addresses and reference points are sorted together within each road to avoid a many-to-many join.
    """
    houses = with_road(addresses)
    combined = materialize(
        houses.unionByName(
            known_house_numbers(address_points), allowMissingColumns=True
        )
    )

    def add_neighbours(df: DataFrame, roads: OrderedGroups) -> DataFrame:
        df = roads.with_next(
            roads.with_previous(roads.arrange(df), "mark", "below"), "mark", "above"
        )
        if exclude_own_number:
            df = roads.with_previous(
                df, "IF(mark IS NULL, NULL, struct(below))", "before"
            )
            df = df.withColumn(
                "below", F.expr("IF(below.number = number, before.below, below)")
            )
        return df.filter("mark IS NULL").select(*houses.columns, "below", "above")

    on_roads = apply_group_windows(
        combined.filter("road IS NOT NULL"),
        ["road"],
        ["number", F.isnull("mark")],
        add_neighbours,
    )
    return on_roads.unionByName(
        combined.filter("road IS NULL").drop("mark"), allowMissingColumns=True
    )


def interpolate_between_neighbours() -> Column:
    """Return the lon and lat of an exact match, or interpolate them linearly. Null outside the known number range."""
    fraction = "try_divide(number - below.number, above.number - below.number)"
    coords = [
        f"below.{axis} + nvl({fraction} * (above.{axis} - below.{axis}), 0) AS {axis}"
        for axis in ("lon", "lat")
    ]
    is_in_range = "below.number = number OR (below IS NOT NULL AND above IS NOT NULL)"
    return F.expr(f"IF({is_in_range}, struct({', '.join(coords)}), NULL)")
