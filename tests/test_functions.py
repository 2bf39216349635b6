"""Tests for column functions, focusing on edge cases where they differ from the Spark built-ins."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.small_world import box
from tests.support import assert_same_rows
from turnout.functions import charts, dates, geometry, numbers, text
from turnout.functions.projection import Albers
from turnout.operators.addresses import clean
from turnout.sources.tables import read_table
from turnout.workspace import create_small_dataframe

LABELS = {"low": "Low", "high": "High"}

CASES = {
    "tidy": (
        text.tidy,
        "string",
        {
            "\t a  b\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}": "a  b",
            "\x85\N{EM SPACE}": None,
            "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
            "voilà": "voilà",
            "NA": "NA",
            None: None,
        },
    ),
    "zip5": (
        text.zip5,
        "string",
        {"00501-1234": "00501", "501": "501", " 00501": " 0050"},
    ),
    "title_case": (
        text.title_case,
        "string",
        {"NORTH-FORK": "North-Fork", "O'HOLE": "O'hole", "ÉTANG": "Étang"},
    ),
    "remove_first": (
        partial(text.remove_first, pattern="#"),
        "string",
        {"#a\n#b": "a\n#b", "a#": "a", "a": "a"},
    ),
    "parse_date": (
        dates.parse_date,
        "string",
        {
            "2020-04-02T23:30:00-06:00": date(2020, 4, 2),
            "2020": None,
            "2021-02-30": None,
            "2020-4-2": None,
            "": None,
        },
    ),
    "parse_number": (
        numbers.parse_number,
        "string",
        {"-1.5e1": -15.0, "NaN": None, "1d": None, "1\n": None},
    ),
    "parse_count": (
        numbers.parse_count,
        "string",
        {"007": 7, "-1": 0, "1.0": 0, "٣": 0, None: 0},
    ),
    "at_least_one": (numbers.at_least_one, "int", {-1: 1, 0: 1, 2: 2, None: None}),
    "to_int32": (
        numbers.to_int32,
        "double",
        {2.9: 2, 2.0**31 - 1: 2**31 - 1, 2.0**31: None},
    ),
    "scale_position": (
        partial(charts.scale_position, limits=(1, 200)),
        "int",
        {0: None, 1: 0.0, 200: 1.0, 201: None},
    ),
    "category_rank": (
        partial(charts.category_rank, labels=LABELS),
        "string",
        {"low": 1, "high": 2, "High": None},
    ),
    "category_label": (
        partial(charts.category_label, labels=LABELS),
        "string",
        {"low": "Low", "other": None},
    ),
    "plain_number": (
        charts.plain_number,
        "decimal(21,3)",
        {
            Decimal(100): "100",
            Decimal("-0.500"): "-0.5",
            Decimal("9999999999999999.995"): "9999999999999999.995",
        },
    ),
    "dollar_label": (
        charts.dollar_label,
        "decimal(18,2)",
        {
            Decimal("2.50"): "$2",
            Decimal("3.50"): "$4",
            Decimal("999.51"): "$1,000",
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    column_func, data_type, expected = CASES[name]
    input_df = create_small_dataframe(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert dict(input_df.select("value", column_func("value")).collect()) == expected


def test_sum_functions_differ_in_null_handling(spark):
    rows = [("whole", 1), ("whole", 2), ("part", 1), ("part", None), ("none", None)]
    input_df = create_small_dataframe(spark, rows, "key string, n int")
    sums_df = input_df.groupBy("key").agg(
        numbers.sum_if_complete("n"), numbers.sum_or_zero("n")
    )
    assert_same_rows(sums_df, [("whole", 3, 3), ("part", None, 1), ("none", None, 0)])


def test_clean_is_idempotent(spark, messy_dir):
    cleaned_df = clean(read_table(spark, messy_dir, "registrations"))
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_area_ignores_winding_order_and_excludes_holes(spark):
    shapes = [
        ([[box(0, 0, 4, 4)[::step], box(1, 1, 2, 2)], [box(9, 9, 10, 11)]],)
        for step in (1, -1)
    ]
    areas_df = create_small_dataframe(
        spark, shapes, f"shape {geometry.SHAPE_TYPE}"
    ).select(geometry.shape_area("shape"))
    assert_same_rows(areas_df, [(17.0,), (17.0,)])


@pytest.mark.parametrize(
    "projection, lon, lat, expected",
    [
        (Albers(), -96, 23, (0, 0)),
        (Albers(), -75, 35, (1885428.39, 1535969.29)),
        (Albers(), -108.5, 37.5, (-1091483.64, 1678672.98)),
        (Albers(), 360 - 108.5, 37.5, (-1091483.64, 1678672.98)),
        # Snyder's worked example, on the Clarke 1866 ellipsoid.
        (
            Albers(semi_major_axis=6378206.4, inverse_flattening=294.9786982),
            -75,
            35,
            (1885472.7, 1535925.0),
        ),
    ],
)
def test_albers_projection(spark, projection, lon, lat, expected):
    (projected_point,) = (
        spark.range(1).select(projection.project(F.lit(lon), F.lit(lat))).first()
    )
    assert tuple(projected_point) == pytest.approx(expected, abs=0.1)
