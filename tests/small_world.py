"""Synthetic test tables small enough for expected results to be calculated by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables

US = "United States"
APRIL_2 = "2020-04-02T00:00:00"
APRIL_9 = "2020-04-09T00:00:00"

SIGNUPS = [
    ("A", APRIL_2, 0, "1 Elm", "Typed", "CO", "00501-1234", US),
    ("B", APRIL_9, 2, "1 Elm", "Typed", "CO", "00501", US),
    ("A", APRIL_2, 3, "1 Elm ", "Typed", "CO", "00501", US),
    ("A", APRIL_2, 2, "2 Oak #4", None, "CO", "81002", US),
    ("A", APRIL_2, None, "3 Ash", "Typed", "NM", "87001", US),
    ("A", APRIL_2, 4, "4 Fir", "Typed", "NM", "87001", US),
    ("A", APRIL_2, 1, None, None, "CO", None, US),
    ("A", APRIL_2, 1, None, None, None, None, US),
    ("A", APRIL_2, 1, "", "", "", "", US),
    ("A", APRIL_2, 1, "5 Yew", "Typed", "CO", None, US),
    ("A", APRIL_2, 1, "6 Bay", "Typed", "NM", "87002", US),
    ("B", APRIL_9, 1, "7 Box", "Typed", "CO", "81003", US),
    ("B", APRIL_9, 1, "8 Koa", "Typed", "HI", "96701", US),
    ("B", APRIL_9, 2, "9 Rue", "Typed", "QC", "H2X 1Y4", "Canada"),
    ("B", APRIL_9, 1, "10 Gum", "Typed", "CO", "00501", None),
    ("B", APRIL_9, 5, "11 Fig", "Typed", "CO", " 00501", f" {US} "),
]

# 81002 lies on a county border, and 81003 in a lake.
ZIP_LOOKUP = [
    ("00501", "NORTH-FORK", "CO", 37.5, -108.5),
    ("81002", "EDGE TOWN", "CO", 37.5, -108.0),
    ("81003", "O'HOLE", "CO", 37.8125, -108.8125),
    ("87001", "ST. ANA", "NM", 35.5, -105.5),
    ("87002", "NOWHERE", "NM", None, None),
    ("96701", "ISLE", "HI", 19.5, -155.5),
]

ZIP_COUNTY = [
    ("00501", "08", "001", "100"),
    ("81002", "08", "001", "30"),
    ("81002", "08", "003", "10"),
    ("81003", "08", "001", "0"),
    ("87001", "35", "001", "n/a"),
    ("96701", "15", "001", None),
]

REGION_CODES = [
    ("CO", "08", "Colorado", "001", "Alpha County"),
    ("CO", "08", "Colorado", "003", "Beta County"),
    ("NM", "35", "New Mexico", "001", "Alpha County"),
    ("NM", "35", "New Mexico", "003", "Empty County"),
    ("HI", "15", "Hawaii", "001", "Isle County"),
]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


COUNTY_SHAPES = [
    ("08", "001", [[box(-109, 37, -108, 38), box(-108.875, 37.75, -108.75, 37.875)]]),
    ("08", "003", [[box(-108, 37, -107, 38)]]),
    ("35", "001", [[box(-109, 35, -108, 36)], [box(-106, 35, -105, 36)]]),
    ("35", "003", [[box(-108, 35, -107, 36)]]),
    ("35", "099", [[box(-104, 35, -103, 36)]]),
    ("15", "001", [[box(-156, 19, -155, 20)]]),
]

EVENT_METRICS = [
    (date(2020, 3, 26), "Early", 50, 40, 5, 1),
    (date(2020, 4, 1), "Opening", 80, 60, None, None),
    (date(2020, 4, 2), "A", 100, 70, 20, 5),
    (date(2020, 4, 9), "B", 120, 90, None, 10),
    (date(2020, 4, 9), "B2", 30, 25, 2, None),
    (date(2020, 4, 16), "C", None, 10, 1, 1),
    (None, "Undated", 1, 1, 1, 1),
]

DONATIONS_BY_DATE = {
    date(2020, 3, 26): [99],
    date(2020, 4, 2): [10, 20, 25, 1000, None],
    date(2020, 4, 9): [3000, 50, 100],
    date(2020, 4, 16): [None],
    None: [7],
}


def write(data_dir: Path) -> str:
    entered_at = datetime(2020, 3, 30)
    donations = [
        (day, amount and Decimal(amount))
        for day, amounts in DONATIONS_BY_DATE.items()
        for amount in amounts
    ]
    return write_tables(
        data_dir,
        registrations=[
            (i, *row, entered_at, entered_at + timedelta(hours=6))
            for i, row in enumerate(SIGNUPS, 1)
        ],
        address_points=[
            ("2 Oak 4, NA, CO, 81002", -108.25, 37.25),
            ("3 Ash, Typed, NM, 87001", -105.5, None),
        ],
        event_metrics=EVENT_METRICS,
        donations=[(i, *donation, None) for i, donation in enumerate(donations)],
        zip_lookup=ZIP_LOOKUP,
        zip_county=ZIP_COUNTY,
        region_codes=REGION_CODES,
        county_shapes=COUNTY_SHAPES,
    )
