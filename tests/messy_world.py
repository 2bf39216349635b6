"""Small, randomly generated test tables with far more dirty data and skew than real ones.

One household, one registration id, one event and one donation date each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.small_world import US, box
from turnout.sources.feed import FIELD_TO_COLUMN

STATES = {"01": ("AA", "Aland"), "02": ("BB", "Beeland"), "03": ("AK", "Alaska")}
ZIPS = [f"{number:05}" for number in range(501, 541)]
TOWNS = [
    "NORTH-FORK",
    "North-Fork",
    "O'HOLE",
    "ÉTANG",
    "ETANG",
    "ST. ANA",
    "ST. ANNA",
    "AB",
    "",
    None,
]
PADDING = [
    "",
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
STREETS = [
    *(
        "1 Elm Street",
        "1 ELM ST.",
        "1 Elms St",
        "1 Alms St",
        "1 Alms Sq",
        "01 Elm St",
        "1",
        "1 a",
        "Elm St",
        "Elm st",
    ),
    *(
        "2 Oak #4",
        "2 Oak 4",
        "2 Oak ##4",
        "24 Oak",
        '3 "Ash", c\\o\nrear',
        "4 Rue d'Été",
        "5 " + "long way " * 200,
    ),
    *("NA", "", " ", None),
]
EVENT_NAMES = [
    *(
        "Pots",
        "pots",
        " Pots",
        'Wells, "Then"\n& Now',
        "Étude",
        "\N{AMPHORA} Jars",
        "\N{FULLWIDTH TILDE}",
    ),
    *("NA", "", None),
]
EVENT_DAYS = [
    date(2019, 12, 30) + timedelta(days)
    for days in (0, 69, 93, 94, 101, 160, 370, 540, 560, 610, 800)
]
PEAK_DAY = date(2020, 4, 2)
AMOUNTS = [
    "0.50",
    "1.50",
    "2.50",
    "10.00",
    "22.51",
    "24.99",
    "25.00",
    "999.99",
    "1050.00",
    "3000.00",
    "0.00",
    "-25.00",
]


class RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def hot(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def padded(self, text: str | None) -> str | None:
        return (
            text if text is None else self.choice(PADDING) + text + self.choice(PADDING)
        )


def tables(seed: int = 7, size: int = 900) -> dict[str, list[tuple]]:
    rng = RandomDataGenerator(seed)
    shapes = county_shapes(rng)
    counties = [shape[:2] for shape in shapes]
    addresses = [("2 Oak #4", "Étang", None, "00510-1", US)] + [
        address(rng) for _ in range(size // 4)
    ]
    address_lines = {
        ", ".join("NA" if field is None else field for field in row[:4]).replace(
            "#", "", 1
        )
        for row in addresses
    }
    events = [(rng.choice(EVENT_NAMES), rng.choice(EVENT_DAYS)) for _ in range(30)]
    loaded_rows, feed_only_rows = (
        registrations(rng, addresses, events, size) for _ in range(2)
    )
    return {
        "registrations": loaded_rows,
        "feed_responses": feed_responses(rng, loaded_rows + feed_only_rows),
        "address_points": [
            (line, *place(rng, shapes))
            for line in sorted(address_lines)
            if rng.random() < 0.9
        ],
        "event_metrics": event_metrics(rng, events[5:]),
        "donations": [generate_donation(rng, i // 2) for i in range(60)],
        "zip_lookup": [
            (
                zip_code,
                rng.choice(TOWNS),
                rng.pick("AA", "AA", "BB", None),
                *place(rng, shapes)[::-1],
            )
            for zip_code in ZIPS[:-3]
        ],
        "zip_county": [
            (
                zip_code,
                *county,
                rng.pick("0", "0", "10", "250", "007", " 5", "many", None),
            )
            for zip_code in ZIPS[3:]
            for county in rng.sample([*counties, ("02", "777")], rng.pick(1, 1, 2, 3))
        ],
        "region_codes": [
            (
                STATES[state][0],
                state,
                STATES[state][1],
                county,
                rng.pick("Ash", "Birch", "Cedar", "Date", "Elder", "NA"),
            )
            for state, county in [*counties[2:], ("02", "888")]
        ],
        "county_shapes": shapes,
        "lookup_files": [(1, "county_shapes", PEAK_DAY, build_boundary_file(shapes))],
        "zcta_shapes": [(zip_code, generate_zip_shape(rng)) for zip_code in ZIPS[5:]],
    }


def county_shapes(rng: RandomDataGenerator) -> list[tuple]:
    """Generate a jittered 4x3 county grid with a lake and an enclave, plus islands on both sides of the antimeridian."""
    vertices = {
        (i, j): (
            -110 + i / 2 + rng.randint(-2, 2) / 16,
            35 + j / 2 + rng.randint(-2, 2) / 16,
        )
        for i in range(9)
        for j in range(7)
    }
    ring_offsets = [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
        (1, 2),
        (0, 2),
        (0, 1),
        (0, 0),
    ]
    shapes = [
        (
            "01" if i < 4 else "02",
            f"{i}{j}1",
            [
                [
                    [vertices[i + di, j + dj] for di, dj in ring_offsets][
                        :: rng.pick(1, -1)
                    ]
                ]
            ],
        )
        for i in range(0, 8, 2)
        for j in range(0, 6, 2)
    ]
    enclave = box(-109.625, 35.375, -109.375, 35.625)
    lake = box(-109.625, 36.375, -109.375, 36.625)
    shapes[0][2][0].append(enclave)
    shapes[1][2][0].append(lake)
    return [
        *shapes,
        ("01", "999", [[enclave]]),
        ("03", "001", [[box(179, 51, 180, 52)], [box(-180, 51, -179, 52)]]),
    ]


def build_boundary_file(shapes: list[tuple]) -> str:
    """Build newline-delimited GeoJSON with a valid, a truncated and an unclosed-ring feature for each shape."""
    lines = []
    for state, county, shape in shapes:
        feature = {"properties": {"STATEFP": state, "COUNTYFP": county}}
        valid_json = json.dumps(
            feature | {"geometry": {"type": "MultiPolygon", "coordinates": shape}}
        )
        unclosed_json = json.dumps(
            feature
            | {"geometry": {"type": "Polygon", "coordinates": [shape[0][0][:-1]]}}
        )
        lines += [valid_json, valid_json[:-9], "", unclosed_json]
    return "\n".join(lines)


def generate_zip_shape(rng: RandomDataGenerator) -> list:
    x = -110.5 + rng.randint(0, 32) / 8
    y = 34.5 + rng.randint(0, 24) / 8
    concave_ring = [(x, y), (x + 0.5, y + 0.25), (x + 1, y), (x + 0.5, y + 1), (x, y)]
    polygon_with_hole = [
        box(x, y, x + 0.75, y + 0.75),
        box(x + 0.25, y + 0.25, x + 0.5, y + 0.5),
    ]
    return rng.pick(
        [[concave_ring]],
        [[concave_ring[::-1]], [box(x + 2, y, x + 2.25, y + 0.25)]],
        [polygon_with_hole],
    )


def place(rng: RandomDataGenerator, shapes: list[tuple]) -> tuple:
    """Generate a (lon, lat) point, often on a vertex or border, in the lake, partly null, or near the antimeridian."""
    (ax, ay), (bx, by) = rng.choice(
        [ring for *_, shape in shapes for polygon in shape for ring in polygon]
    )[1:3]
    random_point = (-111 + rng.randint(0, 96) / 16, 34 + rng.randint(0, 80) / 16)
    border_point = ((ax + bx) / 2, (ay + by) / 2)
    edge_case = rng.pick(
        (ax, ay),
        border_point,
        (-109.5, 36.5),
        (None, 36.0),
        (179.875, 51.5),
        (-179.875, 51.5),
    )
    return rng.hot(edge_case, random_point)


def address(rng: RandomDataGenerator) -> tuple:
    zip_code = rng.choice(ZIPS)
    malformed_zip = rng.pick(zip_code[2:], f"{zip_code[1:]}-12", "?", "", None)
    return (
        rng.choice(STREETS),
        rng.padded(rng.pick(*TOWNS, "Nort Fork", "st ana", "A", "Nowhere")),
        rng.pick("AA", "aa ", "BB", "", None),
        rng.hot(
            "00510",
            rng.pick(
                zip_code,
                zip_code,
                zip_code,
                f"{zip_code}-1234",
                rng.padded(zip_code),
                malformed_zip,
            ),
        ),
        rng.pick(
            *[US] * 8,
            rng.padded(US),
            rng.pick("USA", "united states", "Canada", "NA", " ", None),
        ),
    )


def registrations(
    rng: RandomDataGenerator, addresses: list[tuple], events: list[tuple], size: int
) -> list[tuple]:
    versions = {}
    for i in range(size):
        event_name, event_date = rng.hot(("Pots", PEAK_DAY), rng.choice(events))
        malformed_date = rng.pick(
            "TBD", "2020", "2021-02-30", "2020-4-2", f" {event_date}", "", None
        )
        start = rng.pick(
            *[f"{event_date}T00:00:00"] * 5,
            f"{event_date}T23:30:00-06:00",
            str(event_date),
            malformed_date,
        )
        guests = rng.pick(*[1, 1, 2, 3, 0, -1] * 5, 2**31 - 1, None)
        values = rng.hot(
            ("Pots", str(PEAK_DAY), 1, "1 Elm Street", None, "AA", "00510", US),
            (event_name, start, guests, *rng.hot(addresses[0], rng.choice(addresses))),
        )
        registration_id = 2**40 + rng.hot(0, rng.randint(1, size // 2))
        # Entry timestamps span the daylight saving time gap in the test session's time zone.
        entered_at = datetime(2020, 3, 8) + timedelta(
            days=rng.pick(0, 0, 30, 70), minutes=10 * rng.randint(0, 300)
        )
        ingested_at = entered_at + timedelta(
            hours=rng.pick(1, 1, 72, 73, 900), microseconds=rng.pick(0, i)
        )
        versions[registration_id, entered_at, ingested_at] = (
            registration_id,
            *values,
            entered_at,
            ingested_at,
        )
    rows = list(versions.values())
    rows += rng.sample(rows, size // 10)
    rng.shuffle(rows)
    return rows


def feed_responses(rng: RandomDataGenerator, rows: list[tuple]) -> list[tuple]:
    overrides = [{}] * 6 + [
        {"RecordId": None},
        {"RecordId": 5},
        {"DateChanged": None},
        {"RegistrantNumberofguests": "two"},
    ]

    def generate_record() -> dict:
        *values, entered_at, _ = rng.choice(rows)
        fields = (
            dict(zip(FIELD_TO_COLUMN, [*values, entered_at.isoformat()]))
            | rng.choice(overrides)
            | {"Extra": {"value": []}}
        )
        return {name: value for name, value in fields.items() if rng.random() < 0.97}

    valid_bodies = [
        json.dumps(
            {"value": [generate_record() for _ in range(15)]}, indent=rng.pick(None, 1)
        )
        for _ in range(12)
    ]
    invalid_bodies = [
        valid_bodies[1][:-1],
        valid_bodies[2] + "x",
        None,
        "",
        "<html>",
        "[]",
        '{"value": 3}',
    ]
    bodies = [
        *valid_bodies,
        valid_bodies[0],
        valid_bodies[0],
        *invalid_bodies,
        '{"value": []}',
    ]
    return [
        (response_id, rng.choice(rows)[-1], body)
        for response_id, body in enumerate(bodies)
    ]


def event_metrics(rng: RandomDataGenerator, events: list[tuple]) -> list[tuple]:
    def generate_metrics() -> list[int | None]:
        return [
            rng.pick(None, 0, rng.randint(1, 9), rng.randint(1, 500)) for _ in range(4)
        ]

    rows = [
        (event_date, name, *generate_metrics())
        for name, event_date in [*events, *events, ("Undated", None)]
    ]
    return [
        *rows,
        *[(PEAK_DAY, "Pots", 5, 1, 1, None)] * 25,
        (date(2020, 5, 5), "Quiet", 1, 0, None, 0),
    ]


def generate_donation(rng: RandomDataGenerator, donation_id: int) -> tuple:
    event_date = rng.hot(PEAK_DAY, rng.pick(*EVENT_DAYS[:-2], date(2020, 4, 20), None))
    return donation_id, event_date, rng.pick(*map(Decimal, AMOUNTS), None), None
