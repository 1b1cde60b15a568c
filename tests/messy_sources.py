"""Generators for small source tables with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately corrupted.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

NAN = float("nan")
NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

HOTEL_ID = 7
LISTING_IDS = [*range(1, 61), -5, 0, 610_000_000_000_123, 2**63 - 1]
UNKNOWN_IDS = [900, 901, 902, 903]
EDGE_CASE_DATES = [
    None,
    "",
    "N/A",
    "2020-02-30",
    "15/06/2020",
    "2020-6-1",
    " 2020-06-01",
    "2020-06-01\n",
    "2020-06-1T",
    "0000-01-01",
    "+020-06-01",
    "2020-06-01 00:00",
    "٢٠٢٠-٠٦-٠١",
    "2020-02-29",
    "1999-12-31",
]
PRICES = ["$80", "$100.00", "60", "$1,250.00", "$72.25"]
EDGE_CASE_PRICES = [
    None,
    "",
    "NaN",
    "-nan",
    "#N/A",
    "$",
    "€90",
    "12d",
    "12f",
    "0x1p3",
    "Infinity",
    "1e999",
    "1_000",
    "$1.2.3",
    "٩٠",
    "1 000",
    "-$15.00",
    "$0",
    "1e2",
    ".5",
    "7.",
    f"{NBSP}$80\t",
    "$9,999,999.99",
    "$1.250,00",
    "+3",
    " NA",
]
NAMES = [
    "Loft",
    " loft ",
    "LOFT",
    "Barge",
    'The "Blue", room',
    "NA",
    "",
    " ",
    None,
    "Två 🌿",
    "a\\b",
    "two\r\nlines\r",
]
ROOM_TYPES = ["Entire home", "Entire home", "Private room", "private room", "", None]
DISTRICTS = [
    "Old Harbour",
    f"{NBSP}OLD HARBOUR\n",
    "Market Hill",
    "Markte Hill",
    "ÉCLUSE",
    "écluse",
    "écluses 🌿",
    "Nowhere",
    "Ab",
    "x",
    " ",
    None,
]
CITIES = ["Portville", " PORTVILLE\t", "Ülm", "ÜLM", "", None]
COORDINATES = [
    (52.37, 4.89),
    (52.37, 4.89),
    (52.3701, 4.8901),
    (-33.9, -70.6),
    (0.0, 0.0),
    (-0.0, 0.0),
    (None, 4.89),
    (NAN, 4.89),
    (52.37, None),
    (None, None),
    (999.0, 4.89),
    (90.0, 12.0),
    (10.0, 180.0),
    (10.0, -179.9999),
]


def _generate_listing(rng: random.Random, listing_id: int | None) -> dict:
    random_coords = (
        round(52.36 + rng.random() / 50, 5),
        round(4.88 + rng.random() / 50, 5),
    )
    latitude, longitude = (
        rng.choice(COORDINATES) if rng.random() < 0.5 else random_coords
    )
    return {
        "id": listing_id,
        "name": rng.choice(NAMES),
        "host_id": rng.choice([1, 1, 1, 2, 3, 4, None]),
        "host_name": rng.choice(["Host A", "Host B", None]),
        "room_type": rng.choice(ROOM_TYPES),
        "latitude": latitude,
        "longitude": longitude,
        "price": rng.choice([80.0, 80.0, 100.0, 59.5, 250.0, 0.0, -1.0, None, NAN]),
        "minimum_nights": rng.choice([1, 2, 7, 0, None]),
    }


def _generate_calendar_row(
    rng: random.Random, listing_id: int | None, day: date
) -> dict:
    is_available = rng.random() < (0.95 if day.day < 15 else 0.15) and listing_id != 2
    return {
        "listing_id": listing_id,
        "date": rng.choice(EDGE_CASE_DATES) if rng.random() < 0.03 else day.isoformat(),
        "available": (
            rng.choice([None, "T", " t", ""])
            if rng.random() < 0.03
            else "ft"[is_available]
        ),
        "price": rng.choice(EDGE_CASE_PRICES if rng.random() < 0.08 else PRICES),
    }


def _generate_feed_timestamps(rng: random.Random) -> dict:
    """Generate timestamps near month boundaries on a 30-minute grid, so that ties and exact boundary values occur."""
    start = rng.choice(
        [datetime(2019, 10, 31), datetime(2019, 12, 31), datetime(2020, 12, 30)]
    )
    changed_at = start + timedelta(
        minutes=30 * rng.randrange(110), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(days=400),
        ]
    )
    return {"changed_at": changed_at, "received_at": changed_at + delay}


def _shuffle_with_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    row_numbers = rng.sample(range(-50, 5 * len(rows)), len(rows))
    return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def _generate_feed(rng: random.Random, rows: list[dict]) -> list[dict]:
    update_ids = rng.sample(range(10 * len(rows)), len(rows))
    feed = [
        {**row, **_generate_feed_timestamps(rng), "update_id": update_id}
        for row, update_id in zip(rows, update_ids)
    ]
    return feed + rng.choices(feed, k=len(feed) // 8)


def ring(
    x: float, y: float, radius: float, num_vertices: int = 4, clockwise: bool = False
) -> list[list[float]]:
    """Build a closed polygon ring, star-shaped if it has more than eight vertices."""
    angles = [0.1 + 2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [
        radius * (0.6 if num_vertices > 8 and i % 2 else 1) for i in range(num_vertices)
    ]
    vertices = [
        [x + r * math.cos(angle), y + r * math.sin(angle)]
        for r, angle in zip(radii, angles)
    ]
    return (vertices + vertices[:1])[:: -1 if clockwise else 1]


def feature(name: str | None, geometry_type: str | None, coordinates=None) -> dict:
    geometry = (
        {"type": geometry_type, "coordinates": coordinates} if geometry_type else None
    )
    return {
        "type": "Feature",
        "properties": {"neighbourhood": name, "neighbourhood_group": None},
        "geometry": geometry,
    }


def _generate_boundary_files() -> list[dict]:
    features = [
        feature("A point", "Point", [4.89, 52.37]),
        feature(
            "OLD HARBOUR ",
            "Polygon",
            [ring(4.89, 52.37, 0.012, 40), ring(4.885, 52.365, 0.003, clockwise=True)],
        ),
        feature(None, None),
        feature(
            'Écluse "🌿"',
            "MultiPolygon",
            [[ring(4.895, 52.375, 0.006, 5, True)], [ring(-70.6, -33.9, 1)]],
        ),
        feature("Empty", "Polygon", []),
        {
            "type": "Feature",
            "properties": None,
            "geometry": {"type": "Polygon", "coordinates": [ring(0, 0, 60, 7)]},
        },
    ]
    collection = {"type": "FeatureCollection", "features": features}
    bodies = [
        json.dumps(collection),
        json.dumps(
            {"features": features[1:4], "type": "FeatureCollection"},
            indent=1,
            ensure_ascii=False,
        ),
        json.dumps({"type": "FeatureCollection", "features": []}),
        json.dumps(collection)[:-40],
        json.dumps(collection) + " and more",
        json.dumps([collection]),
        json.dumps(features[1]),
        "",
    ]
    return [{"file_id": 20 - 3 * i, "body": body} for i, body in enumerate(bodies)]


def _generate_export_files() -> list[dict]:
    files = {
        "calendar.csv": {
            10: 'listing_id,date,available,price\n30,2019-06-01,t,"$1,250.00"\n\n30,2018-12-31,f,\n10,N/A,T\n',
            9: f'{BOM}"date",extra,"price",listing_id\r\n\r\n'
            '2019-03-01,"a\r\nb", $80.50 ,10,surplus\r\n2019-06-01,,60,20',
            -3: "listing_id,date,available,price\n",
            4: "",
        },
        "listings.csv": {
            21: "id,name,host_name,room_type,latitude,longitude,price\n"
            '30,"Loft, ""top""",NA,Entire home,52.37,4.89,1200\n',
            3: 'longitude,latitude,id,price,name\n4.87,52.35,10,80,Garden\n4.89,52.37,20,,5" twin\n',
        },
        "listings_details.csv": {
            2: "id,description,city,neighbourhood_cleansed,property_type\n"
            '30,"Two\nlines, \\ and ""quotes""\r",Ülm, Market HILL ,Loft\n',
            100: 'id,neighbourhood_cleansed\n30,Later\n10,"old harbour\n"\n99,Unused\n,No id\n',
        },
        "neighbourhoods.csv": {
            12: " Neighbourhood_Group , NEIGHBOURHOOD\nCentre,market hill\nSouth, Old Harbour\nNameless,\n",
            5: 'neighbourhood,neighbourhood_group\r\nMARKET HILL,"NA"\r\nmarket hill,centre\r\n',
        },
        "notes.csv": {
            50: "a.b,,a.b, n ,big\n1, 2 ,x,1e5,9223372036854775808\n+2,3,,nan,1\n \n"
        },
    }
    return [
        {"file_id": file_id, "file_name": name, "body": body}
        for name, bodies in files.items()
        for file_id, body in bodies.items()
    ]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    listings = [
        _generate_listing(rng, listing_id)
        for listing_id in LISTING_IDS
        + rng.choices(LISTING_IDS, k=12)
        + [None] * 3
        + [9] * 6
    ]
    listings += rng.sample(listings, 4)
    details = [
        {
            "id": listing_id,
            "name": rng.choice(NAMES),
            "property_type": rng.choice(["Loft", "House", "", None]),
            "description": rng.choice([*NAMES, "long " * 8000]),
            "neighbourhood_cleansed": rng.choice(DISTRICTS),
            "city": rng.choice(CITIES),
            "accommodates": rng.choice([0, 2, 4, -1, None]),
            "bedrooms": rng.choice([0, 1, None]),
        }
        for listing_id in LISTING_IDS[5:]
        + rng.choices(LISTING_IDS, k=10)
        + [None, None, 800]
        + [11] * 8
    ]
    lookup = [
        {"neighbourhood_group": borough, "neighbourhood": name}
        for borough, name in [
            ("South", " Old Harbour"),
            ("North", "old harbour"),
            ("Centre", "MARKET HILL"),
            (None, "Écluse"),
            ("Nameless", None),
            ("Blank", ""),
            ("East", "market mill"),
            ("West", "abc"),
            ("West", "abc"),
        ]
    ]

    calendar = []
    for listing_id in LISTING_IDS[:45] + LISTING_IDS[-4:] + UNKNOWN_IDS + [None]:
        start = rng.choice(
            [
                date(2019, 12, 1),
                date(2020, 1, 20),
                date(2020, 5, 20),
                date(2020, 11, 25),
            ]
        )
        num_days = 150 if listing_id == 2 else rng.choice([1, 30, 60])
        calendar += [
            _generate_calendar_row(rng, listing_id, start + timedelta(day))
            for day in range(num_days)
            if rng.random() < 0.97
        ]
    for _ in range(len(calendar) // 2):
        calendar.append(
            _generate_calendar_row(
                rng, HOTEL_ID, date(2019, 12, 28) + timedelta(rng.randrange(9))
            )
        )
    calendar += rng.sample(calendar, 40)

    changed_ids = [HOTEL_ID] * 4 + [1, 2, 3, 12, 900, 950, None]
    changed_days = [
        date(2019, 12, 30),
        date(2020, 1, 1),
        date(2020, 1, 31),
        date(2021, 1, 1),
    ]
    changed_days += [date(2022, 3, 1), date(2018, 1, 1)]
    calendar_updates = [
        _generate_calendar_row(rng, rng.choice(changed_ids), rng.choice(changed_days))
        for _ in range(500)
    ]
    updated_listing_ids = [HOTEL_ID] * 5 + [
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        50,
        900,
        901,
        950,
        None,
    ]
    listing_updates = [
        {
            **_generate_listing(rng, rng.choice(updated_listing_ids)),
            "delisted": rng.choice([True, False, None]),
        }
        for _ in range(70)
    ]
    listing_updates += [{**row, "delisted": False} for row in listings[20:26] * 2]

    return {
        "calendar": _shuffle_with_row_numbers(rng, calendar),
        "listings": _shuffle_with_row_numbers(rng, listings),
        "listings_details": _shuffle_with_row_numbers(rng, details),
        "neighbourhoods": _shuffle_with_row_numbers(rng, lookup),
        "calendar_updates": _generate_feed(rng, calendar_updates),
        "listing_updates": _generate_feed(rng, listing_updates),
        "boundary_files": _generate_boundary_files(),
        "export_files": _generate_export_files(),
    }
