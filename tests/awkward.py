"""Synthetic shop tables covering the edge cases that their schemas allow.

All names, emails and payloads, including the malformed ones, are synthetic test data. The data is skewed: one
city, one customer, one session, one recipe and one order each account for about a third of their table's rows.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import cycle

NAN, INF = float("nan"), float("inf")

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "ÉLOISE",
    "éloise",
    'Jo "Red"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "\tTab",
]
NAMES += ["back\\slash", '"', "#1", "null", "ナオ", *(f"Name{i}" for i in range(25))]
TAGS = [
    "basil",
    " basil",
    "Basil",
    "crème",
    "kale  ",
    "kale\t",
    None,
    " ",
    "",
    "unused",
    "🍲",
    "ｚ",
]
TAGS += ["fig", "leek", "miso", "oats", "plum", "rye", "sage", "tofu", "udon", "yam"]

EDGE_CASE_PLACES = [
    ("CHICAGO", "IL", 41.88, -87.63),
    ("CHICAGO", "IL", 41.9, -87.6),
    (" CHICAGO", "IL", 41.5, -87.9),
    ("GARY", "IN", 41.59, -87.35),
    ("OAKLAND", "CA", 37.8, -122.27),
    ("Oakland", "ca", 38.05, -122.27),
    ("OAKLAND", "CA ", 37.0, -122.0),
    ("ASHLAND", "KY", None, -82.64),
    ("ARLINGTON", "TX", NAN, -97.11),
    ("BROWNSVILLE", "TX", 25.9, INF),
    ("WINSTON-SALEM", "NC", 36.1, -80.24),
    ("O'FALLON", "MO", 38.81, -90.7),
    ("ÎLE ST.PEÑA", "ME", 44.0, -69.0),
    ("EASTEDGE", "AK", 52.0, 179.95),
    ("WESTEDGE", "AK", 52.0, -179.95),
    ("POLE", "AK", 90.0, 0.0),
    ("NULL ISLE", "ZZ", -0.0, 0.0),
    ("FARSIDE", "ZZ", -41.88, 92.37),
    ("AB", "ZZ", 10.0, 10.0),
    (None, "IL", 40.0, -88.0),
    ("NOSTATE", None, 40.0, -88.0),
    ("", "", 1.0, 1.0),
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "ping",
    '"search"',
    "{}",
    '{"event":"search"',
    '{"event":"search"} tail',
    '{"event":"search"}{"event":"search"}',
    '{"event":"search"}]',
    '{"event":"search","event":"view_recipe"}',
    '{"event":"search","origin":{"page":1,"page":2}}',
    '{"event":null,"recipe_id":"r1"}',
    '{"Event":"search","Recipe_Id":"r1"}',
    '{"event":"Search"}',
    '{"event":" search"}',
    '{"event":"\\"view_recipe\\"","recipe_id":"\\"\\"r2\\""}',
    '{"event":"view\\u005frecipe","recipe\\u005fid":"r3"}',
    ' \n{ "recipe_id" : 7, "event" : "view_recipe" } ',
    '{"event":"view_recipe","recipe_id":null}',
    '{"event":"view_recipe","recipe_id":2.0}',
    '{"event":{"z":1,"a":[true]},"recipe_id":false}',
    '{"origin":{"event":"view_recipe","recipe_id":"r1"},"event":"pageview","filters":[],"fatal":true}',
    '{"event":"search","search_term":"a } brace"}',
    '{"event":"search","search_term":12}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    places = _generate_places(rng)
    customer_ids = [(1 << 40) + 3 * i for i in range(150)] + [-5, 0]
    recipes = _generate_recipes(rng)
    return {
        "us_cities": places,
        "supplier_info": _generate_suppliers(rng, places),
        "customer_data": [
            (key, rng.choice(NAMES), rng.choice(NAMES[:8]), _random_email(rng))
            for key in customer_ids
        ],
        "customer_address": _generate_addresses(rng, customer_ids, places),
        "recipe_tags": list(enumerate(TAGS)),
        "customer_survey": [
            (
                _skewed_choice(rng, customer_ids[:135] + [None, 77]),
                _skewed_choice(rng, [*range(len(TAGS)), None, 99]),
                _random_active_flag(rng),
            )
            for _ in range(1200)
        ],
        "recipe": recipes,
        "website_activity": _log(rng, [recipe[0] for recipe in recipes]),
        **_generate_order_tables(rng),
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_active_flag(rng: random.Random):
    return rng.choice([True, True, True, False, None])


def _random_email(rng: random.Random):
    address = f"user{rng.randrange(110)}@example.test"
    return rng.choice([address, address, f" {address.upper()} ", None, "", "n/a"])


def _generate_places(rng: random.Random) -> list[tuple]:
    cities = [
        (
            f"TOWN {i % 70}",
            "IL" if i % 2 else "IN",
            rng.uniform(39, 41.5),
            rng.uniform(-89, -87),
        )
        for i in range(90)
    ]
    cities += [
        (f"OUTPOST {i}", "MT", rng.uniform(44, 49), rng.uniform(-116, -104))
        for i in range(30)
    ]
    points = [{"lon": lon, "lat": lat} for _, _, lat, lon in EDGE_CASE_PLACES]
    points += [
        rng.choice([{"lon": lon, "lat": lat}] * 8 + [None, {"lon": lon, "lat": None}])
        for *_, lat, lon in cities
    ]
    rows = [(*place, point) for place, point in zip(EDGE_CASE_PLACES + cities, points)]
    return rows + rows[-5:]


def _generate_suppliers(rng: random.Random, places: list[tuple]) -> list[tuple]:
    cities = [
        ("Ashland", "KY"),
        ("Chicago", "IL"),
        ("Chicago", "IL"),
        ("chicago", "IL"),
        ("GaryIN", ""),
    ]
    cities += [
        (" Oakland", "CA"),
        ("Winston-Salem", "NC"),
        ("O'fallon", "MO"),
        ("Westedge", "AK"),
        (None, "IL"),
    ]
    cities += [
        (name.title(), state)
        for name, state, *_ in rng.sample(places[len(EDGE_CASE_PLACES) :][:90], 14)
    ]
    return [
        (supplier_id, rng.choice(["Depot", "Mill", None]), *city)
        for supplier_id, city in enumerate(cities)
    ]


def _generate_addresses(
    rng: random.Random, customer_ids: list[int], places: list[tuple]
) -> list[tuple]:
    cities = [place[:2] for place in places] + [
        place[:2] for place in EDGE_CASE_PLACES
    ] * 2
    cities += [("Concord", "KY"), ("Oakland", "CA"), ("Ashland", "KY")] * 5
    cities += [
        ("CHICGAO", "IL"),
        ("GRY", "IN"),
        ("ILE ST.PENA", "ME"),
        ("GARY", "TX"),
        ("X", "ZZ"),
        ("TOWN\t7", "IL"),
    ]

    def randomize_format(text, formatters):
        return text and rng.choice(formatters)(text)

    city_formatters = [
        str.title,
        str.title,
        str.lower,
        str,
        lambda text: f"  {text.title()} ",
    ]
    state_formatters = [str] * 10 + [str.lower, lambda text: f"{text} "]
    rows = []
    for _ in range(450):
        city, state = _skewed_choice(rng, cities)
        rows.append(
            (
                _skewed_choice(rng, [*customer_ids, None, 77]),
                randomize_format(city, city_formatters),
                randomize_format(state, state_formatters),
            )
        )
    return rows + rows[:20] + [(None, *city_state) for city_state in cities[-6:]]


def _generate_recipes(rng: random.Random) -> list[tuple]:
    tag_pool = [tag for tag in TAGS if tag != "unused"] + [
        '"basil"',
        '" fig "',
        'le"ek',
        '""',
    ]
    names = [
        None,
        "",
        " miso-glazed YAM ",
        "chef's 🍲 stew",
        "Plum=pie (warm)",
        "ÉCLAIR",
        "a\tb",
    ]
    ids = [f"r{i}" for i in range(1, 40)] + ["7", "10", "2"]
    tag_lists = [rng.choices(tag_pool, k=rng.randrange(1, 9)) for _ in ids[2:]] + [
        None,
        [],
    ]
    return [
        (recipe_id, rng.choice(names), tags) for recipe_id, tags in zip(ids, tag_lists)
    ]


def _random_payload(rng: random.Random, recipe_ids: list[str]) -> str | None:
    event_type = rng.choice(
        [
            "search",
            "search",
            "view_recipe",
            "view_recipe",
            "save_recipe",
            "pageview",
            "odd",
        ]
    )
    if event_type == "odd":
        return rng.choice(EDGE_CASE_PAYLOADS)
    if event_type == "search":
        return json.dumps(
            {
                "event": event_type,
                "search_term": rng.choice(
                    ["Soup", " soup ", "CRÈME", '"fig"', "", None]
                ),
            }
        )
    recipe_fields = (
        {}
        if event_type == "pageview"
        else {"recipe_id": _skewed_choice(rng, [*recipe_ids, "gone"])}
    )
    return json.dumps({"event": event_type, **recipe_fields})


def _log(rng: random.Random, recipe_ids: list[str]) -> list[tuple]:
    # Cover the DST gap in America/New_York: 02:00 to 03:00 on 10 March 2024.
    start_times = [
        datetime(2024, 3, 9, 23, 40),
        datetime(2024, 3, 10, 1, 50),
        datetime(1969, 12, 31, 23, 59, 58, 900000),
    ]
    start_times += [datetime(2024, 3, day, 12) for day in (1, 4, 11, 12, 17, 25)]
    gap_seconds = [
        0,
        0,
        0.2,
        1,
        7,
        45,
        120,
        299.999999,
        300,
        300.000001,
        1799.999999,
        1800,
        5000,
    ]
    sessions = [("kiosk", 500), (None, 40), ("", 5)] + [
        (f"s{i}", rng.randrange(1, 20)) for i in range(90)
    ]
    rows = []
    for session_id, num_events in sessions:
        event_time = (
            start_times[0] if session_id == "kiosk" else rng.choice(start_times)
        )
        for _ in range(num_events):
            event_id = rng.choice([len(rows)] * 8 + [None, 3])
            rows.append(
                (
                    event_id,
                    session_id,
                    None if rng.random() < 0.02 else event_time,
                    _random_payload(rng, recipe_ids),
                )
            )
            event_time += timedelta(seconds=rng.choice(gap_seconds))
    rows += [
        (9000 + i, "odd", start_times[3], payload)
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    rows += [(1, "timeless", None, '{"event":"search"}')]
    rows += [
        (2, "lost", datetime(2024, 3, 20), '{"event":"view_recipe","recipe_id":"gone"}')
    ]
    rows += rng.choices(rows, k=100)
    retried_rows = [row for row in rng.sample(rows, 60) if '"event"' in str(row[3])]
    rows += [(*row[:3], row[3].replace("{", '{"retry":1,', 1)) for row in retried_rows]
    rng.shuffle(rows)
    return rows


def _generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    segments = ["AUTOMOBILE"] * 4 + ["automobile", "BUILDING", None]
    priorities = ["1-URGENT"] * 3 + ["1-URGENT ", "2-HIGH", "3-MEDIUM", None]
    dates = [
        None,
        datetime(1995, 1, 1),
        datetime(1995, 1, 1, 23, 59),
        datetime(2024, 3, 10, 2, 30),
    ]
    prices = [10.0, 10.0, 0.1, 0.2, 1.005, 2.675, 2.5, -2.5, 0.0, 99999.99] * 4 + [
        None,
        NAN,
        INF,
        1e30,
    ]
    rates = [0.04, 0.0, 0.1, 0.015, 1.0, -0.07, 99.99, 99.995, 0.08, 0.02, None, NAN]
    return {
        "customer": [(0, "AUTOMOBILE")]
        + [(key, rng.choice(segments)) for key in range(1, 40)],
        "orders": [
            (
                key,
                _skewed_choice(rng, [*range(42), None]),
                rng.choice(dates),
                rng.choice(prices),
                rng.choice(priorities),
            )
            for key in range(200)
        ],
        "lineitem": [
            (
                _skewed_choice(rng, range(205)),
                rng.choice([1, 2, 3, 4, 5, None]),
                rng.choice([1.0, 3.0, 0.0, None]),
                price,
                *rest,
            )
            for price, *rest in zip(
                rng.choices(prices, k=900), cycle(rates), cycle(rates[1:])
            )
        ],
        "part": [(1, "bolt"), (2, " nut "), (3, None)],
    }
