"""DuckDB reference queries for the geocoding jobs."""

_WORD_DELIMITERS = r"""\t\n\x0B\f\r !"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""

ANCHOR_POINTS = """
(SELECT geo_location.* FROM us_cities WHERE city_name = 'CHICAGO' AND state_abbr = 'IL') AS chicago,
(SELECT geo_location.* FROM us_cities WHERE city_name = 'GARY' AND state_abbr = 'IN') AS gary
"""


def title_case(text: str) -> str:
    """Return SQL that splits the text after each word delimiter and capitalizes each word."""
    words = f"regexp_extract_all(lower({text}), '[^{_WORD_DELIMITERS}]*[{_WORD_DELIMITERS}]?')"
    return f"array_to_string(list_transform({words}, lambda word: upper(word[1]) || word[2:]), '')"


def distance_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the great-circle distance in metres, which is null unless all four coordinates are finite."""
    return f"""
    CASE WHEN isfinite({lat_a} + {lon_a} + {lat_b} + {lon_b}) THEN 2 * 6371008.8 * asin(sqrt(least(1,
        sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2))) END"""


def rounded_km(left: str, right: str) -> str:
    """Return SQL for the rounded distance in km between two table aliases with ``lat`` and ``long`` columns."""
    return f"round({distance_metres(f'{left}.lat', f'{left}.long', f'{right}.lat', f'{right}.long')} / 1000, 2)"


def miles_to(anchor: str) -> str:
    distance = distance_metres(
        "place.geo_location.lat",
        "place.geo_location.lon",
        f"{anchor}.lat",
        f"{anchor}.lon",
    )
    return f"round({distance} / 1609)::BIGINT AS {anchor}_distance_miles"


def _with_anchor_miles(addresses: str) -> str:
    return f"""
SELECT address.*, {miles_to("chicago")}, {miles_to("gary")}
FROM {addresses} AS address
LEFT JOIN us_cities AS place
  ON upper(trim(customer_state, ' ') || trim(customer_city, ' '))
   = upper(trim(state_abbr, ' ') || trim(city_name, ' ')),
{ANCHOR_POINTS}
"""


ADDRESS_TOWNS = f"""
SELECT customer_id, {title_case("trim(customer_city, ' ')")} AS city, upper(customer_state) AS state
FROM customer_address
"""

CUSTOMER_PROFILES = f"""
SELECT customer_data.*, city AS customer_city, state AS customer_state
FROM customer_data JOIN ({ADDRESS_TOWNS}) USING (customer_id)
"""

CITY_DEDUP = f"""
SELECT DISTINCT ON (name, state) trim(name, ' ') AS city, state, lat, long
FROM (SELECT {title_case("city_name")} AS name, upper(state_abbr) AS state, lat, long FROM us_cities)
ORDER BY lat NULLS LAST, long NULLS LAST
"""

SUPPLIER_GEOCODE = f"""
SELECT supplier_id, supplier_name, {title_case("trim(typed.supplier_city, ' ')")} AS supplier_city,
       upper(typed.supplier_state) AS supplier_state, lat AS supplier_lat, long AS supplier_long
FROM supplier_info AS typed
JOIN ({CITY_DEDUP}) ON typed.supplier_city || typed.supplier_state = city || state
"""

ELIGIBLE_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, email, city, state, lat, long
FROM ({CUSTOMER_PROFILES}) JOIN ({CITY_DEDUP}) ON customer_city = city AND customer_state = state
"""

# The (state, city) pairs included in the distance report.
REPORT_TOWNS = """(
    VALUES ('KY', 'Concord'), ('KY', 'Georgetown'), ('KY', 'Ashland'), ('CA', 'Oakland'),
           ('CA', 'Pleasant Hill'), ('TX', 'Arlington'), ('TX', 'Brownsville')) AS chosen(state, city)"""

CUSTOMERS_IN_CITIES = f"""
SELECT first_name || ' ' || last_name AS customer_name, customer_city, customer_state, customer_id
FROM customer_address
JOIN customer_data USING (customer_id)
JOIN {REPORT_TOWNS} ON customer_state = state AND trim(customer_city, ' ') = city
"""

ANCHOR_DISTANCES = _with_anchor_miles("customer_address")

CUSTOMER_ANCHOR_DISTANCES = _with_anchor_miles(f"""(
    SELECT * FROM ({CUSTOMERS_IN_CITIES})
    JOIN (SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY ALL)
    USING (customer_id))""")

LISTED_TOWNS = """
SELECT upper(trim(city_name, ' ')) AS city, upper(trim(state_abbr, ' ')) AS state, lat, long FROM us_cities
"""

TYPED_TOWNS = """
SELECT customer_id, upper(trim(customer_city, ' ')) AS city, upper(trim(customer_state, ' ')) AS state
FROM customer_address
"""

INELIGIBLE_CUSTOMERS = f"""
WITH listed AS ({LISTED_TOWNS}),
complete AS (SELECT * FROM ({TYPED_TOWNS}) WHERE city <> '' AND state <> '' AND customer_id IS NOT NULL)
SELECT customer_id, address_count,
       CASE WHEN address_count = 0 THEN 'no_address'
            WHEN customer_id NOT IN (SELECT customer_id FROM complete) THEN 'incomplete'
            WHEN customer_id IN (SELECT customer_id FROM complete JOIN listed USING (city, state))
                THEN 'formatting'
            WHEN customer_id IN (SELECT customer_id FROM complete JOIN listed USING (city)) THEN 'wrong_state'
            ELSE 'unknown_city' END AS reason
FROM (
    SELECT customer_id, count(customer_address.customer_id) AS address_count
    FROM customer_data LEFT JOIN customer_address USING (customer_id)
    GROUP BY ALL)
WHERE customer_id NOT IN (SELECT customer_id FROM ({ELIGIBLE_CUSTOMERS}))
"""

UNMATCHED_SUPPLIERS = f"""
WITH dropped AS (
    SELECT supplier_id, upper(trim(supplier_city, ' ')) AS city, upper(trim(supplier_state, ' ')) AS state
    FROM supplier_info ANTI JOIN ({SUPPLIER_GEOCODE}) USING (supplier_id))
SELECT dropped.*,
       CASE WHEN coalesce(city, '') = '' OR coalesce(state, '') = '' THEN 'incomplete'
            WHEN listed.city IS NOT NULL THEN 'formatting'
            ELSE 'unknown_town' END AS reason,
       count(typed.city) AS address_count
FROM dropped
LEFT JOIN (SELECT DISTINCT city, state FROM ({LISTED_TOWNS})) AS listed USING (city, state)
LEFT JOIN ({TYPED_TOWNS}) AS typed USING (city, state)
GROUP BY ALL
"""

AMBIGUOUS_PLACES = f"""
WITH points AS (SELECT DISTINCT * FROM ({LISTED_TOWNS}) WHERE isfinite(lat) AND isfinite(long)),
towns AS (
    SELECT city, state, count(DISTINCT (a.lat, a.long)) AS point_count, max({rounded_km("a", "b")}) AS spread_km
    FROM points AS a JOIN points AS b USING (city, state)
    GROUP BY city, state)
SELECT towns.*, count(typed.city) AS address_count
FROM towns LEFT JOIN ({TYPED_TOWNS}) AS typed USING (city, state)
WHERE point_count > 1
GROUP BY ALL
"""

# DuckDB computes edit distance over bytes, so first map each code point in a pair to a single ASCII character.
CITY_SPELLING_REPAIR = f"""
WITH listed AS (SELECT DISTINCT city, state FROM ({LISTED_TOWNS}) WHERE city <> '' AND state <> ''),
unlisted AS (
    SELECT city, state, count(*) AS address_count
    FROM ({TYPED_TOWNS}) ANTI JOIN listed USING (city, state)
    WHERE city <> '' AND state <> ''
    GROUP BY ALL),
pairs AS (
    SELECT unlisted.city, state, listed.city AS suggested_city,
           array_to_string(list_distinct(string_split(unlisted.city || listed.city, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS codes
    FROM unlisted JOIN listed USING (state)
    WHERE abs(length(unlisted.city) - length(listed.city)) <= 2),
closest AS (
    SELECT DISTINCT ON (city, state) city, state, suggested_city,
           levenshtein(translate(city, letters, codes), translate(suggested_city, letters, codes))::INT
               AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    ORDER BY edit_distance, suggested_city)
SELECT * FROM unlisted LEFT JOIN closest USING (city, state)
"""
