"""DuckDB reference queries for the join extracts."""

from larder.plans.geocoding_sql import (
    ADDRESS_TOWNS,
    ANCHOR_POINTS,
    CITY_DEDUP,
    SUPPLIER_GEOCODE,
    miles_to,
)
from larder.plans.orders_sql import RANKS_TO_COLUMNS
from larder.plans.preferences_sql import ACTIVE_PREFERENCE_COUNT, PREFERENCE_COLUMNS
from larder.plans.sessions_sql import DAILY_TOP_RECIPE, SESSION_METRICS

ANSWERS_WITH_TAG_TEXT = "SELECT customer_survey.*, tag_property FROM customer_survey JOIN recipe_tags USING (tag_id)"

ANSWERS_BY_EMAIL = """
SELECT customer_id, email, tag_id, tag_property
FROM customer_survey JOIN customer_data USING (customer_id) JOIN recipe_tags USING (tag_id)
"""

DATED_LINE_ITEMS = """
SELECT l_orderkey, l_partkey, o_orderkey, o_custkey, o_orderdate::DATE AS ordered_on
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""

GEOCODED_ADDRESSES = (
    f"SELECT * FROM ({ADDRESS_TOWNS}) JOIN ({CITY_DEDUP}) USING (city, state)"
)

ADDRESSES_IN_SUPPLIER_TOWNS = f"""
SELECT supplier_id, count(*) AS address_count
FROM (SELECT DISTINCT supplier_id, supplier_city, supplier_state FROM ({SUPPLIER_GEOCODE}))
JOIN ({ADDRESS_TOWNS}) ON upper(supplier_city || supplier_state) = upper(city || state)
GROUP BY supplier_id
"""

FIRST_PREFERENCE_BY_EMAIL = f"""
SELECT customer_id, email, preference1 AS tag_customer
FROM customer_data JOIN ({PREFERENCE_COLUMNS}) USING (customer_id)
"""

CUSTOMERS_WITH_PREFERENCE_COUNT = f"""
SELECT customer_id, email, food_pref_count
FROM customer_data LEFT JOIN ({ACTIVE_PREFERENCE_COUNT}) USING (customer_id)
"""

ADDRESS_LOCATIONS = """
SELECT customer_address.*, geo_location.lon, geo_location.lat
FROM customer_address
LEFT JOIN us_cities
  ON upper(trim(customer_state, ' ') || trim(customer_city, ' '))
   = upper(trim(state_abbr, ' ') || trim(city_name, ' '))
"""

TOWN_ANCHOR_DISTANCES = f"""
SELECT city, state, address_count, {miles_to("chicago")}, {miles_to("gary")}
FROM (
    SELECT city, state, struct_pack(lon := long, lat := lat) AS geo_location, count(*) AS address_count
    FROM ({GEOCODED_ADDRESSES})
    GROUP BY ALL) AS place,
{ANCHOR_POINTS}
"""

SESSIONS_WITH_TOP_RECIPE = f"""
SELECT session_id, event_day, recipe_id
FROM ({SESSION_METRICS}) JOIN ({DAILY_TOP_RECIPE}) ON min_event_timestamp::DATE = event_day
WHERE session_id IS NOT NULL
"""

ORDERS_OF_SEGMENT = """
SELECT o_orderkey, o_custkey, o_orderpriority
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE c_mktsegment = 'AUTOMOBILE'
"""

TOP_THREE_PRICES = f"""
SELECT o_custkey, part_1_total_spent AS price_1, part_2_total_spent AS price_2, part_3_total_spent AS price_3
FROM ({RANKS_TO_COLUMNS})
"""
