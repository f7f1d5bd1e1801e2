"""What the supplier jobs return, as DuckDB SQL. It measures every pair, which the jobs themselves avoid."""

from larder.plans.geocoding_sql import (
    ADDRESS_TOWNS,
    CITY_DEDUP,
    ELIGIBLE_CUSTOMERS,
    LISTED_TOWNS,
    SUPPLIER_GEOCODE,
    TYPED_TOWNS,
    rounded_km,
)
from larder.plans.preferences_sql import ACTIVE_TAGS

SUPPLIER_POINTS = f"SELECT supplier_id, supplier_lat AS lat, supplier_long AS long FROM ({SUPPLIER_GEOCODE})"

CUSTOMER_SUPPLIER_DISTANCES = f"""
SELECT customer_id, supplier_id, min({rounded_km("home", "site")}) AS distance_km
FROM ({ELIGIBLE_CUSTOMERS}) AS home, ({SUPPLIER_POINTS}) AS site
GROUP BY customer_id, supplier_id
"""

NEAREST_SUPPLIER = f"""
WITH nearest AS (
    SELECT DISTINCT ON (customer_id) * FROM ({CUSTOMER_SUPPLIER_DISTANCES})
    ORDER BY distance_km NULLS LAST, supplier_id)
SELECT customer_data.*, supplier_id, supplier_name, distance_km
FROM nearest JOIN customer_data USING (customer_id) JOIN supplier_info USING (supplier_id)
ORDER BY last_name NULLS LAST, first_name NULLS LAST, customer_data.customer_id
"""

PLACE_TERRITORIES = f"""
WITH places AS (SELECT * FROM ({CITY_DEDUP}) WHERE city IS NOT NULL AND state IS NOT NULL),
nearest AS (
    SELECT DISTINCT ON (city, state) city, state, supplier_id, {rounded_km("places", "site")} AS distance_km
    FROM places, ({SUPPLIER_POINTS}) AS site
    WHERE distance_km IS NOT NULL
    ORDER BY distance_km, supplier_id)
SELECT * FROM (SELECT DISTINCT city, state FROM places) LEFT JOIN nearest USING (city, state)
"""

NEAREST_SUPPLIER_PER_ADDRESS = f"""
SELECT DISTINCT * FROM ({ADDRESS_TOWNS}) JOIN ({PLACE_TERRITORIES}) USING (city, state)
WHERE supplier_id IS NOT NULL
"""

NEAREST_SUPPLIER_ALL_PLACES = f"""
WITH points AS (SELECT * FROM ({LISTED_TOWNS}) WHERE isfinite(lat) AND isfinite(long)),
home AS (SELECT * FROM ({TYPED_TOWNS}) JOIN points USING (city, state) JOIN customer_data USING (customer_id)),
site AS (
    SELECT * FROM supplier_info
    JOIN points ON city = upper(trim(supplier_city, ' ')) AND state = upper(trim(supplier_state, ' ')))
SELECT DISTINCT ON (customer_id) customer_id, supplier_id, {rounded_km("home", "site")} AS distance_km
FROM home, site
ORDER BY distance_km, supplier_id
"""

BACKUP_SUPPLIERS = f"""
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY distance_km, supplier_id))::INT AS choice,
       supplier_id, distance_km
FROM ({CUSTOMER_SUPPLIER_DISTANCES})
WHERE distance_km IS NOT NULL
QUALIFY choice <= 3
"""

SUPPLIERS_IN_RANGE = (
    f"SELECT * FROM ({CUSTOMER_SUPPLIER_DISTANCES}) WHERE distance_km <= 250"
)

SUPPLIER_WORKLOAD = f"""
SELECT supplier_id, supplier_info.supplier_name, count(customer_id) AS customer_count,
       avg(distance_km) AS mean_km, median(distance_km) AS median_km, max(distance_km) AS max_km
FROM supplier_info LEFT JOIN ({NEAREST_SUPPLIER}) USING (supplier_id)
GROUP BY ALL
"""

SUPPLIER_OUTAGE_IMPACT = f"""
WITH choices AS ({BACKUP_SUPPLIERS})
SELECT usual.supplier_id, spare.supplier_id AS fallback_supplier_id, count(*) AS customer_count,
       avg(spare.distance_km - usual.distance_km) AS mean_extra_km,
       max(spare.distance_km - usual.distance_km) AS max_extra_km
FROM (SELECT * FROM choices WHERE choice = 1) AS usual
LEFT JOIN (SELECT * FROM choices WHERE choice = 2) AS spare USING (customer_id)
GROUP BY ALL
"""

SUPPLIER_RADIUS_REACH = f"""
WITH circles AS (
    SELECT DISTINCT supplier_id, unnest([50, 100, 250]) AS radius_km
    FROM ({SUPPLIER_POINTS}) WHERE isfinite(lat) AND isfinite(long)),
reached AS (
    SELECT supplier_id, radius_km, count(*) OVER (PARTITION BY customer_id, radius_km) AS suppliers
    FROM circles JOIN ({CUSTOMER_SUPPLIER_DISTANCES}) USING (supplier_id)
    WHERE distance_km <= radius_km)
SELECT supplier_id, radius_km, count(suppliers) AS customer_count,
       count(*) FILTER (suppliers = 1) AS sole_customer_count
FROM circles LEFT JOIN reached USING (supplier_id, radius_km)
GROUP BY ALL
"""

STATE_COVERAGE = f"""
WITH residents AS (
    SELECT DISTINCT customer_id, nullif(state, '') AS state
    FROM customer_data LEFT JOIN ({TYPED_TOWNS}) USING (customer_id))
SELECT state, count(*) AS customer_count, count(supplier_id) AS served_count,
       served_count / customer_count AS served_share, avg(distance_km) AS mean_km
FROM residents LEFT JOIN ({NEAREST_SUPPLIER}) USING (customer_id)
GROUP BY state
"""

SUPPLIER_TAG_DEMAND = f"""
WITH served AS (SELECT *, count(*) OVER (PARTITION BY supplier_id) AS customers FROM ({NEAREST_SUPPLIER}))
SELECT supplier_id, (row_number() OVER (PARTITION BY supplier_id ORDER BY count(*) DESC, tag))::INT AS position,
       tag, count(*) AS customer_count, count(*) / customers AS share
FROM served JOIN ({ACTIVE_TAGS}) USING (customer_id)
GROUP BY supplier_id, tag, customers
QUALIFY position <= 5
"""
