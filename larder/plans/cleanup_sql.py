"""DuckDB reference query for the address cleanup diff."""

from larder.plans.geocoding_sql import (
    CITY_SPELLING_REPAIR,
    ELIGIBLE_CUSTOMERS,
    LISTED_TOWNS,
    TYPED_TOWNS,
)

_FROM_CLEANED = ELIGIBLE_CUSTOMERS.replace("customer_address", "addresses").replace(
    "us_cities", "places"
)

ADDRESS_CLEANUP_CHANGES = f"""
WITH addresses AS (
    SELECT customer_id, coalesce(suggested_city, city) AS customer_city, state AS customer_state
    FROM ({TYPED_TOWNS}) LEFT JOIN ({CITY_SPELLING_REPAIR}) USING (city, state)),
places AS (
    SELECT city AS city_name, state AS state_abbr, lat, long
    FROM ({LISTED_TOWNS})
    WHERE isfinite(lat) AND isfinite(long)),
counted AS (
    SELECT customer_id, city, state, lat, long,
           count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM (SELECT *, false AS is_new FROM ({ELIGIBLE_CUSTOMERS}) UNION ALL SELECT *, true FROM ({_FROM_CLEANED}))
    GROUP BY ALL)
SELECT customer_id, city, state, lat, long,
       CASE WHEN sum(old_copies) OVER residence = 0 THEN 'added'
            WHEN sum(new_copies) OVER residence = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       old_copies, new_copies
FROM counted
WINDOW residence AS (PARTITION BY customer_id, city, state)
QUALIFY old_copies <> new_copies
"""
