"""DuckDB reference queries for the column extracts."""

from larder.plans.event_log_sql import PARSED_LOG
from larder.plans.extracts.joins_sql import GEOCODED_ADDRESSES
from larder.plans.geocoding_sql import rounded_km, title_case
from larder.plans.sessions_sql import SESSION_METRICS

TITLE_CASE_CITIES = f"SELECT customer_id, customer_city, {title_case('customer_city')} AS city FROM customer_address"

UPPER_CASE_STATES = "SELECT customer_id, customer_state, upper(customer_state) AS state FROM customer_address"

LOWER_CASE_EMAILS = "SELECT customer_id, lower(email) AS email FROM customer_data"

TRIMMED_RECIPE_NAMES = (
    "SELECT recipe_id, trim(recipe_name, ' ') AS recipe_name FROM recipe"
)

CITY_PADDING = """
SELECT customer_id, customer_city, length(regexp_extract(customer_city, '^ *'))::INT AS leading_spaces,
       length(regexp_extract(customer_city, ' *$'))::INT AS trailing_spaces
FROM customer_address
"""

FULL_NAMES = "SELECT customer_id, first_name || ' ' || last_name AS customer_name FROM customer_data"

RAW_RECIPE_TAGS = "SELECT recipe_id, unnest(tag_list) AS element FROM recipe"

UNWRAPPED_RECIPE_TAGS = (
    f"""SELECT *, trim(element, '"') AS tag FROM ({RAW_RECIPE_TAGS})"""
)

UNQUOTED_RECIPE_TAGS = (
    f"""SELECT *, replace(element, '"', '') AS tag FROM ({RAW_RECIPE_TAGS})"""
)

UNIT_PRICES = "SELECT l_orderkey, l_partkey, l_extendedprice / nullif(l_quantity, 0) AS unit_price FROM lineitem"

UNIT_PRICES_TO_THE_CENT = f"""
SELECT * REPLACE (coalesce(try_cast(unit_price::VARCHAR AS DECIMAL(28, 2))::DOUBLE, unit_price) AS unit_price)
FROM ({UNIT_PRICES})
"""

WHOLE_PRICES = (
    "SELECT l_orderkey, l_partkey, round(l_extendedprice) AS whole_price FROM lineitem"
)

INTEGER_ORDER_TOTALS = "SELECT o_orderkey, try_cast(round(o_totalprice) AS BIGINT) AS whole_total FROM orders"

LOG_ROW_DAYS = "SELECT event_id, event_timestamp, event_timestamp::DATE AS event_day FROM website_activity"

SESSION_LENGTHS = f"""
SELECT session_id, length_seconds FROM ({SESSION_METRICS}) WHERE session_id IS NOT NULL AND length_seconds >= 0
"""

PAYLOAD_TYPES = f"""
SELECT event_id,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind <> 'OBJECT' OR payload IS NOT NULL THEN lower(kind) END AS json_type
FROM (SELECT *, json_type(try_cast(event_details AS JSON)) AS kind FROM ({PARSED_LOG}))
"""

TYPED_SEARCH_TERMS = (
    f"SELECT event_id, payload ->> '$.search_term' AS search_term FROM ({PARSED_LOG})"
)

ADDRESS_POINTS = f"SELECT customer_id, long AS lon, lat FROM ({GEOCODED_ADDRESSES})"

CUSTOMER_ADDRESS_SPANS = f"""
WITH points AS (
    SELECT DISTINCT customer_id, lat, long FROM ({GEOCODED_ADDRESSES}) WHERE isfinite(lat) AND isfinite(long))
SELECT customer_id, max({rounded_km("a", "b")}) AS span_km
FROM points AS a JOIN points AS b USING (customer_id)
GROUP BY customer_id
"""
