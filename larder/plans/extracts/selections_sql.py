"""DuckDB reference queries for the selection extracts."""

from larder.plans.event_log_sql import CLEAN_EVENTS
from larder.plans.geocoding_sql import REPORT_TOWNS

TYPED_ADDRESSES = "SELECT * FROM customer_address"

ABOVE_AVERAGE_SPENDERS = """
SELECT o_custkey, sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2)))::DOUBLE AS total_spent
FROM orders
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
QUALIFY total_spent > avg(total_spent) OVER ()
"""

MAILING_LIST = """
SELECT customer_id AS account, trim(first_name, ' ') AS greeting_name, trim(email, ' ') AS recipient
FROM customer_data
"""

ANSWER_SHEET = (
    "SELECT * FROM customer_survey AS sheet(account, chosen_tag, still_holds)"
)

SEGMENT_CUSTOMERS = (
    "SELECT c_custkey, c_mktsegment FROM customer WHERE c_mktsegment = 'AUTOMOBILE'"
)

ACTIVE_ANSWERS = "SELECT * FROM customer_survey WHERE is_active"

ADDRESSES_IN_CITIES = """
SELECT * FROM customer_address WHERE trim(customer_city, ' ') IN ('Concord', 'Georgetown', 'Ashland')
"""

ADDRESSES_IN_REPORT_TOWNS = f"""
SELECT * FROM customer_address SEMI JOIN {REPORT_TOWNS} ON customer_state = state AND trim(customer_city, ' ') = city
"""

RECIPE_EVENTS = f"SELECT * FROM ({CLEAN_EVENTS}) WHERE recipe_id IS NOT NULL"

SMALL_LINE_ITEMS = "SELECT l_orderkey, l_partkey, l_quantity, l_extendedprice FROM lineitem WHERE l_quantity <= 3"
