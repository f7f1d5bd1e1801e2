"""DuckDB reference queries for the aggregation and deduplication extracts."""

from larder.plans.event_log_sql import CLEAN_EVENTS
from larder.plans.orders_sql import PRICE_IN_CENTS
from larder.plans.preferences_sql import RANKED_PREFERENCES, RECIPE_TAG_INDEX
from larder.plans.sessions_sql import TIMELINE_FILTER, SESSION_METRICS

ORDERS_BY_DAY_AND_PRIORITY = """
SELECT o_orderdate::DATE AS ordered_on, o_orderpriority, count(*) AS order_count, max(o_totalprice) AS highest_total
FROM orders
GROUP BY ALL
"""

DISTINCT_ANSWERS = "SELECT DISTINCT * FROM customer_survey"

DISTINCT_PAYLOADS = "SELECT event_details FROM website_activity GROUP BY ALL"

ANSWERS_PER_TAG = (
    "SELECT tag_id, count(*) AS answer_count FROM customer_survey GROUP BY ALL"
)

DAILY_ROWS_WITH_SESSION = """
SELECT event_timestamp::DATE AS event_day, count(session_id) AS rows_with_session FROM website_activity GROUP BY ALL
"""

DAILY_ACTION_COUNTS = f"""
SELECT event_timestamp::DATE AS event_day, count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'view_recipe') AS views, count(*) FILTER (event_type = 'save_recipe') AS saves
FROM ({CLEAN_EVENTS})
GROUP BY ALL
"""

DAILY_SAVES_PER_VIEW = f"""
SELECT event_day, saves / nullif(views, 0) AS saves_per_view FROM ({DAILY_ACTION_COUNTS})
"""

SESSION_STARTS = f"""
SELECT session_id, min(event_timestamp) AS started_at FROM website_activity WHERE {TIMELINE_FILTER} GROUP BY ALL
"""

LATEST_ORDERS = """
SELECT o_custkey, max(o_orderdate)::DATE AS last_order_date, max(o_orderpriority) AS lowest_priority
FROM orders
GROUP BY ALL
"""

ORDER_TOTALS = f"SELECT l_orderkey, sum({PRICE_IN_CENTS})::DOUBLE AS total_price FROM lineitem GROUP BY ALL"

DAILY_SESSION_MEANS = f"""
SELECT min_event_timestamp::DATE AS event_day, avg(length_seconds) AS mean_seconds,
       avg(searches_per_recipe_view) AS mean_ratio
FROM ({SESSION_METRICS})
GROUP BY ALL
"""

EXAMPLE_RECIPE_PER_TAG = f"""
SELECT tag, min(recipe_name) AS recipe_name FROM ({RECIPE_TAG_INDEX}) GROUP BY tag HAVING count(recipe_name) > 0
"""

PREFERENCE_LINES = f"""
SELECT customer_id, string_agg(tag_customer, ', ' ORDER BY rank_tag) AS preferences
FROM ({RANKED_PREFERENCES})
GROUP BY ALL
"""

LARGEST_ORDER_BY_PRIORITY = """
SELECT o_custkey, max(o_totalprice) FILTER (o_orderpriority = '1-URGENT') AS urgent,
       max(o_totalprice) FILTER (o_orderpriority = '2-HIGH') AS high,
       max(o_totalprice) FILTER (o_orderpriority = '3-MEDIUM') AS medium
FROM orders
GROUP BY ALL
"""
