"""DuckDB reference queries for the results returned by the publishing jobs."""

from larder.plans.campaign_sql import RECIPE_RECOMMENDATION
from larder.plans.event_log_sql import EVENT_PAYLOAD_SAMPLE, PARSED_LOG
from larder.plans.geocoding_sql import CUSTOMER_ANCHOR_DISTANCES
from larder.plans.orders_sql import TOP_URGENT_PARTS
from larder.plans.sessions_sql import DAILY_SESSION_REPORT
from larder.plans.suppliers_sql import NEAREST_SUPPLIER

PUBLISH_REPORTS = f"""
SELECT 'nearest_supplier' AS report, count(*) AS row_count FROM ({NEAREST_SUPPLIER})
UNION ALL SELECT 'recipe_recommendation', count(*) FROM ({RECIPE_RECOMMENDATION})
UNION ALL SELECT 'customer_anchor_distances', count(*) FROM ({CUSTOMER_ANCHOR_DISTANCES})
UNION ALL SELECT 'event_payload_sample', count(*) FROM ({EVENT_PAYLOAD_SAMPLE})
UNION ALL SELECT 'daily_session_report', count(*) FROM ({DAILY_SESSION_REPORT})
UNION ALL SELECT 'top_urgent_parts', count(*) FROM ({TOP_URGENT_PARTS})
"""

CAMPAIGN_EXPORT = f"SELECT * FROM ({RECIPE_RECOMMENDATION}) WHERE contains(email, '@')"

EVENT_LOG_LOAD = f"""
SELECT event_timestamp::DATE AS event_day,
       CASE WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN session_id IS NULL THEN 'no_session'
            WHEN payload IS NULL THEN 'bad_payload'
            WHEN event_type IS NULL THEN 'no_event'
            ELSE 'loaded' END AS status,
       count(*) AS input_rows,
       CASE WHEN status = 'loaded'
            THEN count(DISTINCT (event_id, session_id, event_timestamp, recipe_id, event_type))
            ELSE count(*) END AS stored_rows
FROM ({PARSED_LOG})
GROUP BY event_day, status
"""
