"""DuckDB reference queries for the traffic jobs."""

from larder.plans.event_log_sql import CLEAN_EVENTS
from larder.plans.sessions_sql import TIMELINE_FILTER

PEAK_DAY_HOURS = f"""
WITH loaded AS (SELECT * FROM ({CLEAN_EVENTS}) WHERE {TIMELINE_FILTER} AND event_type IS NOT NULL),
peaks AS (
    SELECT DISTINCT ON (week_start) date_trunc('week', event_timestamp)::DATE AS week_start,
           event_timestamp::DATE AS peak_day, count(*) AS day_events
    FROM loaded
    GROUP BY week_start, peak_day
    ORDER BY day_events DESC, peak_day)
SELECT week_start, peak_day, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS event_count,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'view_recipe') AS views, count(*) / day_events AS day_share
FROM loaded JOIN peaks ON event_timestamp::DATE = peak_day
GROUP BY week_start, peak_day, hour_start, day_events
"""
