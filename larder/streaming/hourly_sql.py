"""DuckDB reference SQL for the finalized hourly counts when the log is replayed in row order in 16 batches."""

from larder.plans.event_log_sql import PARSED_LOG

STREAM_HOURLY_CLOSE = f"""
WITH arrivals AS (
    SELECT *, (row_number() OVER () - 1) * 16 // (SELECT count(*) FROM website_activity) AS batch
    FROM website_activity),
clocks AS (
    SELECT batch, max(max(event_timestamp)) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock
    FROM arrivals
    GROUP BY batch),
events AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, count(*) AS copies,
           count(*) FILTER (event_timestamp IS NULL OR clock >= date_trunc('hour', event_timestamp) + INTERVAL 3 HOUR)
               AS late
    FROM ({PARSED_LOG.replace("website_activity", "arrivals")}) JOIN clocks USING (batch)
    GROUP BY event_id, session_id, event_timestamp, recipe_id, event_type)
SELECT hour_start, sum(copies)::BIGINT AS raw_rows, sum(late)::BIGINT AS late_rows,
       count(*) FILTER (late < copies) AS on_time_events, count(*) FILTER (late = copies) AS recovered_events,
       count(*) AS event_count
FROM events
GROUP BY hour_start
"""
