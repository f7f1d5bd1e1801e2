"""DuckDB reference queries for the session jobs."""

from larder.plans.event_log_sql import CLEAN_EVENTS, PARSED_LOG

TIMELINE_FILTER = "session_id IS NOT NULL AND event_timestamp IS NOT NULL"
SESSION_WINDOW_SPEC = (
    "PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type, recipe_id"
)

TIMELINE = f"""
SELECT *, row_number() OVER in_session AS step, lead(event_type) OVER in_session AS next_type,
       epoch_us(lead(event_timestamp) OVER in_session) - epoch_us(event_timestamp) AS micros_to_next
FROM ({CLEAN_EVENTS})
WHERE {TIMELINE_FILTER}
WINDOW in_session AS ({SESSION_WINDOW_SPEC})
"""

SESSION_METRICS = f"""
SELECT session_id, min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp,
       epoch(date_trunc('second', max_event_timestamp) - date_trunc('second', min_event_timestamp))::BIGINT
           AS length_seconds,
       floor(count(*) FILTER (event_type = 'search') / nullif(count(*) FILTER (event_type = 'view_recipe'), 0)
             + 0.5)::BIGINT AS searches_per_recipe_view
FROM ({CLEAN_EVENTS})
GROUP BY session_id
"""

DAILY_TOP_RECIPE = f"""
SELECT DISTINCT ON (event_day) event_timestamp::DATE AS event_day, recipe_id, count(*) AS total_views
FROM ({CLEAN_EVENTS})
WHERE recipe_id IS NOT NULL
GROUP BY event_day, recipe_id
ORDER BY total_views DESC, recipe_id
"""

DAILY_SESSION_SUMS = f"""
WITH days AS (
    SELECT min_event_timestamp::DATE AS event_day, count(*) AS sessions, count(session_id) AS named_sessions,
           sum(length_seconds)::BIGINT AS length_sum, count(searches_per_recipe_view) AS rated_sessions,
           coalesce(sum(searches_per_recipe_view), 0)::BIGINT AS ratio_sum
    FROM ({SESSION_METRICS})
    WHERE event_day IS NOT NULL
    GROUP BY event_day)
SELECT * FROM days LEFT JOIN ({DAILY_TOP_RECIPE}) USING (event_day)
"""

DAILY_ROLLUP = f"""
WITH days AS (
    SELECT min_event_timestamp::DATE AS event_day, count(session_id) AS total_sessions,
           floor(avg(length_seconds) + 0.5)::BIGINT AS average_session_length,
           avg(searches_per_recipe_view) AS avg_search_per_recipe_per_day
    FROM ({SESSION_METRICS})
    GROUP BY event_day)
SELECT days.*, recipe_name AS days_top_recipe
FROM days JOIN ({DAILY_TOP_RECIPE}) USING (event_day) JOIN recipe USING (recipe_id)
"""

DAILY_SESSION_REPORT = f"SELECT * FROM ({DAILY_ROLLUP}) ORDER BY event_day DESC"

DAILY_REPORT_GAPS = f"""
SELECT event_day,
       CASE WHEN sessions IS NULL THEN 'no_session_start'
            WHEN winner.recipe_id IS NULL THEN 'no_recipe_event'
            ELSE 'unknown_top_recipe' END AS reason,
       coalesce(named_sessions, 0) AS lost_sessions, winner.recipe_id
FROM (SELECT DISTINCT event_timestamp::DATE AS event_day FROM website_activity WHERE event_day IS NOT NULL)
ANTI JOIN ({DAILY_SESSION_REPORT}) USING (event_day)
LEFT JOIN ({DAILY_SESSION_SUMS}) USING (event_day)
LEFT JOIN ({DAILY_TOP_RECIPE}) AS winner USING (event_day)
"""

SEARCHES_BEFORE_VIEW = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (event_type = 'search') OVER (PARTITION BY session_id ORDER BY step) AS so_far
    FROM ({TIMELINE})),
efforts AS (
    SELECT event_timestamp::DATE AS event_day,
           so_far - lag(so_far, 1, 0) OVER (PARTITION BY session_id ORDER BY step) AS effort
    FROM counted
    WHERE event_type = 'view_recipe')
SELECT event_day, count(*) AS views, count(*) FILTER (effort = 0) AS direct_views,
       avg(effort) AS mean_searches, max(effort) AS max_searches
FROM efforts
GROUP BY event_day
"""

SESSION_VISITS = f"""
SELECT session_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*) AS event_count, count(*) FILTER (event_type = 'view_recipe') AS recipe_views
FROM (
    SELECT *, count(*) FILTER (micros_to_next >= 1800000000)
              OVER (PARTITION BY session_id ORDER BY step DESC) AS pauses_ahead
    FROM ({TIMELINE}))
GROUP BY session_id, pauses_ahead
"""

VISIT_OVERLAPS = f"""
WITH visits AS ({SESSION_VISITS})
SELECT DISTINCT ON (own.session_id, own.visit_start) own.session_id, own.visit_start, own.visit_end,
       count(other.session_id) OVER (PARTITION BY own.session_id, own.visit_start) AS overlapping_visits,
       other.session_id AS other_session_id, other.visit_start AS other_visit_start,
       CASE WHEN other.session_id IS NOT NULL THEN epoch_us(least(own.visit_end, other.visit_end))
            - epoch_us(greatest(own.visit_start, other.visit_start)) END AS overlap_microseconds
FROM visits AS own
LEFT JOIN visits AS other
  ON other.visit_start <= own.visit_end AND other.visit_end >= own.visit_start AND other.session_id <> own.session_id
ORDER BY overlap_microseconds DESC, epoch_us(other.visit_end) - epoch_us(other.visit_start), other.visit_start,
         other.session_id
"""

SESSION_PATTERN_MATCHES = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY step)
              - row_number() OVER (PARTITION BY session_id, event_type ORDER BY step) AS others_before
    FROM ({TIMELINE})
    WHERE event_type IN ('search', 'client_error', 'view_recipe')),
runs AS (
    SELECT session_id, event_type, min(step) AS first_step, count(*) AS size,
           min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
    FROM marked
    GROUP BY session_id, event_type, others_before),
matches AS (
    SELECT session_id, first_step, first_at AS started_at, lead(last_at) OVER in_session AS ended_at,
           size AS searches, lead(size) OVER in_session AS errors,
           lead(event_type, 2) OVER in_session IS NOT NULL AS searched_again
    FROM runs
    WINDOW in_session AS (PARTITION BY session_id ORDER BY first_step)
    QUALIFY event_type = 'search' AND lead(event_type) OVER in_session = 'client_error'
        AND lead(event_type, 2) OVER in_session IS DISTINCT FROM 'view_recipe')
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY first_step) AS match_number,
       started_at, ended_at, searches, errors, searched_again
FROM matches
"""

CONCURRENT_SESSIONS = f"""
WITH spans AS (
    SELECT min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at
    FROM website_activity WHERE {TIMELINE_FILTER} GROUP BY session_id)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS sessions_started,
       max((SELECT count(*) FROM spans AS other WHERE spans.started_at BETWEEN other.started_at AND other.ended_at))
           AS peak_open
FROM spans
GROUP BY hour_start
"""

SESSION_FUNNEL = f"""
WITH timeline AS ({TIMELINE}),
searches AS (SELECT * FROM timeline WHERE event_type = 'search'),
views AS (
    SELECT * FROM timeline AS later
    SEMI JOIN searches ON searches.session_id = later.session_id AND searches.event_timestamp < later.event_timestamp
    WHERE event_type = 'view_recipe'),
saves AS (
    SELECT * FROM timeline AS later
    SEMI JOIN views ON views.session_id = later.session_id AND views.event_timestamp < later.event_timestamp
    WHERE event_type = 'save_recipe')
SELECT event_day, count(*) AS sessions,
       count(*) FILTER (session_id IN (SELECT session_id FROM searches)) AS searched,
       count(*) FILTER (session_id IN (SELECT session_id FROM views)) AS viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM saves)) AS saved
FROM (SELECT session_id, min(event_timestamp)::DATE AS event_day FROM timeline GROUP BY session_id)
GROUP BY event_day
"""

EVENT_TRANSITIONS = f"""
SELECT event_type AS from_type, next_type AS to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share, avg(micros_to_next) / 1e6 AS mean_seconds
FROM ({TIMELINE})
WHERE micros_to_next IS NOT NULL
GROUP BY event_type, next_type
"""

SEARCHES = f"""
WITH events AS (
    SELECT event_id, session_id, event_timestamp, recipe_id, event_type,
           min(nullif(lower(trim(payload ->> '$.search_term', ' ')), '')) AS term
    FROM ({PARSED_LOG})
    WHERE {TIMELINE_FILTER}
    GROUP BY ALL)
SELECT *, coalesce(lead(event_type) OVER ({SESSION_WINDOW_SPEC}) = 'view_recipe', false) AS converted
FROM events
QUALIFY event_type = 'search'
"""

SEARCH_TERM_CONVERSION = f"""
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (converted) AS conversions, conversions / searches AS conversion_rate
FROM ({SEARCHES})
WHERE term IS NOT NULL
GROUP BY term
"""
