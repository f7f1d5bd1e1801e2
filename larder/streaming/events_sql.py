"""DuckDB reference SQL for the final contents of the streaming tables that have no batch equivalent."""

from larder.plans.recipes_sql import VIEWS
from larder.plans.sessions_sql import TIMELINE

SEARCH_OUTCOMES = f"""
SELECT DISTINCT ON (search.session_id, search.event_id, searched_at)
       search.session_id, search.event_id, search.event_timestamp AS searched_at,
       opened.recipe_id, opened.event_timestamp AS viewed_at
FROM ({TIMELINE}) AS search
LEFT JOIN ({VIEWS}) AS opened
  ON opened.session_id = search.session_id
 AND opened.event_timestamp > search.event_timestamp
 AND opened.event_timestamp <= search.event_timestamp + INTERVAL 5 MINUTE
WHERE search.event_type = 'search'
ORDER BY viewed_at, opened.recipe_id
"""

RECIPE_VIEW_WINDOWS = f"""
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
           recipe_id, count(*) AS views
    FROM ({VIEWS}), (VALUES (0), (15), (30), (45)) AS offsets(back)
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY views DESC, recipe_id))::INT AS position,
       recipe_id, recipe_name, views
FROM counts LEFT JOIN recipe USING (recipe_id)
QUALIFY position <= 3
"""
