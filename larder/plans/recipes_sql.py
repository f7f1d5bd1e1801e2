"""DuckDB reference queries for the recipe jobs."""

from larder.plans.event_log_sql import CLEAN_EVENTS, PARSED_LOG
from larder.plans.preferences_sql import TAGS_ON_RECIPES
from larder.plans.sessions_sql import SEARCH_TERM_CONVERSION, TIMELINE

VIEWS = f"SELECT * FROM ({CLEAN_EVENTS}) WHERE event_type = 'view_recipe' AND recipe_id IS NOT NULL"

VIEWED_RECIPES = f"""
SELECT DISTINCT session_id, recipe_id FROM ({VIEWS}) JOIN recipe USING (recipe_id) WHERE session_id IS NOT NULL
"""

RECIPE_ENGAGEMENT = f"""
SELECT recipe_id, count(*) FILTER (event_type = 'view_recipe') AS views,
       count(DISTINCT session_id) FILTER (event_type = 'view_recipe') AS sessions,
       count(*) FILTER (event_type = 'save_recipe') AS saves,
       median(micros_to_next / 1e6) FILTER (event_type = 'view_recipe' AND micros_to_next < 1800000000)
           AS median_dwell_seconds
FROM recipe LEFT JOIN ({TIMELINE}) USING (recipe_id)
GROUP BY recipe_id
"""

RECIPE_COVIEWS = f"""
WITH viewed AS ({VIEWED_RECIPES})
SELECT a.recipe_id,
       (row_number() OVER (PARTITION BY a.recipe_id ORDER BY count(*) DESC, b.recipe_id))::INT AS position,
       b.recipe_id AS other_recipe_id, count(*) AS shared_sessions
FROM viewed AS a JOIN viewed AS b ON a.session_id = b.session_id AND a.recipe_id <> b.recipe_id
GROUP BY a.recipe_id, b.recipe_id
QUALIFY position <= 5
"""

TRENDING_RECIPES = f"""
WITH views AS (SELECT event_timestamp::DATE AS viewed_on, recipe_id FROM ({VIEWS})),
fortnights AS (
    SELECT event_day, recipe_id, count(*) FILTER (viewed_on > event_day - 7) AS recent_views,
           count(*) - recent_views AS earlier_views
    FROM (SELECT DISTINCT viewed_on AS event_day FROM views)
    JOIN views ON viewed_on BETWEEN event_day - 13 AND event_day
    GROUP BY event_day, recipe_id)
SELECT event_day,
       (row_number() OVER (PARTITION BY event_day ORDER BY earlier_views - recent_views, recipe_id))::INT
           AS position,
       recipe_id, recent_views, earlier_views
FROM fortnights
WHERE recent_views > earlier_views
QUALIFY position <= 10
"""

WEEKLY_TAG_VIEWS = f"""
WITH views AS (
    SELECT date_trunc('week', event_timestamp)::DATE AS week_start, session_id, recipe_id,
           count(*) OVER (PARTITION BY week_start) AS all_views
    FROM ({VIEWS}) JOIN recipe USING (recipe_id)
    WHERE event_timestamp IS NOT NULL)
SELECT week_start, tag, count(*) AS views, count(DISTINCT session_id) AS sessions,
       count(*) / all_views AS view_share
FROM views JOIN ({TAGS_ON_RECIPES}) USING (recipe_id)
GROUP BY week_start, tag, all_views
"""


def _words(text: str) -> str:
    return rf"list_distinct(regexp_extract_all(lower({text}), '[\pL\pM\pN]+'))"


SEARCH_CATALOG_COVERAGE = f"""
WITH offered AS (SELECT {_words("concat_ws(' ', recipe_name, array_to_string(tag_list, ' '))")} AS words FROM recipe),
vocabulary AS (SELECT DISTINCT unnest(words) AS word FROM offered),
terms AS (SELECT term, searches, {_words("term")} AS wanted FROM ({SEARCH_TERM_CONVERSION}))
SELECT term, searches,
       (SELECT count(*) FROM offered WHERE len(wanted) > 0 AND list_has_all(words, wanted)) AS matching_recipes,
       (SELECT count(*) FROM (SELECT unnest(wanted) AS word) ANTI JOIN vocabulary USING (word)) AS unknown_words
FROM terms
"""

SEARCH_FILTER_DEMAND = f"""
WITH applied AS (
    SELECT DISTINCT event_id, session_id, event_timestamp, recipe_id,
           trim(replace(element ->> '$', '"', ''), ' ') AS tag
    FROM (SELECT *, unnest(json_extract(payload, '$.filters[*]')) AS element FROM ({PARSED_LOG}))
    WHERE event_type = 'search' AND json_type(element) = 'VARCHAR')
SELECT tag, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       (SELECT count(*) FROM ({TAGS_ON_RECIPES}) AS offered WHERE offered.tag = applied.tag) AS recipes
FROM applied
WHERE tag <> ''
GROUP BY tag
"""
