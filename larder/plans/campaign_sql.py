"""DuckDB reference queries for the campaign jobs."""

from larder.plans.event_log_sql import CLEAN_EVENTS
from larder.plans.geocoding_sql import ELIGIBLE_CUSTOMERS
from larder.plans.preferences_sql import ACTIVE_TAGS, RECIPE_PER_TAG, TAGS_ON_RECIPES

RECIPE_RECOMMENDATION = f"""
WITH answered AS (
    SELECT customer_id, list_sort(list(trim(tag_property, ' ')), 'ASC', 'NULLS LAST') AS tags
    FROM ({ELIGIBLE_CUSTOMERS}) JOIN customer_survey USING (customer_id) JOIN recipe_tags USING (tag_id)
    GROUP BY customer_id)
SELECT customer_data.*, tags[1] AS preference1, tags[2] AS preference2, tags[3] AS preference3, suggested_recipe
FROM customer_data JOIN answered USING (customer_id) LEFT JOIN ({RECIPE_PER_TAG}) ON tag = tags[1]
ORDER BY email NULLS LAST, customer_data.customer_id
"""

POPULAR_RECIPE_RECOMMENDATION = f"""
WITH popularity AS (
    SELECT recipe_id, count(*) AS views FROM ({CLEAN_EVENTS}) WHERE event_type = 'view_recipe' GROUP BY ALL),
offers AS (
    SELECT tag, recipe_id, coalesce(views, 0) AS views
    FROM ({TAGS_ON_RECIPES}) LEFT JOIN popularity USING (recipe_id))
SELECT DISTINCT ON (customer_id) customer_id, recipe_id, offers.tag AS matched_tag, views
FROM ({ACTIVE_TAGS}) AS liked LEFT JOIN offers ON offers.tag = liked.tag
WHERE customer_id IN (SELECT customer_id FROM ({ELIGIBLE_CUSTOMERS}))
ORDER BY views DESC NULLS LAST, recipe_id, matched_tag
"""

DUPLICATE_CUSTOMER_GROUPS = """
WITH RECURSIVE typed AS (
    SELECT customer_id, [email] AS parts FROM customer_data WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, [first_name, last_name, customer_city, customer_state]
    FROM customer_data JOIN customer_address USING (customer_id)),
identities AS (
    SELECT DISTINCT customer_id, list_transform(parts, lambda part: lower(trim(coalesce(part, ''), ' '))) AS who
    FROM typed
    WHERE NOT list_contains(who, '')),
reachable AS (
    SELECT customer_id, customer_id AS other_id FROM customer_data
    UNION
    SELECT reachable.customer_id, b.customer_id
    FROM reachable JOIN identities AS a ON a.customer_id = other_id JOIN identities AS b USING (who))
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""

CAMPAIGN_PER_PERSON = f"""
SELECT DISTINCT ON (group_id) *
FROM ({RECIPE_RECOMMENDATION}) JOIN ({DUPLICATE_CUSTOMER_GROUPS}) USING (customer_id)
WHERE contains(email, '@')
ORDER BY customer_id
"""
