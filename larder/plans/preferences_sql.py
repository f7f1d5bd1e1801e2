"""DuckDB reference queries for the preference jobs."""

from larder.plans.geocoding_sql import title_case

ACTIVE_TAGS = """
SELECT DISTINCT customer_id, trim(tag_property, ' ') AS tag
FROM customer_survey JOIN recipe_tags USING (tag_id)
WHERE is_active AND customer_id IS NOT NULL AND tag <> ''
"""

RECIPE_TAG_INDEX = """
SELECT recipe_id, recipe_name, trim(replace(unnest(tag_list), '"', ''), ' ') AS tag FROM recipe
"""

TAGS_ON_RECIPES = (
    f"SELECT DISTINCT recipe_id, tag FROM ({RECIPE_TAG_INDEX}) WHERE tag <> ''"
)

RANKED_PREFERENCES = """
SELECT customer_id, generate_subscripts(tags, 1)::INT AS rank_tag, unnest(tags) AS tag_customer
FROM (
    SELECT customer_id, list_sort(list(trim(tag_property, ' ')), 'ASC', 'NULLS LAST')[:3] AS tags
    FROM customer_survey JOIN recipe_tags USING (tag_id) JOIN customer_data USING (customer_id)
    GROUP BY customer_id)
"""

PREFERENCE_COLUMNS = f"""
SELECT customer_id, tags[1] AS preference1, tags[2] AS preference2, tags[3] AS preference3
FROM (SELECT customer_id, list(tag_customer ORDER BY rank_tag) AS tags FROM ({RANKED_PREFERENCES}) GROUP BY ALL)
"""

RECIPE_PER_TAG = f"""
SELECT tag, {title_case("trim(min(recipe_name), ' ')")} AS suggested_recipe
FROM ({RECIPE_TAG_INDEX})
WHERE recipe_name IS NOT NULL
GROUP BY tag
"""

RECIPE_FOR_TOP_TAG = f"""
SELECT customer_id, tag, suggested_recipe FROM ({PREFERENCE_COLUMNS}) JOIN ({RECIPE_PER_TAG}) ON tag = preference1
"""

ACTIVE_PREFERENCE_COUNT = """
SELECT customer_id, count(*) AS food_pref_count FROM customer_survey WHERE is_active GROUP BY ALL
"""

BEST_MATCHING_RECIPES = f"""
WITH wished AS (
    SELECT customer_id, tag FROM ({ACTIVE_TAGS}) JOIN customer_data USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tag) <= 3)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, recipe_id))::INT AS position,
       recipe_id, count(*)::INT AS matched_count
FROM wished JOIN ({TAGS_ON_RECIPES}) USING (tag)
GROUP BY customer_id, recipe_id
QUALIFY position <= 3
"""

TAG_SUPPLY_DEMAND = f"""
SELECT tag, count(customer_id) AS customer_count, count(recipe_id) AS recipe_count,
       customer_count / nullif(recipe_count, 0) AS customers_per_recipe
FROM (({ACTIVE_TAGS}) UNION ALL BY NAME ({TAGS_ON_RECIPES}))
GROUP BY tag
"""

TAG_AFFINITY = f"""
WITH liked AS (SELECT *, count(*) OVER (PARTITION BY tag) AS fans FROM ({ACTIVE_TAGS}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_count,
       count(*) * (SELECT count(DISTINCT customer_id) FROM liked) / (a.fans * b.fans) AS lift,
       count(*) / (a.fans + b.fans - count(*)) AS jaccard
FROM liked AS a JOIN liked AS b ON a.customer_id = b.customer_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.fans, b.fans
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE liked AS ({ACTIVE_TAGS}),
holders AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS tags FROM liked
    UNION ALL
    SELECT customer_id, list_append(holders.tags, tag)
    FROM holders JOIN liked USING (customer_id)
    WHERE tag > coalesce(holders.tags[-1], '')
    QUALIFY count(*) OVER (PARTITION BY holders.tags, tag)
         >= (SELECT greatest(10, count(DISTINCT customer_id) / 500) FROM liked))
SELECT array_to_string(tags, '|') AS tag_set, len(tags)::INT AS set_size, count(*) AS customer_count
FROM holders
WHERE len(tags) > 0
GROUP BY tags
"""
