"""DuckDB reference queries for the event log jobs."""

PARSED_LOG = """
SELECT *, trim(payload ->> '$.recipe_id', '"') AS recipe_id, trim(payload ->> '$.event', '"') AS event_type
FROM (
    SELECT * EXCLUDE (parsed),
           CASE WHEN json_type(parsed) = 'OBJECT'
                 AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(parsed))
                THEN parsed END AS payload
    FROM (SELECT *, try_cast(event_details AS JSON) AS parsed FROM website_activity))
"""

CLEAN_EVENTS = f"SELECT DISTINCT event_id, session_id, event_timestamp, recipe_id, event_type FROM ({PARSED_LOG})"

EVENT_PAYLOAD_SAMPLE = """
SELECT * FROM (SELECT DISTINCT event_details FROM website_activity)
ORDER BY md5(event_details) NULLS FIRST
LIMIT 100
"""

PAYLOAD_KEY_PROFILE = f"""
SELECT event_type, field.key AS payload_key,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS row_count, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM ({PARSED_LOG}), json_each(payload) AS field
GROUP BY ALL
"""

PAYLOAD_FLATTEN = """
WITH RECURSIVE nodes AS (
    SELECT event_id, session_id, event_timestamp, '' AS pointer, NULL::VARCHAR AS member, NULL::INT AS element, node
    FROM (SELECT *, try_cast(event_details AS JSON) AS node FROM website_activity)
    WHERE (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(node))
    UNION ALL
    SELECT event_id, session_id, event_timestamp, pointer || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'),
           CASE WHEN json_type(node) = 'OBJECT' THEN child.key END,
           CASE WHEN json_type(node) = 'ARRAY' THEN child.key::INT END, child.value
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) AS child)
SELECT event_id, session_id, event_timestamp, pointer AS path, member AS payload_key, element AS element_index,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       CASE WHEN json_type(node) = 'DOUBLE' THEN regexp_replace(node ->> '$', '[.]0$', '')
            WHEN json_type(node) NOT IN ('OBJECT', 'ARRAY') THEN node ->> '$' END AS value
FROM nodes
WHERE pointer <> ''
"""

DUPLICATE_EVENT_AUDIT = f"""
WITH logged AS (
    SELECT event_timestamp::DATE AS event_day, count(*) AS raw_rows,
           count(DISTINCT (event_id, session_id, event_timestamp, event_details)) AS distinct_rows
    FROM website_activity
    GROUP BY ALL),
cleaned AS (
    SELECT event_timestamp::DATE AS event_day, count(*) AS event_count,
           count(*) FILTER (uses > 1) AS reused_id_events
    FROM (SELECT *, count(event_id) OVER (PARTITION BY event_id) AS uses FROM ({CLEAN_EVENTS}))
    GROUP BY ALL)
SELECT logged.event_day, raw_rows, raw_rows - distinct_rows AS exact_repeats,
       distinct_rows - event_count AS payload_variants, event_count, reused_id_events
FROM logged JOIN cleaned ON logged.event_day IS NOT DISTINCT FROM cleaned.event_day
"""

ACTIVITY_DRIFT = f"""
WITH events AS (SELECT event_timestamp::DATE AS day, event_type, recipe_id FROM ({CLEAN_EVENTS})),
counts AS (
    SELECT event_day, event_type, recipe_id, count(*) FILTER (day = event_day) AS today,
           count(*) FILTER (event_day - day BETWEEN 1 AND 7) AS before, min(day) = event_day AS is_new
    FROM (SELECT DISTINCT day AS event_day FROM events) JOIN events ON day <= event_day
    GROUP BY event_day, event_type, recipe_id),
shifts AS (
    SELECT *, sum(today) OVER same_day AS total, nullif(sum(before) OVER same_day, 0) AS baseline,
           abs(today * baseline - before * total) AS shift
    FROM counts
    WHERE today + before > 0
    WINDOW same_day AS (PARTITION BY event_day))
SELECT event_day, total::BIGINT AS event_count, count(*) FILTER (today > 0) AS activity_count,
       count(*) FILTER (is_new) AS new_activities, sum(shift) / (2 * total * baseline) AS drift,
       first(event_type ORDER BY shift DESC, event_type, recipe_id) FILTER (shift >= 0) AS mover_type,
       first(recipe_id ORDER BY shift DESC, event_type, recipe_id) FILTER (shift >= 0) AS mover_recipe_id
FROM shifts
GROUP BY event_day, total, baseline
"""
