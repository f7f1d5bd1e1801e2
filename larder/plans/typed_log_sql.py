"""DuckDB reference query for the typed log's column metadata."""

from larder.plans.event_log_sql import PAYLOAD_FLATTEN

PAYLOAD_COLUMNS = f"""
WITH flat AS ({PAYLOAD_FLATTEN}),
chosen AS (
    SELECT path, json_type, count(*) AS uses,
           rtrim('field' || lower(regexp_replace(path, '(~[01]|[^A-Za-z0-9])+', '_', 'g')), '_') AS name,
           CASE WHEN json_type <> 'number' THEN json_type
                WHEN bool_and(try_cast(value AS BIGINT)::VARCHAR IS NOT DISTINCT FROM value) THEN 'bigint'
                ELSE 'decimal(38,18)' END AS data_type
    FROM flat
    WHERE payload_key IS NOT NULL AND value IS NOT NULL
    GROUP BY path, json_type
    HAVING 1000 * count(*) >= (SELECT count(*) FROM website_activity)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, json_type) = 1
    ORDER BY uses DESC, path
    LIMIT 200),
fields AS (
    SELECT *, name || coalesce('__' || nullif(row_number() OVER same_name, 1), '') AS column_name
    FROM chosen
    WINDOW same_name AS (PARTITION BY name ORDER BY uses DESC, path))
SELECT path, column_name, fields.json_type, data_type,
       count(*) FILTER (payload_key IS NOT NULL AND flat.json_type = fields.json_type AND (flat.json_type <> 'number'
           OR regexp_full_match(value, '-?[0-9]{{1,20}}([.][0-9]{{1,18}})?'))) AS stored_values,
       count(*) - stored_values AS other_values
FROM fields JOIN flat USING (path)
GROUP BY path, column_name, fields.json_type, data_type
"""
