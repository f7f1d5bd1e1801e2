"""DuckDB reference queries for the exact profiling jobs."""

from larder.plans.event_log_sql import PARSED_LOG

BROKEN_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS relation, count(*) AS row_count, count(*) - count({column}) AS null_rows,
           count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
    FROM (SELECT *, CASE WHEN {column} NOT IN (SELECT #1 FROM {parent_table}) THEN {column} END AS orphan FROM {source})
    """
    for table, column, parent_table, source in (
        ("customer_address", "customer_id", "customer_data", "customer_address"),
        ("customer_survey", "customer_id", "customer_data", "customer_survey"),
        ("customer_survey", "tag_id", "recipe_tags", "customer_survey"),
        ("website_activity", "recipe_id", "recipe", f"({PARSED_LOG})"),
        ("orders", "o_custkey", "customer", "orders"),
        ("lineitem", "l_orderkey", "orders", "lineitem"),
    )
)
