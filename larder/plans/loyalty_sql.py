"""DuckDB reference queries for the loyalty reports."""

DATED_ORDERS = """
SELECT o_custkey, c_mktsegment, o_orderdate::DATE AS day, date_trunc('month', o_orderdate)::DATE AS month,
       coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2)), 0) AS spent
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL
"""

ORDER_COHORT_RETENTION = f"""
WITH placed AS (SELECT *, min(month) OVER (PARTITION BY o_custkey) AS cohort_month FROM ({DATED_ORDERS})),
aged AS (
    SELECT *, date_diff('month', cohort_month, month) AS age,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM placed)) + 1))::INT AS months_since
    FROM placed)
SELECT c_mktsegment, cohort_month, months_since, count(DISTINCT o_custkey) AS cohort_size,
       count(DISTINCT o_custkey) FILTER (age = months_since) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(spent) FILTER (age = months_since), 0)::DOUBLE AS month_spent,
       (sum(spent) FILTER (age <= months_since))::DOUBLE / cohort_size AS spent_per_customer
FROM aged
GROUP BY c_mktsegment, cohort_month, months_since
"""

CUSTOMER_VALUE_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT o_custkey, c_mktsegment, max(day) AS last_order_date, count(*) AS order_count,
           sum(spent)::DOUBLE AS total_spent
    FROM ({DATED_ORDERS})
    GROUP BY ALL)
"""
