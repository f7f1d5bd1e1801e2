"""DuckDB reference queries for the order ledger and order reconciliation."""

ORDER_LEDGER = """
WITH lines AS (
    SELECT o_orderpriority, year(o_orderdate)::INT AS order_year, month(o_orderdate)::INT AS order_month,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(20, 2)) AS price,
           price * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(4, 2)))
                 * (1 + try_cast(l_tax::VARCHAR AS DECIMAL(4, 2))) AS charge
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT (3 - bit_count(grouping(o_orderpriority, order_year, order_month)))::INT AS level,
       o_orderpriority, order_year, order_month, count(*) AS line_count, count(*) - count(charge) AS uncharged_lines,
       coalesce(sum(price), 0) AS gross, coalesce(sum(charge), 0) AS charged
FROM lines
GROUP BY ROLLUP (o_orderpriority, order_year, order_month)
"""

ORDER_RECONCILIATION = """
WITH lines AS (
    SELECT l_orderkey,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(20, 2))
               * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(4, 2)))
               * (1 + try_cast(l_tax::VARCHAR AS DECIMAL(4, 2))) AS charge
    FROM lineitem)
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_custkey, count(l_orderkey) AS line_count,
       try_cast(o_totalprice::VARCHAR AS DECIMAL(20, 2)) AS stated, sum(charge) AS charged,
       stated - charged AS difference,
       CASE WHEN o_orderkey IS NULL THEN 'no_order'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN stated IS NULL OR count(charge) < line_count THEN 'unpriced'
            WHEN abs(difference) <= line_count * 0.01 THEN 'balanced'
            WHEN difference > 0 THEN 'overstated'
            ELSE 'understated' END AS status
FROM orders FULL JOIN lines ON o_orderkey = l_orderkey
GROUP BY o_orderkey, l_orderkey, o_custkey, o_totalprice
"""
