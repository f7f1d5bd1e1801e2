"""DuckDB reference queries for the order reports."""

SEGMENT_ORDERS = """
SELECT o_orderkey, o_custkey, o_orderdate::DATE AS o_orderdate, o_totalprice
FROM orders
WHERE o_orderpriority = '1-URGENT'
  AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'AUTOMOBILE')
"""

TOP_LINE_ITEMS = f"""
SELECT o_custkey, (row_number() OVER by_price)::INT AS price_rank,
       l_orderkey, l_partkey, l_quantity, l_extendedprice, o_orderdate
FROM lineitem JOIN ({SEGMENT_ORDERS}) ON l_orderkey = o_orderkey
WINDOW by_price AS (
    PARTITION BY o_custkey ORDER BY l_extendedprice DESC NULLS FIRST, l_orderkey, l_partkey, l_quantity)
QUALIFY price_rank <= 3
"""

# Cast via VARCHAR to round the price's decimal representation; its binary value can be slightly lower.
PRICE_IN_CENTS = "try_cast(l_extendedprice::VARCHAR AS DECIMAL(28, 2))"

ORDER_SUMMARY = f"""
SELECT o_custkey, max(o_orderdate) AS last_order_date,
       string_agg(l_orderkey::VARCHAR, ', ' ORDER BY price_rank) AS order_numbers,
       sum({PRICE_IN_CENTS})::DOUBLE AS total_spent
FROM ({TOP_LINE_ITEMS})
GROUP BY o_custkey
"""

RANKS_TO_COLUMNS = f"""
SELECT o_custkey,
       items[1].part AS part_1_key, items[1].units AS part_1_quantity, items[1].price AS part_1_total_spent,
       items[2].part AS part_2_key, items[2].units AS part_2_quantity, items[2].price AS part_2_total_spent,
       items[3].part AS part_3_key, items[3].units AS part_3_quantity, items[3].price AS part_3_total_spent
FROM (
    SELECT o_custkey,
           list(struct_pack(part := l_partkey, units := l_quantity, price := l_extendedprice)
                ORDER BY price_rank) AS items
    FROM ({TOP_LINE_ITEMS})
    GROUP BY o_custkey)
WHERE len(items) = 3
"""

TOP_URGENT_PARTS = f"""
SELECT * FROM ({ORDER_SUMMARY}) JOIN ({RANKS_TO_COLUMNS}) USING (o_custkey)
ORDER BY last_order_date DESC NULLS FIRST, o_custkey
LIMIT 100
"""

TOP_PARTS_BY_SPEND = f"""
WITH spend AS (
    SELECT o_custkey, l_partkey, sum({PRICE_IN_CENTS}) AS spent, sum(l_quantity) AS quantity,
           count(DISTINCT l_orderkey) AS order_count
    FROM lineitem JOIN ({SEGMENT_ORDERS}) ON l_orderkey = o_orderkey
    WHERE l_partkey IS NOT NULL AND isfinite(l_extendedprice)
    GROUP BY ALL)
SELECT o_custkey, (row_number() OVER (PARTITION BY o_custkey ORDER BY spent DESC, l_partkey))::INT AS position,
       l_partkey, p_name, spent::DOUBLE AS total_spent, quantity, order_count
FROM spend LEFT JOIN part ON l_partkey = p_partkey
QUALIFY position <= 3
"""

SEGMENT_PRIORITY_SPEND = f"""
WITH items AS (
    SELECT c_mktsegment, o_orderpriority, c_custkey, {PRICE_IN_CENTS} AS price,
           row_number() OVER (PARTITION BY c_custkey, o_orderpriority ORDER BY l_extendedprice DESC) AS place
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    WHERE price IS NOT NULL)
SELECT c_mktsegment, o_orderpriority, count(DISTINCT c_custkey) AS customer_count,
       sum(price)::DOUBLE AS total_spent, (sum(price) FILTER (place <= 3))::DOUBLE AS top_three_spent,
       top_three_spent / nullif(total_spent, 0) AS top_three_share
FROM items
GROUP BY c_mktsegment, o_orderpriority
"""
