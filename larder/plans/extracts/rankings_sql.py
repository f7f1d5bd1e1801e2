"""DuckDB reference queries for the ranking extracts."""

NUMBERED_ORDERS = """
SELECT o_custkey, o_orderkey,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS order_number
FROM orders
"""

LARGEST_ORDERS_PER_CUSTOMER = """
SELECT o_custkey, o_orderkey, o_totalprice,
       (row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS FIRST, o_orderkey))::INT
           AS position
FROM orders
QUALIFY position <= 3
"""

ONE_SPELLING_PER_TOWN = """
SELECT DISTINCT ON (customer_id, lower(trim(customer_city, ' ')), upper(customer_state)) *
FROM customer_address
ORDER BY customer_city, customer_state
"""

BEST_PRICE_PER_PART = """
SELECT DISTINCT ON (l_partkey) l_partkey, l_orderkey, l_extendedprice / nullif(l_quantity, 0) AS unit_price
FROM lineitem
ORDER BY unit_price NULLS LAST, l_orderkey
"""

USUAL_PRIORITY = """
SELECT DISTINCT ON (o_custkey) o_custkey, o_orderpriority, count(*) AS order_count
FROM orders
GROUP BY o_custkey, o_orderpriority
ORDER BY order_count DESC, o_orderpriority NULLS LAST
"""

CUSTOMERS_BY_EMAIL = (
    "SELECT * FROM customer_data ORDER BY email NULLS LAST, customer_id"
)

CUSTOMERS_BY_NAME = "SELECT * FROM customer_data ORDER BY last_name NULLS LAST, first_name NULLS LAST, customer_id"

ORDERS_NEWEST_FIRST = """
SELECT o_orderkey, o_custkey, o_orderdate FROM orders ORDER BY o_orderdate DESC NULLS FIRST, o_orderkey
"""

NEWEST_ORDERS = f"{ORDERS_NEWEST_FIRST} LIMIT 100"
