"""DuckDB reference query for the warehouse migration's control totals."""

from larder.plans.orders_sql import TOP_URGENT_PARTS
from larder.plans.publishing import CAMPAIGN_INPUTS
from larder.plans.publishing_sql import PUBLISH_REPORTS
from larder.plans.sessions_sql import DAILY_SESSION_REPORT

_UNCONVERTED_TABLES = (*CAMPAIGN_INPUTS, "supplier_info", "website_activity")


def _decimal_cast_sql(column: str) -> str:
    return f"try_cast({column}::VARCHAR AS DECIMAL(12, 2))"


def _control_totals_sql(
    table_name: str,
    source: str,
    amount_cols: tuple[str, ...] = (),
    day: str = "NULL",
    converted: bool = True,
) -> str:
    nulled_counts = [
        f"count({column}) - count({_decimal_cast_sql(column)})"
        for column in amount_cols
        if converted
    ]
    amount_expr = (
        "NULL::INT"
        if not amount_cols
        else (
            _decimal_cast_sql(amount_cols[0])
            if converted
            else f"{amount_cols[0]}::DECIMAL(18, 2)"
        )
    )
    return f"""
SELECT '{table_name}' AS table_name, count(*) AS row_count, ({" + ".join(["0", *nulled_counts])})::BIGINT AS nulled_values,
       (100 * sum({amount_expr}))::BIGINT AS amount_cents, max({day}::DATE) AS last_date
FROM {source}"""


_FROM_CONVERTED_ITEMS = f"""(
WITH converted AS (
    SELECT * REPLACE ({_decimal_cast_sql("l_quantity")} AS l_quantity, {_decimal_cast_sql("l_extendedprice")} AS l_extendedprice)
    FROM lineitem)
{TOP_URGENT_PARTS.replace("FROM lineitem", "FROM converted")})"""

CONTROL_TOTALS = "\nUNION ALL".join(
    [
        *[_control_totals_sql(name, name) for name in _UNCONVERTED_TABLES],
        _control_totals_sql("customer", "customer", ("c_acctbal",)),
        _control_totals_sql("orders", "orders", ("o_totalprice",), "o_orderdate"),
        _control_totals_sql(
            "lineitem",
            "lineitem",
            ("l_extendedprice", "l_quantity", "l_discount", "l_tax"),
            "l_shipdate",
        ),
        _control_totals_sql(
            "daily_session_report", f"({DAILY_SESSION_REPORT})", day="event_day"
        ),
        _control_totals_sql(
            "top_urgent_parts",
            _FROM_CONVERTED_ITEMS,
            ("total_spent",),
            "last_order_date",
            converted=False,
        ),
        f"""
SELECT *, 0, NULL, NULL FROM ({PUBLISH_REPORTS}) WHERE report NOT IN ('daily_session_report', 'top_urgent_parts')""",
    ]
)
