"""DuckDB reference SQL for the streaming supplier assignments after all addresses have been processed."""

from larder.plans.suppliers_sql import NEAREST_SUPPLIER

SUPPLIER_ASSIGNMENT = (
    f"SELECT customer_id, supplier_id, distance_km FROM ({NEAREST_SUPPLIER})"
)
