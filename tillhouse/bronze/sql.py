"""What the bronze queries return, stated in plain DuckDB SQL over the raw tables. The tests compare the two."""

CUSTOMER_FIELDS = "first_name, last_name, email, phone, country"
ORDER_FIELDS = "customer_id, order_date, order_amount, tax_amount, shipping_cost, discount_amount, item_count, status"
LINE_FIELDS = "product_id, quantity, unit_price, line_total"
PRODUCT_FIELDS = "product_name, category, subcategory, unit_price"


def latest(source: str, keys: str, fields: str) -> str:
    """A subquery for each non-null key's latest row."""
    filled = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    ties = ", ".join(f"{field} DESC NULLS LAST" for field in fields.split(", "))
    return f"""(
    SELECT * FROM {source} WHERE {filled}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _updated_at DESC, _loaded_at, {ties}) = 1
)"""


def build_upsert_sql(target: str, source: str, keys: str, fields: str) -> str:
    """Whole rows of the source replace those of the target when strictly later."""
    return f"""
SELECT * EXCLUDE (side) FROM (
    SELECT *, 1 AS side FROM {latest(target, keys, fields)}
    UNION ALL
    SELECT *, 2 FROM {latest(source, keys, fields)}
)
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _updated_at DESC, side) = 1
"""


BRONZE_CUSTOMERS_CREATE = f"""
SELECT customer_id, {CUSTOMER_FIELDS}, TIMESTAMP '2026-02-01 02:00:00' AS _loaded_at,
       TIMESTAMP '2026-02-01 02:00:00' AS _updated_at, 'INSERT' AS _operation
FROM {latest("customer_feed", "customer_id", CUSTOMER_FIELDS)}
"""

BRONZE_CUSTOMERS_UPSERT = f"""
WITH target AS {latest("bronze_customers", "customer_id", CUSTOMER_FIELDS + ", _operation")},
source AS {latest("customer_feed", "customer_id", CUSTOMER_FIELDS)},
written AS (
    SELECT s.* REPLACE (coalesce(t._loaded_at, TIMESTAMP '2026-02-01 02:00:00') AS _loaded_at),
           IF(t.customer_id IS NULL, 'INSERT', 'UPDATE') AS _operation
    FROM source s LEFT JOIN target t ON s.customer_id = t.customer_id
    WHERE t.customer_id IS NULL OR s._updated_at > t._updated_at
)
SELECT * FROM written
UNION ALL
SELECT * FROM target ANTI JOIN written USING (customer_id)
"""

BRONZE_ORDERS_UPSERT = build_upsert_sql(
    "bronze_orders", "order_feed", "order_id", ORDER_FIELDS
)

BRONZE_ORDER_ITEMS_UPSERT = build_upsert_sql(
    "bronze_order_items", "order_item_feed", "order_id, item_sequence", LINE_FIELDS
)

BRONZE_PRODUCTS_UPSERT = build_upsert_sql(
    "bronze_products", "product_feed", "product_id", PRODUCT_FIELDS
)

LATEST_ORDERS = f"""
SELECT * FROM {latest("bronze_orders", "order_id", ORDER_FIELDS)}
JOIN (SELECT order_id, count(*) AS source_rows FROM bronze_orders GROUP BY ALL) USING (order_id)
"""

BRONZE_ARCHIVE = """
SELECT table_name, IF(_loaded_at < TIMESTAMP '2025-10-03', 'archive', 'hot') AS tier,
       date_trunc('month', _loaded_at)::DATE AS load_month, count(*) AS row_count,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM (
    SELECT 'bronze_customers' AS table_name, _loaded_at FROM bronze_customers
    UNION ALL SELECT 'bronze_orders', _loaded_at FROM bronze_orders
    UNION ALL SELECT 'bronze_order_items', _loaded_at FROM bronze_order_items
    UNION ALL SELECT 'bronze_products', _loaded_at FROM bronze_products
)
GROUP BY ALL
"""
