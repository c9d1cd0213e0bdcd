"""Reference DuckDB SQL over the complete feeds. Tests compare its results with those of the streaming queries."""

from tillhouse.models.sql import (
    BRONZE_AND_FEEDS,
    STATUS_LIST,
    MODEL_CTES,
    customer_status_sql,
    build_model_ctes,
)
from tillhouse.sources.sql import CAMPAIGN_LOAD

STREAM_CAMPAIGN_INGEST = CAMPAIGN_LOAD

STREAM_ORDER_DEDUP = """
SELECT DISTINCT * EXCLUDE (_loaded_at) FROM order_feed
WHERE order_id IS NOT NULL AND _loaded_at <= _updated_at + INTERVAL 24 HOUR
"""

STREAM_ORDER_VALIDATION = f"""{MODEL_CTES},
judged AS (
    SELECT *, [reason FOR reason IN [
        IF(order_id IS NULL, 'order_id', NULL),
        IF(built_at IS NULL, 'customer', NULL),
        IF(order_date <= _loaded_at::DATE, NULL, 'order_date'),
        IF(order_amount BETWEEN 0.01 AND 100000, NULL, 'amount'),
        IF(status NOT IN {STATUS_LIST}, 'status', NULL)
    ] IF reason IS NOT NULL] AS reasons
    FROM order_feed LEFT JOIN dim_customers USING (customer_id)
)
SELECT order_id, customer_id, order_date, order_amount, status, _updated_at, country AS customer_country,
       IF(len(reasons) = 0, 'accepted', 'quarantined') AS route, reasons
FROM judged
"""

WITH_LIVE_ORDERS = f"""{build_model_ctes(BRONZE_AND_FEEDS)},
live_orders AS (FROM latest_orders WHERE order_amount > 0 AND status != 'CANCELLED' AND status != 'RETURNED')"""

STREAM_DAILY_REVENUE = f"""{WITH_LIVE_ORDERS}
SELECT order_date, count(*) AS order_count,
       coalesce(sum(order_amount - discount_amount + tax_amount + shipping_cost), 0)::DECIMAL(20, 2) AS revenue
FROM live_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""

STREAM_CUSTOMER_SUMMARY = f"""{WITH_LIVE_ORDERS}
SELECT customer_id, count(*) AS total_orders, sum(order_amount)::DECIMAL(20, 2) AS total_spent,
       max(order_amount) AS max_order_value, max(order_date) AS last_order_date,
       {customer_status_sql("DATE '2026-02-01' - max(order_date)")} AS customer_status
FROM live_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_ORDER_LINE_JOIN = """
SELECT DISTINCT order_id, item_sequence, customer_id, order_date, product_id, quantity, line_total,
       o._loaded_at AS order_loaded_at, l._loaded_at AS line_loaded_at
FROM order_feed o JOIN order_item_feed l USING (order_id)
WHERE status = 'PENDING' AND item_sequence IS NOT NULL
  AND l._loaded_at BETWEEN o._loaded_at - INTERVAL 24 HOUR AND o._loaded_at + INTERVAL 24 HOUR
"""

STREAM_FEED_MONITOR = f"""
SELECT time_bucket(INTERVAL 6 HOUR, _loaded_at) - to_hours(back) AS window_start, count(*) AS row_count,
       count(*) FILTER (_loaded_at > _updated_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_amount IS NULL
                        OR order_amount <= 0 OR changes.status NOT IN {STATUS_LIST}) AS bad_rows,
       max(_updated_at) AS newest_update,
       CASE WHEN bad_rows = 0 THEN 'pass' WHEN bad_rows > 10 THEN 'error' ELSE 'warn' END AS status
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM order_feed) changes
GROUP BY window_start
"""
