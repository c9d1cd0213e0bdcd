"""What the build and nightly queries return, stated in plain DuckDB SQL. The tests compare the two."""

from tillhouse.bronze.sql import (
    BRONZE_CUSTOMERS_UPSERT,
    CUSTOMER_FIELDS,
    LINE_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    build_upsert_sql,
)
from tillhouse.models.sql import (
    BRONZE_AND_FEEDS,
    BRONZE_ONLY,
    DISCOUNT_RATE,
    SNAPSHOT_CUSTOMERS,
    STG_CUSTOMERS,
    MODEL_CTES,
    build_model_ctes,
)
from tillhouse.sources.sql import CAMPAIGN_CTES

UPDATED_MODEL_CTES = build_model_ctes(BRONZE_AND_FEEDS, "2026-02-01")


def control_totals_sql(layer: str, prefix: str = "", **amounts: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
                   sum({amount})::DECIMAL(20, 2) AS amount_total FROM {prefix}{name}"""
        for name, amount in amounts.items()
    )


MODEL_TOTALS = f"""
{control_totals_sql("staging", stg_customers="NULL", stg_orders="order_amount", stg_order_items="line_total", stg_products="NULL")}
UNION ALL {control_totals_sql("intermediate", int_customer_orders_summary="total_spent", int_product_performance="revenue")}
UNION ALL {control_totals_sql("marts", dim_customers="NULL", dim_products="NULL", dim_date="NULL")}
UNION ALL {control_totals_sql("marts", fct_orders="total_order_value", fct_order_items="line_total")}
"""

FULL_REFRESH_BUILD = f"{MODEL_CTES} {MODEL_TOTALS}"

DAILY_RUN_RESTART = f"{UPDATED_MODEL_CTES} {MODEL_TOTALS} UNION ALL {control_totals_sql('landing', order_feed='order_amount')}"

LANDED_AND_MERGED = f"""
landed_customer_feed AS (FROM customer_feed WHERE _updated_at > TIMESTAMP '2026-01-01'),
landed_order_feed AS (FROM order_feed WHERE _updated_at > TIMESTAMP '2026-01-01'),
landed_order_item_feed AS (FROM order_item_feed WHERE _updated_at > TIMESTAMP '2026-01-01'),
landed_product_feed AS (FROM product_feed WHERE _updated_at > TIMESTAMP '2026-01-01'),
untagged_customers AS (SELECT * EXCLUDE (_operation) FROM bronze_customers),
merged_bronze_customers AS ({build_upsert_sql("untagged_customers", "landed_customer_feed", "customer_id", CUSTOMER_FIELDS)}),
merged_bronze_orders AS ({build_upsert_sql("bronze_orders", "landed_order_feed", "order_id", ORDER_FIELDS)}),
merged_bronze_order_items AS (
    {build_upsert_sql("bronze_order_items", "landed_order_item_feed", "order_id, item_sequence", LINE_FIELDS)}
),
merged_bronze_products AS ({build_upsert_sql("bronze_products", "landed_product_feed", "product_id", PRODUCT_FIELDS)}),
customer_versions AS (FROM merged_bronze_customers),
order_versions AS (FROM merged_bronze_orders),
line_versions AS (FROM merged_bronze_order_items),
product_versions AS (FROM merged_bronze_products)"""

DAILY_RUN = f"""
{build_model_ctes(LANDED_AND_MERGED, "2026-02-01")}, {CAMPAIGN_CTES}
{MODEL_TOTALS}
UNION ALL {control_totals_sql("bronze", "merged_", bronze_customers="NULL", bronze_products="NULL")}
UNION ALL {control_totals_sql("bronze", "merged_", bronze_orders="order_amount", bronze_order_items="line_total")}
UNION ALL {control_totals_sql("landing", "landed_", customer_feed="NULL", product_feed="NULL")}
UNION ALL {control_totals_sql("landing", "landed_", order_feed="order_amount", order_item_feed="line_total")}
UNION ALL {control_totals_sql("landing", campaigns="amount")}
"""

BACKFILLED_VERSIONS = BRONZE_ONLY.replace(
    "FROM bronze_orders",
    "FROM bronze_orders UNION ALL FROM order_feed WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'",
)

BACKFILL_ORDERS_WINDOW = f"""{build_model_ctes(BACKFILLED_VERSIONS)}
SELECT order_id, customer_id, order_date, status, gross_order_amount, total_order_value, distinct_products,
       customer_order_sequence, customer_cumulative_spend
FROM fct_orders
"""

VERSIONS_FROM_WATERMARK = BRONZE_ONLY.replace(
    "SELECT * EXCLUDE (_operation) FROM bronze_customers",
    "FROM customer_feed WHERE coalesce(_updated_at >= (SELECT max(_updated_at) FROM bronze_customers), true)",
)

STG_CUSTOMERS_INCREMENTAL = f"""
SELECT * FROM (
    ({STG_CUSTOMERS}) UNION ALL ({build_model_ctes(VERSIONS_FROM_WATERMARK, "2026-02-01")} SELECT * FROM stg_customers)
)
QUALIFY built_at = max(built_at) OVER (PARTITION BY customer_id)
"""

DIFFERING_CUSTOMER_COLUMNS = ", ".join(
    f"IF(kept.{name} IS DISTINCT FROM rebuilt.{name}, '{name}', NULL)"
    for name in sorted([*CUSTOMER_FIELDS.split(", "), "load_date", "update_date"])
)

INCREMENTAL_DRIFT_AUDIT = f"""
SELECT customer_id,
       CASE WHEN kept.built_at IS NULL THEN 'missing' WHEN rebuilt.built_at IS NULL THEN 'extra' ELSE 'different' END
           AS drift,
       IF(drift = 'different', [name FOR name IN [{DIFFERING_CUSTOMER_COLUMNS}] IF name IS NOT NULL], [])
           AS differing_columns
FROM ({STG_CUSTOMERS_INCREMENTAL}) kept
FULL JOIN ({UPDATED_MODEL_CTES} SELECT * FROM stg_customers) rebuilt USING (customer_id)
WHERE drift != 'different' OR len(differing_columns) > 0
"""


def _incremental_model_sql(model: str, stamps: str = "built_at") -> str:
    """The updated model, in which only new and changed rows carry the second run's time."""
    return f"""
WITH earlier AS ({MODEL_CTES} SELECT * EXCLUDE ({stamps}) FROM {model}),
later AS ({UPDATED_MODEL_CTES} SELECT * EXCLUDE ({stamps}) FROM {model})
SELECT *, TIMESTAMP '2026-01-01 02:00:00' AS built_at FROM (FROM later INTERSECT FROM earlier)
UNION ALL
SELECT *, TIMESTAMP '2026-02-01 02:00:00' FROM (FROM later EXCEPT FROM earlier)
"""


STG_ORDERS_INCREMENTAL = _incremental_model_sql("stg_orders")

STG_ORDER_ITEMS_INCREMENTAL = _incremental_model_sql("stg_order_items")

STG_PRODUCTS_INCREMENTAL = _incremental_model_sql("stg_products")

FCT_ORDER_ITEMS_INCREMENTAL = _incremental_model_sql("fct_order_items")

FCT_ORDERS_INCREMENTAL = f"""
SELECT *, built_at::VARCHAR AS run_started_at FROM ({_incremental_model_sql("fct_orders", "built_at, run_started_at")})
"""

CUSTOMER_SUMMARY_INCREMENTAL = f"""
WITH customers_before AS ({MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_customers),
customers_after AS ({UPDATED_MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_customers),
orders_before AS ({MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_orders),
orders_after AS ({UPDATED_MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_orders),
touched AS (
    SELECT customer_id FROM (FROM customers_after EXCEPT FROM customers_before)
    UNION SELECT customer_id FROM (FROM orders_after EXCEPT FROM orders_before)
    UNION SELECT customer_id FROM (FROM orders_before EXCEPT FROM orders_after)
)
SELECT * REPLACE (
    IF(customer_id IN (FROM touched), metric_calculated_at, TIMESTAMP '2026-01-01 02:00:00') AS metric_calculated_at
)
FROM ({UPDATED_MODEL_CTES} SELECT * FROM int_customer_orders_summary)
"""

LATE_DIMENSION_REPAIR = f"""
WITH stale AS ({MODEL_CTES} SELECT * FROM dim_customers), fact AS ({UPDATED_MODEL_CTES} SELECT * FROM fct_orders)
SELECT order_id, customer_id, stale.built_at IS NULL AS was_orphan, stale.email AS stale_email,
       stale.country AS stale_country, fact.email, customer_country,
       (SELECT count(DISTINCT customer_id) FROM fact ANTI JOIN stale USING (customer_id)) AS orphans_before,
       0::BIGINT AS orphans_after
FROM fact LEFT JOIN stale USING (customer_id)
"""

FULLY_MERGED = LANDED_AND_MERGED.replace(
    " WHERE _updated_at > TIMESTAMP '2026-01-01'", ""
)

TOTALS_PER_TIER = " UNION ALL ".join(
    f"""SELECT '{name}', '{tier}', count(*), sum({amount})::DECIMAL(20, 2)
        FROM {rows} WHERE _loaded_at {side} TIMESTAMP '2025-11-03'"""
    for tier, side in (("hot", ">="), ("archive", "<"))
    for name, rows, amount in (
        ("bronze_customers", f"({BRONZE_CUSTOMERS_UPSERT})", "NULL"),
        ("bronze_orders", "merged_bronze_orders", "order_amount"),
        ("bronze_order_items", "merged_bronze_order_items", "line_total"),
        ("bronze_products", "merged_bronze_products", "NULL"),
    )
)

WAREHOUSE_TAKEOVER = f"""
{build_model_ctes(FULLY_MERGED, "2026-02-01")}, snapshot_customers AS ({SNAPSHOT_CUSTOMERS})
{MODEL_TOTALS} UNION ALL {TOTALS_PER_TIER} UNION ALL {control_totals_sql("snapshot", snapshot_customers="NULL")}
"""


def _range_status_sql(value: str, least: str, most: str) -> str:
    return f"CASE WHEN {value} < {least} THEN 'low' WHEN {value} > {most} THEN 'high' ELSE 'ok' END"


RUN_SETTINGS_IMPACT = f"""{MODEL_CTES}
SELECT *, count(*) AS row_count FROM (
    SELECT 'extract' AS subject, IF(_updated_at > TIMESTAMP '2026-01-01', 'taken', 'skipped') AS default_outcome,
           IF(_updated_at > TIMESTAMP '2025-12-01', 'taken', 'skipped') AS given_outcome
    FROM customer_feed
    UNION ALL
    SELECT 'customer_status', customer_status,
           IF(days_since_last_order <= 14, 'Active', IF(days_since_last_order <= 60, 'At Risk', 'Inactive'))
    FROM int_customer_orders_summary
    UNION ALL
    SELECT 'order_amount', {_range_status_sql("order_amount", "0.01", "100000")}, {_range_status_sql("order_amount", "5", "1000")}
    FROM latest_orders
    UNION ALL
    SELECT 'discount_rate', {_range_status_sql(DISCOUNT_RATE, "0", "1")}, {_range_status_sql(DISCOUNT_RATE, "0", "0.2")} FROM latest_orders
)
GROUP BY ALL
"""
