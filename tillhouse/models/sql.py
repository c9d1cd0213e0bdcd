"""What the model queries return, stated in plain DuckDB SQL over the raw tables. The tests compare the two."""

from tillhouse.bronze.sql import (
    CUSTOMER_FIELDS,
    LINE_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    latest,
    build_upsert_sql,
)

BRONZE_ONLY = """
customer_versions AS (SELECT * EXCLUDE (_operation) FROM bronze_customers),
order_versions AS (FROM bronze_orders),
line_versions AS (FROM bronze_order_items),
product_versions AS (FROM bronze_products)"""

BRONZE_AND_FEEDS = """
customer_versions AS (SELECT * EXCLUDE (_operation) FROM bronze_customers UNION ALL FROM customer_feed),
order_versions AS (FROM bronze_orders UNION ALL FROM order_feed),
line_versions AS (FROM bronze_order_items UNION ALL FROM order_item_feed),
product_versions AS (FROM bronze_products UNION ALL FROM product_feed)"""

COUNTRY_LIST = "('US', 'CA', 'MX', 'BR', 'UK', 'DE', 'FR', 'JP', 'AU')"
STATUS_LIST = "('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'COMPLETED', 'CANCELLED', 'RETURNED')"


def customer_status_sql(days: str) -> str:
    return f"CASE WHEN {days} <= 30 THEN 'Active' WHEN {days} <= 90 THEN 'At Risk' ELSE 'Inactive' END"


def rounded_division_sql(dividend: str, divisor: str, places: int) -> str:
    """Division with halves away from zero, in whole numbers because DuckDB divides decimals as floats."""
    top = f"({dividend} * 100)::HUGEINT * {10**places}"
    bottom = f"nullif(({divisor} * 100::BIGINT)::HUGEINT, 0)"
    units = f"(2 * abs({top}) + abs({bottom})) // (2 * abs({bottom}))"
    return f"sign({top}) * sign({bottom}) * ({units}) * {10**-places:.4f}"


DISCOUNT_RATE = (
    f"({rounded_division_sql('discount_amount', 'order_amount', 4)})::DECIMAL(15, 4)"
)

CUSTOMER_HISTORY = """
row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS customer_order_sequence,
(sum(order_amount) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST))::DECIMAL(20, 2)
    AS customer_cumulative_spend"""


def build_model_ctes(versions: str = BRONZE_ONLY, day: str = "2026-01-01") -> str:
    """A WITH clause that defines all eleven models, as the run of ``day`` builds them from the given versions."""
    now = f"TIMESTAMP '{day} 02:00:00'"
    return f"""
WITH {versions},
latest_customers AS {latest("customer_versions", "customer_id", CUSTOMER_FIELDS)},
latest_orders AS {latest("order_versions", "order_id", ORDER_FIELDS)},
latest_lines AS {latest("line_versions", "order_id, item_sequence", LINE_FIELDS)},
latest_products AS {latest("product_versions", "product_id", PRODUCT_FIELDS)},
stg_customers AS (
    SELECT customer_id, trim(COLUMNS('_name$'), ' '), lower(trim(email, ' ')) AS email,
           array_to_string(regexp_extract_all(phone, '[0-9+]'), '') AS phone, country,
           _loaded_at::DATE AS load_date, _updated_at::DATE AS update_date, {now} AS built_at
    FROM latest_customers
    WHERE (first_name || last_name || email) IS NOT NULL AND country IN {COUNTRY_LIST}
),
stg_orders AS (
    SELECT order_id, {ORDER_FIELDS}, {now} AS built_at
    FROM latest_orders SEMI JOIN stg_customers USING (customer_id)
    WHERE status != 'CANCELLED' AND status != 'RETURNED' AND order_amount > 0
),
stg_order_items AS (SELECT order_id, item_sequence, {LINE_FIELDS}, {now} AS built_at FROM latest_lines),
stg_products AS (
    SELECT product_id, {PRODUCT_FIELDS}, _updated_at::DATE AS update_date, {now} AS built_at FROM latest_products
),
int_customer_orders_summary AS (
    SELECT customer_id, first_name, last_name, email, country,
           coalesce(COLUMNS('^(total|distinct|avg|max|min)_'), 0::TINYINT),
           coalesce(last_day::TIMESTAMP, {now}) AS last_order_date,
           (DATE '{day}' - last_day)::INT AS days_since_last_order,
           {customer_status_sql("days_since_last_order")} AS customer_status, {now} AS metric_calculated_at
    FROM stg_customers LEFT JOIN (
        SELECT customer_id, count(*) AS total_orders, count(DISTINCT order_date) AS distinct_order_days,
               sum(order_amount)::DECIMAL(20, 2) AS total_spent, avg(order_amount) AS avg_order_value,
               max(order_amount) AS max_order_value, min(order_amount) AS min_order_value,
               sum(item_count)::BIGINT AS total_items_ordered, avg(item_count) AS avg_items_per_order,
               max(order_date) AS last_day
        FROM stg_orders GROUP BY customer_id
    ) USING (customer_id)
),
int_product_performance AS (
    SELECT product_id, product_name, category, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
           revenue::DOUBLE / nullif(units, 0) AS avg_unit_revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM stg_products LEFT JOIN (stg_order_items JOIN stg_orders USING (order_id)) USING (product_id)
    GROUP BY product_id, product_name, category
),
dim_customers AS (SELECT * EXCLUDE (load_date, update_date) FROM stg_customers),
dim_products AS (SELECT * EXCLUDE (update_date) FROM stg_products),
dim_date AS (
    SELECT date_day, year(date_day)::INT AS calendar_year, quarter(date_day)::INT AS calendar_quarter,
           month(date_day)::INT AS calendar_month, (dayofweek(date_day) + 1)::INT AS day_of_week,
           date_trunc('week', date_day)::DATE AS week_start, isodow(date_day) >= 6 AS is_weekend
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date_day
        FROM stg_orders
    )
),
baskets AS (
    SELECT order_id, count(DISTINCT p.product_id) AS distinct_products,
           coalesce(list(product_name ORDER BY product_name) FILTER (product_name IS NOT NULL), []) AS product_names,
           coalesce(list(category ORDER BY category) FILTER (category IS NOT NULL), []) AS product_categories
    FROM stg_order_items l LEFT JOIN dim_products p ON l.product_id = p.product_id
    GROUP BY order_id
),
fct_orders AS (
    SELECT order_id, customer_id, first_name, last_name, email, country AS customer_country, order_date,
           calendar_year AS order_year, calendar_month AS order_month, calendar_quarter AS order_quarter,
           day_of_week AS order_day_of_week, order_amount AS gross_order_amount, tax_amount, shipping_cost,
           discount_amount, (order_amount - discount_amount)::DECIMAL(12, 2) AS net_order_amount,
           (net_order_amount + tax_amount + shipping_cost)::DECIMAL(12, 2) AS total_order_value,
           item_count, baskets.* EXCLUDE (order_id), status, (status = 'COMPLETED')::INT AS is_completed_flag,
           ({rounded_division_sql("order_amount", "item_count", 2)})::DECIMAL(10, 2) AS avg_item_price,
           {DISCOUNT_RATE} AS discount_rate, {CUSTOMER_HISTORY},
           {now} AS built_at, '{day} 02:00:00' AS run_started_at
    FROM stg_orders JOIN dim_customers USING (customer_id)
    LEFT JOIN baskets USING (order_id) LEFT JOIN dim_date ON date_day = order_date
),
fct_order_items AS (
    SELECT l.* EXCLUDE (built_at), customer_id, order_date, status, product_name, category, subcategory, l.built_at
    FROM stg_order_items l JOIN stg_orders USING (order_id) LEFT JOIN dim_products USING (product_id)
)"""


MODEL_CTES = build_model_ctes()

STG_CUSTOMERS = f"{MODEL_CTES} SELECT * FROM stg_customers"
STG_ORDERS = f"{MODEL_CTES} SELECT * FROM stg_orders"
STG_ORDER_ITEMS = f"{MODEL_CTES} SELECT * FROM stg_order_items"
STG_PRODUCTS = f"{MODEL_CTES} SELECT * FROM stg_products"
INT_CUSTOMER_ORDERS_SUMMARY = f"{MODEL_CTES} SELECT * FROM int_customer_orders_summary"
INT_PRODUCT_PERFORMANCE = f"{MODEL_CTES} SELECT * FROM int_product_performance"
DIM_CUSTOMERS = f"{MODEL_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS = f"{MODEL_CTES} SELECT * FROM dim_products"
DIM_DATE = f"{MODEL_CTES} SELECT * FROM dim_date"
FCT_ORDERS = f"{MODEL_CTES} SELECT * FROM fct_orders"
FCT_ORDER_ITEMS = f"{MODEL_CTES} SELECT * FROM fct_order_items"

FCT_ORDERS_COMPLETED = f"""{MODEL_CTES}
SELECT order_id, customer_id, first_name, customer_country AS country, order_date, order_year, order_month,
       order_amount AS gross_amount, discount_amount, net_order_amount AS net_amount,
       (tax_amount + shipping_cost)::DECIMAL(12, 2) AS fees, total_order_value AS total_value, discount_rate,
       {CUSTOMER_HISTORY}, built_at
FROM (SELECT *, gross_order_amount AS order_amount FROM fct_orders WHERE is_completed_flag = 1)
"""

CUSTOMER_SUMMARY_BUYERS = f"""{MODEL_CTES}
SELECT customer_id, email, country, total_orders, total_spent, avg_order_value,
       DATE '2026-01-01' - days_since_last_order AS last_order_date, days_since_last_order, customer_status
FROM int_customer_orders_summary WHERE total_orders > 0
"""

FANOUT_SAFE_TOTALS = f"""{MODEL_CTES}
SELECT customer_id, total_orders AS order_count, count(item_sequence) AS line_count, total_spent,
       count(order_id) AS inflated_order_count, coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS inflated_spent
FROM int_customer_orders_summary LEFT JOIN stg_orders USING (customer_id) LEFT JOIN stg_order_items USING (order_id)
GROUP BY ALL
"""


def _scd1_sql(bronze: str, feed: str, key: str, fields: str) -> str:
    stored = f"(SELECT {key}, {fields}, _loaded_at, _updated_at FROM {bronze})"
    differs = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in fields.split(", ")
    )
    return f"""
SELECT {key}, new.* EXCLUDE ({key}, _loaded_at),
       CASE WHEN old._updated_at IS NULL THEN 'INSERT' WHEN {differs} THEN 'UPDATE' ELSE 'NONE' END AS change
FROM ({build_upsert_sql(stored, feed, key, fields)}) new LEFT JOIN {latest(stored, key, fields)} old USING ({key})
"""


DIM_CUSTOMERS_SCD1 = _scd1_sql(
    "bronze_customers", "customer_feed", "customer_id", CUSTOMER_FIELDS
)

DIM_PRODUCTS_SCD1 = _scd1_sql(
    "bronze_products", "product_feed", "product_id", PRODUCT_FIELDS
)


def validity_periods_sql(versions: str, key: str, fields: str) -> str:
    """A subquery for each key's versions with their validity."""
    return f"""(
    SELECT {key}, {fields}, _updated_at AS valid_from,
           lead(_updated_at) OVER (PARTITION BY {key} ORDER BY _updated_at) AS valid_to, valid_to IS NULL AS is_current
    FROM {latest(versions, f"{key}, _updated_at", fields)}
)"""


CUSTOMER_PERIODS = validity_periods_sql(
    "customer_versions", "customer_id", CUSTOMER_FIELDS
)

SNAPSHOT_CUSTOMERS = f"WITH {BRONZE_AND_FEEDS} SELECT * FROM {CUSTOMER_PERIODS}"

SNAPSHOT_PRODUCTS = f"WITH {BRONZE_AND_FEEDS} SELECT * FROM {validity_periods_sql('product_versions', 'product_id', PRODUCT_FIELDS)}"

CUSTOMER_CHANGE_AUDIT = f"""
WITH {BRONZE_AND_FEEDS},
cells AS (
    FROM {CUSTOMER_PERIODS} UNPIVOT INCLUDE NULLS (value FOR attribute IN ({CUSTOMER_FIELDS}))
)
SELECT later.customer_id, later.valid_from AS changed_at, later.attribute,
       earlier.value AS old_value, later.value AS new_value
FROM cells earlier JOIN cells later
  ON (earlier.customer_id, earlier.attribute) = (later.customer_id, later.attribute)
 AND earlier.valid_to = later.valid_from
WHERE earlier.value IS DISTINCT FROM later.value
"""
