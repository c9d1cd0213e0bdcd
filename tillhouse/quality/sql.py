"""What the quality queries return, stated in plain DuckDB SQL over the raw tables. The tests compare the two."""

from tillhouse.bronze.sql import ORDER_FIELDS
from tillhouse.models.sql import COUNTRY_LIST, DISCOUNT_RATE, STATUS_LIST, MODEL_CTES


def _tests(table: str, not_null: str, unique: str, **rules: dict[str, str]) -> str:
    """One counting query per test. ``rules`` maps a kind of test to its columns and what must hold of each."""
    counts = [
        *(
            (name, "not_null", f"FROM {table} WHERE {name} IS NULL")
            for name in not_null.split()
        ),
        *(
            (
                key,
                "unique",
                f"SELECT 1 FROM {table} GROUP BY {key} HAVING count({key}) > 1",
            )
            for key in unique.split()
        ),
        *(
            (
                name,
                test,
                f"FROM {table} WHERE {name} IS NOT NULL AND NOT ({name} {rule})",
            )
            for test, columns in rules.items()
            for name, rule in columns.items()
        ),
    ]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{test}' AS test, count(*) AS failures FROM ({rows})"
        for name, test, rows in counts
    )


def _test_status_sql(*tables: str) -> str:
    return f"""{MODEL_CTES}
SELECT *, CASE
    WHEN failures = 0 THEN 'pass'
    WHEN failures > IF(table_name = 'bronze_orders' AND test = 'expression', 1000, 10) THEN 'error'
    ELSE 'warn'
END AS status
FROM ({" UNION ALL ".join(tables)})
"""


IN_BRONZE_CUSTOMERS = (
    "IN (SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL)"
)

SOURCE_TESTS = _test_status_sql(
    _tests(
        "bronze_customers",
        not_null="customer_id first_name last_name email country _loaded_at",
        unique="customer_id email",
        accepted_values={"country": f"IN {COUNTRY_LIST}"},
    ),
    _tests(
        "bronze_orders",
        not_null="order_id customer_id order_date order_amount",
        unique="order_id",
        relationships={"customer_id": IN_BRONZE_CUSTOMERS},
        expression={"order_amount": "> 0"},
        accepted_values={"status": f"IN {STATUS_LIST}"},
    ),
)

SILVER_TESTS = _test_status_sql(
    _tests(
        "stg_customers",
        not_null="customer_id email country built_at",
        unique="customer_id email",
        expression={"email": "LIKE '%@%.%'"},
        accepted_values={"country": f"IN {COUNTRY_LIST}"},
    ),
    _tests(
        "stg_orders",
        not_null="order_id customer_id order_amount",
        unique="order_id",
        relationships={"customer_id": "IN (SELECT customer_id FROM stg_customers)"},
        expression={"order_amount": "> 0"},
        accepted_values={
            "status": "IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'COMPLETED')"
        },
    ),
    _tests(
        "int_customer_orders_summary",
        not_null="customer_id total_orders total_spent days_since_last_order",
        unique="customer_id",
        expression={
            "total_orders": ">= 0",
            "total_spent": ">= 0",
            "days_since_last_order": ">= 0",
        },
        accepted_values={"customer_status": "IN ('Active', 'At Risk', 'Inactive')"},
    ),
)

FACT_TESTS = _test_status_sql(
    _tests(
        "fct_orders",
        not_null="""order_id customer_id order_date gross_order_amount net_order_amount total_order_value
                    discount_rate customer_order_sequence customer_cumulative_spend""",
        unique="order_id",
        relationships={"customer_id": "IN (SELECT customer_id FROM dim_customers)"},
        accepted_values={"is_completed_flag": "IN (0, 1)"},
        expression={
            "order_date": "<= DATE '2026-01-01'",
            "gross_order_amount": "> 0",
            "total_order_value": ">= net_order_amount",
            "discount_rate": "BETWEEN 0 AND 1",
            "customer_order_sequence": ">= 1",
            "customer_cumulative_spend": ">= gross_order_amount",
        },
    )
)

DIMENSION_TESTS = _test_status_sql(
    _tests(
        "dim_customers",
        not_null="customer_id country",
        unique="customer_id email",
        accepted_values={"country": f"IN {COUNTRY_LIST}"},
    ),
    _tests(
        "dim_products",
        not_null="product_id product_name category unit_price",
        unique="product_id product_name",
        expression={"unit_price": "> 0"},
    ),
)

STORED_ORDER_FAILURES = f"""
SELECT * FROM (
    SELECT unnest([
        IF(order_id IS NULL, 'not_null_order_id', NULL),
        IF(customer_id IS NULL, 'not_null_customer_id', NULL),
        IF(order_date IS NULL, 'not_null_order_date', NULL),
        IF(order_amount IS NULL, 'not_null_order_amount', NULL),
        IF(count(order_id) OVER (PARTITION BY order_id) > 1, 'unique_order_id', NULL),
        IF(customer_id IS NOT NULL AND customer_id NOT {IN_BRONZE_CUSTOMERS}, 'relationships_customer_id', NULL),
        IF(order_amount <= 0, 'expression_order_amount', NULL),
        IF(status NOT IN {STATUS_LIST}, 'accepted_values_status', NULL)
    ]) AS check_name, order_id, customer_id, order_date, order_amount, status, _updated_at
    FROM bronze_orders
)
WHERE check_name IS NOT NULL
"""

ORDER_QUALITY_GATES = f"""{MODEL_CTES},
layered AS (
    SELECT 'bronze' AS layer, order_amount, order_date, customer_id FROM latest_orders
    UNION ALL SELECT 'gold', gross_order_amount, order_date, customer_id FROM fct_orders
    UNION ALL VALUES ('bronze', NULL, NULL, NULL), ('gold', NULL, NULL, NULL)
),
counted AS (
    SELECT layer, count(*) FILTER (order_amount < 0) AS negative_orders,
           count(*) FILTER (order_date > DATE '2026-01-01') AS future_orders,
           count(DISTINCT customer_id) FILTER (built_at IS NULL) AS orphaned_orders
    FROM layered LEFT JOIN dim_customers USING (customer_id) GROUP BY layer
)
SELECT *, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR gate IN (negative_orders, future_orders, orphaned_orders))
"""

FRESHNESS_CHECK = f"""{MODEL_CTES}
SELECT table_name, max(_loaded_at) AS last_update,
       date_sub('hour', last_update, TIMESTAMP '2026-02-01 02:00:00') AS hours_since_update
FROM (
    SELECT 'dim_customers' AS table_name, _loaded_at FROM latest_customers SEMI JOIN stg_customers USING (customer_id)
    UNION ALL SELECT 'fct_orders', _loaded_at FROM latest_orders SEMI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'customer_feed', _loaded_at FROM customer_feed
    UNION ALL SELECT 'order_feed', _loaded_at FROM order_feed
    UNION ALL SELECT 'order_item_feed', _loaded_at FROM order_item_feed
    UNION ALL SELECT 'product_feed', _loaded_at FROM product_feed
)
GROUP BY table_name
HAVING max(_loaded_at) <= TIMESTAMP '2026-02-01 02:00:00' - INTERVAL 25 HOUR
"""

ORDER_RANGE_VIOLATIONS = f"""{MODEL_CTES}
SELECT order_id, check_name, observed::DECIMAL(15, 4) AS observed, IF(observed < low, 'low', 'high') AS side
FROM (
    SELECT order_id, 'order_amount' AS check_name, order_amount AS observed, 0.01 AS low, 100000 AS high
    FROM latest_orders
    UNION ALL SELECT order_id, 'discount_rate', {DISCOUNT_RATE}, 0, 1 FROM latest_orders
)
WHERE observed NOT BETWEEN low AND high
"""

MONEY_COLUMNS = {
    "bronze_orders": ["order_amount", "tax_amount", "shipping_cost", "discount_amount"],
    "bronze_order_items": ["unit_price", "line_total"],
    "bronze_products": ["unit_price"],
}

NEGATIVE_AMOUNTS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS negative_rows,
       coalesce(sum({name}), 0)::DECIMAL(20, 2) AS negative_total, min({name}) AS lowest,
       (SELECT count(*) FROM {table} WHERE least({", ".join(columns)}) < 0) AS table_failing_rows
FROM {table} WHERE {name} < 0
""" for table, columns in MONEY_COLUMNS.items() for name in columns)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, {key} AS missing_id, count(*) AS child_rows, min(_loaded_at) AS first_loaded_at,
       coalesce({key} IN (SELECT {key} FROM {feed}), false) AS in_feed
FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
"""
    for relation, child, key, parent, feed in [
        (
            "order_customer",
            "bronze_orders",
            "customer_id",
            "bronze_customers",
            "customer_feed",
        ),
        ("line_order", "bronze_order_items", "order_id", "bronze_orders", "order_feed"),
        (
            "line_product",
            "bronze_order_items",
            "product_id",
            "bronze_products",
            "product_feed",
        ),
    ]
)

CUSTOMER_QUARANTINE = f"""{MODEL_CTES}
SELECT customer_id, email, country,
       string_split(concat_ws(' ',
           IF(first_name IS NULL, 'null_first_name', NULL), IF(last_name IS NULL, 'null_last_name', NULL),
           IF(email IS NULL, 'null_email', NULL), IF(country IS NULL, 'null_country', NULL),
           IF(country NOT IN {COUNTRY_LIST}, 'unlisted_country', NULL)), ' ') AS reasons,
       count(order_id) AS order_count, coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS order_total
FROM latest_customers ANTI JOIN stg_customers USING (customer_id) LEFT JOIN latest_orders USING (customer_id)
GROUP BY ALL
"""

BAD_STATUS = "coalesce(status IN ('CANCELLED', 'RETURNED'), true)"
BAD_AMOUNT = "coalesce(order_amount <= 0, true)"
BAD_CUSTOMER = (
    "coalesce(customer_id NOT IN (SELECT customer_id FROM stg_customers), true)"
)

ORDER_QUARANTINE = f"""{MODEL_CTES}
SELECT order_id, {ORDER_FIELDS},
       string_split(concat_ws(' ', IF({BAD_STATUS}, 'status', NULL), IF({BAD_AMOUNT}, 'amount', NULL),
                              IF({BAD_CUSTOMER}, 'customer', NULL)), ' ') AS reasons
FROM latest_orders ANTI JOIN stg_orders USING (order_id)
"""

LAYER_RECONCILIATION = f"""{MODEL_CTES},
fates AS (
    SELECT order_date, order_amount, IF(order_id IS NULL, 'null_key', 'superseded') AS outcome
    FROM (FROM bronze_orders EXCEPT ALL FROM latest_orders)
    UNION ALL
    SELECT order_date, order_amount, CASE
        WHEN {BAD_STATUS} THEN 'status' WHEN {BAD_AMOUNT} THEN 'amount' WHEN {BAD_CUSTOMER} THEN 'customer'
        ELSE 'staged'
    END
    FROM latest_orders
)
SELECT date_trunc('month', order_date)::DATE AS month_start, outcome, count(*) AS row_count,
       coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS amount_total
FROM fates GROUP BY ALL
"""

DUPLICATE_EMAILS = f"""{MODEL_CTES}
SELECT email, count(*) AS customer_count, list(customer_id ORDER BY customer_id) AS customer_ids,
       count(DISTINCT country) AS country_count
FROM stg_customers GROUP BY email HAVING count(*) > 1
"""

DUPLICATE_EMAIL_ACCOUNTS = f"""{MODEL_CTES}
SELECT email, customer_id, country, count(*) OVER address AS customer_count,
       count(DISTINCT country) OVER address AS country_count
FROM stg_customers WINDOW address AS (PARTITION BY email) QUALIFY customer_count > 1
"""

ORDER_LINE_RECONCILIATION = f"""{MODEL_CTES},
compared AS (
    SELECT order_id, o._loaded_at IS NOT NULL AS has_order, order_amount, item_count,
           count(item_sequence) AS line_count, coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS line_sum
    FROM latest_orders o FULL JOIN latest_lines USING (order_id) GROUP BY ALL
)
SELECT order_id, CASE
    WHEN NOT has_order THEN 'no_order'
    WHEN line_count = 0 THEN 'no_lines'
    WHEN item_count IS NULL OR item_count != line_count THEN 'item_count'
    WHEN order_amount IS NULL OR order_amount != line_sum THEN 'amount'
END AS problem, order_amount, line_sum, item_count, line_count
FROM compared WHERE problem IS NOT NULL
"""

MERGE_OUTCOME_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed_name, count(*) AS feed_rows,
       count(*) FILTER (outcome = 'null') AS null_key_rows, count(*) FILTER (outcome = 'older') AS superseded_rows,
       count(*) FILTER (outcome IS NULL) AS inserts, count(*) FILTER (outcome = '>') AS updates,
       count(*) FILTER (outcome = '=') AS replays, count(*) FILTER (outcome = '<') AS stale
FROM (
    SELECT CASE
        WHEN {keys.replace(",", " IS NULL OR")} IS NULL THEN 'null'
        WHEN row_number() OVER (PARTITION BY {keys} ORDER BY _updated_at DESC) > 1 THEN 'older'
        WHEN _updated_at > stored_at THEN '>'
        WHEN _updated_at = stored_at THEN '='
        WHEN _updated_at < stored_at THEN '<'
    END AS outcome
    FROM {feed} LEFT JOIN (SELECT {keys}, max(_updated_at) AS stored_at FROM {bronze} GROUP BY ALL) USING ({keys})
)
"""
    for feed, bronze, keys in [
        ("customer_feed", "bronze_customers", "customer_id"),
        ("order_feed", "bronze_orders", "order_id"),
        ("order_item_feed", "bronze_order_items", "order_id, item_sequence"),
        ("product_feed", "bronze_products", "product_id"),
    ]
)

LATE_ARRIVAL_AUDIT = """
WITH judged AS (
    SELECT *, _loaded_at::DATE AS load_date,
           EXISTS (
               FROM order_feed other WHERE other.order_id = this.order_id
               AND other._loaded_at < this._loaded_at AND other._updated_at > this._updated_at
           ) AS overtaken,
           greatest(TIMESTAMP '2026-01-01', max(_updated_at) OVER (
               ORDER BY _loaded_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
           )) AS mark
    FROM order_feed this
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (_loaded_at > _updated_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (overtaken) AS overtaken_rows, mark AS "checkpoint",
       count(*) FILTER (_updated_at <= mark) AS missed_rows,
       min(order_date) FILTER (_updated_at <= mark) AS backfill_from
FROM judged GROUP BY ALL
"""

DAILY_ORDER_ANOMALIES = f"""{MODEL_CTES},
calendar AS (
    SELECT unnest(generate_series(min(order_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS order_date
    FROM latest_orders
),
daily AS (
    SELECT order_date, count(order_id) AS order_count
    FROM calendar LEFT JOIN latest_orders USING (order_date) GROUP BY order_date
)
SELECT *, IF(count(*) OVER weeks = 28, avg(order_count) OVER weeks, NULL) AS baseline_mean,
       IF(count(*) OVER weeks = 28, stddev_samp(order_count) OVER weeks, NULL) AS baseline_stddev,
       CASE WHEN order_count - baseline_mean > 3 * baseline_stddev + 1e-9 THEN 'high'
            WHEN baseline_mean - order_count > 3 * baseline_stddev + 1e-9 THEN 'low' ELSE 'none' END AS anomaly
FROM daily WINDOW weeks AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""
