"""What the metrics and reports return, stated in plain DuckDB SQL over the raw tables. The tests compare the two."""

from tillhouse.models.sql import (
    BRONZE_AND_FEEDS,
    CUSTOMER_PERIODS,
    MODEL_CTES,
    customer_status_sql,
    build_model_ctes,
)
from tillhouse.sources.sql import CAMPAIGN_CTES


def _periods(grains: list[str], condition: str = "true") -> str:
    """A subquery with each dated order once per grain."""
    return f"""(
    SELECT *, date_trunc(grain, order_date)::DATE AS period_start
    FROM (SELECT *, unnest({grains}) AS grain FROM fct_orders WHERE order_date IS NOT NULL AND {condition})
)"""


def _build_revenue_sql(condition: str) -> str:
    return f"""{MODEL_CTES}
SELECT grain,
       concat_ws(',', IF(customer_country IS NULL, NULL, 'customer_country'),
                 IF(order_year IS NULL, NULL, 'order_year'),
                 IF(order_month IS NULL, NULL, 'order_month')) AS dimensions,
       * EXCLUDE (grain)
FROM (
    SELECT grain, period_start, customer_country, order_year, order_month,
           sum(total_order_value)::DECIMAL(20, 2) AS total_revenue
    FROM {_periods(["day", "week", "month", "quarter", "year"], condition)}
    GROUP BY grain, period_start, CUBE (customer_country, order_year, order_month)
)
"""


METRIC_TOTAL_REVENUE = _build_revenue_sql("true")

METRIC_COMPLETED_REVENUE = _build_revenue_sql("status = 'COMPLETED'")

METRIC_ORDER_COUNT = f"""{MODEL_CTES}
SELECT grain, period_start, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (status = 'COMPLETED') AS completed_count
FROM {_periods(["day", "week", "month"])} GROUP BY ALL
"""

METRIC_AVG_ORDER_VALUE = f"""{MODEL_CTES}
SELECT grain, period_start, count(total_order_value) AS valued_orders, avg(total_order_value) AS avg_order_value
FROM {_periods(["day", "month", "year"])} GROUP BY ALL
"""

REVENUE_REPORT = f"""{MODEL_CTES},
months AS (
    SELECT customer_country, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
           coalesce(sum(total_order_value), 0)::DECIMAL(20, 2) AS revenue
    FROM fct_orders WHERE order_date < DATE '2026-01-01' GROUP BY ALL
)
SELECT this.*,
       max(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH) AS previous_month_revenue,
       max(other.revenue) FILTER (other.month_start = this.month_start - INTERVAL 1 YEAR) AS previous_year_revenue,
       (sum(other.revenue) FILTER (year(other.month_start) = year(this.month_start)))::DECIMAL(20, 2)
           AS year_to_date_revenue,
       this.revenue::DOUBLE / nullif(sum(this.revenue) OVER (PARTITION BY this.month_start), 0) AS month_share
FROM months this JOIN months other
  ON other.customer_country = this.customer_country AND other.month_start <= this.month_start
GROUP BY this.customer_country, this.month_start, this.order_count, this.revenue
"""

CUSTOMER_DASHBOARD = f"""{MODEL_CTES}
SELECT country, customer_status, count(*) AS customers, count(*) FILTER (total_orders > 0) AS buyers,
       count(*) FILTER (total_orders > 1) AS repeat_buyers, sum(total_orders)::BIGINT AS total_orders,
       sum(total_spent)::DECIMAL(20, 2) AS total_spent, median(total_spent::DOUBLE) AS median_spent,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM int_customer_orders_summary GROUP BY country, customer_status
"""

RFM_SCORES = f"""{MODEL_CTES}
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
           sum(order_amount)::DECIMAL(20, 2) AS monetary
    FROM stg_orders WHERE order_date <= DATE '2026-01-01' GROUP BY customer_id
)
"""

COHORT_LIFETIME_VALUE = f"""{MODEL_CTES},
purchases AS (
    SELECT customer_id, order_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_date) AS age
    FROM stg_orders WHERE order_date < DATE '2026-01-01'
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01')))::INT AS months_since
    FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, months_since, cohort_size,
       count(DISTINCT customer_id) FILTER (age = months_since) AS active_customers,
       coalesce(sum(order_amount) FILTER (age = months_since), 0)::DECIMAL(20, 2) AS spend,
       active_customers / cohort_size AS retention,
       (sum(order_amount) FILTER (age <= months_since))::DOUBLE / cohort_size AS lifetime_value
FROM grid JOIN purchases USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_STATUS_TRANSITIONS = f"""{MODEL_CTES},
customer_days AS (
    SELECT customer_id, unnest(generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS as_of
    FROM stg_customers
),
statuses AS (
    SELECT c.customer_id, as_of, {customer_status_sql("as_of - max(order_date)")} AS status
    FROM customer_days c LEFT JOIN stg_orders o ON o.customer_id = c.customer_id AND order_date <= as_of
    GROUP BY c.customer_id, as_of
)
SELECT as_of, from_status, status AS to_status, count(*) AS customers
FROM (SELECT *, lag(status) OVER (PARTITION BY customer_id ORDER BY as_of) AS from_status FROM statuses)
WHERE from_status IS NOT NULL GROUP BY ALL
"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE accounts AS (FROM bronze_customers WHERE customer_id IS NOT NULL),
holdings AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM accounts WHERE email LIKE '%@%.%'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9+]', '', 'g') FROM accounts WHERE regexp_matches(phone, '[1-9]')
),
personal AS (FROM holdings QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM personal a JOIN personal b USING (contact)),
reached AS (
    SELECT customer_id, customer_id AS here FROM accounts
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
"""

TOP_PRODUCTS_BY_REGION = f"""{MODEL_CTES}
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY units DESC, product_id))::INT AS sales_rank,
       * EXCLUDE (country)
FROM (
    SELECT country, product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue
    FROM fct_order_items SEMI JOIN dim_products USING (product_id) JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
"""

CATEGORY_MONTHLY_SALES = f"""{MODEL_CTES}
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'month' END AS level,
       month_start, category, subcategory, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM fct_order_items WHERE order_date IS NOT NULL)
GROUP BY month_start, ROLLUP (category, subcategory)
"""

PRODUCT_PAIRS = f"""{MODEL_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

ORDERS_CUSTOMER_AS_OF = f"""{build_model_ctes(BRONZE_AND_FEEDS)},
history AS {CUSTOMER_PERIODS}
SELECT order_id, o.customer_id, order_date, order_amount, past.valid_from, past.email AS email_then,
       past.country AS country_then, present.country AS country_now
FROM latest_orders o
LEFT JOIN history past ON past.customer_id = o.customer_id AND past.valid_from < order_date + 1
                      AND coalesce(past.valid_to >= order_date + 1, true)
LEFT JOIN history present ON present.customer_id = o.customer_id AND present.is_current
"""

ORDER_STATUS_DURATIONS = """
WITH versions AS (
    SELECT order_id, _updated_at, first(status ORDER BY _loaded_at, status DESC) AS status
    FROM order_feed WHERE order_id IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
stays AS (FROM versions QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY _updated_at)),
moves AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
           (epoch_us(lead(_updated_at) OVER life) - epoch_us(_updated_at)) / 3600e6 AS duration
    FROM stays WINDOW life AS (PARTITION BY order_id ORDER BY _updated_at)
)
SELECT from_status, to_status, count(*) AS transitions, avg(duration) AS avg_hours, median(duration) AS median_hours,
       max(duration) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_ATTRIBUTION = f"""{MODEL_CTES}, {CAMPAIGN_CTES},
credits AS (
    SELECT order_id, order_amount, first(file_name ORDER BY created_at DESC, file_name) AS campaign
    FROM stg_orders JOIN campaigns USING (customer_id)
    WHERE order_date - created_at::DATE BETWEEN 0 AND 7 GROUP BY ALL
)
SELECT file_name, count(*) AS contacts, count(DISTINCT customer_id) AS customers_reached,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS cost,
       (SELECT count(*) FROM credits WHERE campaign = file_name) AS attributed_orders,
       (SELECT coalesce(sum(order_amount), 0) FROM credits WHERE campaign = file_name)::DECIMAL(20, 2)
           AS attributed_amount
FROM (SELECT DISTINCT * FROM campaigns) GROUP BY file_name
"""

METRIC_REQUESTS = f"""{MODEL_CTES}
SELECT 1 AS request_no, period_start, customer_country, sum(total_order_value)::DOUBLE AS metric_value,
       NULL::VARCHAR AS refusal
FROM {_periods(["quarter"])} GROUP BY ALL
UNION ALL SELECT 2, period_start, NULL, count(*), NULL FROM {_periods(["week"])} GROUP BY ALL
UNION ALL SELECT 3, period_start, NULL, avg(total_order_value), NULL FROM {_periods(["year"])} GROUP BY ALL
UNION ALL SELECT 4, period_start, customer_country, count(DISTINCT customer_id), NULL
FROM {_periods(["quarter"])} GROUP BY ALL
UNION ALL VALUES (5, NULL, NULL, NULL, 'grain'), (6, NULL, NULL, NULL, 'dimension')
"""

BOOKINGS = """
SELECT order_id, date_trunc('month', order_date)::DATE AS month_start, customer_country,
       coalesce(total_order_value, 0) AS value
FROM fct_orders WHERE order_date < DATE '2026-01-01'"""

RESTATEMENT_STEPS = ", ".join(
    f"sum(IF(step = '{step}', value, 0))::DECIMAL(20, 2) AS {step}"
    for step in (
        "reported_revenue",
        "added",
        "removed",
        "moved_in",
        "moved_out",
        "revalued",
        "restated_revenue",
    )
)

REVENUE_RESTATEMENT = f"""
WITH reported AS ({MODEL_CTES} {BOOKINGS}), restated AS ({build_model_ctes(BRONZE_AND_FEEDS)} {BOOKINGS}),
steps AS (
    SELECT *, 'reported_revenue' AS step FROM reported
    UNION ALL SELECT *, 'restated_revenue' FROM restated
    UNION ALL SELECT *, IF(order_id IN (SELECT order_id FROM reported), 'moved_in', 'added')
    FROM restated ANTI JOIN reported USING (order_id, month_start, customer_country)
    UNION ALL SELECT *, IF(order_id IN (SELECT order_id FROM restated), 'moved_out', 'removed')
    FROM reported ANTI JOIN restated USING (order_id, month_start, customer_country)
    UNION ALL SELECT order_id, month_start, customer_country, restated.value - reported.value, 'revalued'
    FROM reported JOIN restated USING (order_id, month_start, customer_country) WHERE restated.value != reported.value
)
SELECT month_start, customer_country, {RESTATEMENT_STEPS}, count(*) FILTER (step NOT LIKE '%revenue') AS changed_orders
FROM steps GROUP BY ALL
"""
