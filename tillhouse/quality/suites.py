"""Data quality suite definitions. Each suite maps table names to their checks."""

from tillhouse.quality.checks import (
    Check,
    accepted_values,
    expression,
    not_null,
    relationships,
    unique,
)
from tillhouse.rules import COUNTRIES, EMAIL_LIKE_PATTERN, LIVE_STATUSES, ORDER_STATUSES

SUITES: dict[str, dict[str, list[Check]]] = {
    "source": {
        "bronze_customers": [
            *not_null(
                "customer_id",
                "first_name",
                "last_name",
                "email",
                "country",
                "_loaded_at",
            ),
            *unique("customer_id", "email"),
            accepted_values("country", COUNTRIES),
        ],
        "bronze_orders": [
            *not_null("order_id", "customer_id", "order_date", "order_amount"),
            *unique("order_id"),
            relationships("customer_id", "bronze_customers"),
            expression("order_amount", "> 0", error_above=1000),
            accepted_values("status", ORDER_STATUSES),
        ],
    },
    "silver": {
        "stg_customers": [
            *not_null("customer_id", "email", "country", "built_at"),
            *unique("customer_id", "email"),
            expression("email", f"LIKE '{EMAIL_LIKE_PATTERN}'"),
            accepted_values("country", COUNTRIES),
        ],
        "stg_orders": [
            *not_null("order_id", "customer_id", "order_amount"),
            *unique("order_id"),
            relationships("customer_id", "stg_customers"),
            expression("order_amount", "> 0"),
            accepted_values("status", LIVE_STATUSES),
        ],
        "int_customer_orders_summary": [
            *not_null(
                "customer_id", "total_orders", "total_spent", "days_since_last_order"
            ),
            *unique("customer_id"),
            expression("total_orders", ">= 0"),
            expression("total_spent", ">= 0"),
            expression("days_since_last_order", ">= 0"),
            accepted_values("customer_status", ("Active", "At Risk", "Inactive")),
        ],
    },
    "fact": {
        "fct_orders": [
            *not_null("order_id", "customer_id", "order_date"),
            *not_null(
                "gross_order_amount",
                "net_order_amount",
                "total_order_value",
                "discount_rate",
            ),
            *not_null("customer_order_sequence", "customer_cumulative_spend"),
            *unique("order_id"),
            relationships("customer_id", "dim_customers"),
            accepted_values("is_completed_flag", (0, 1)),
            expression("order_date", "<= {as_of}"),
            expression("gross_order_amount", "> 0"),
            expression("total_order_value", ">= net_order_amount"),
            expression(
                "discount_rate", "BETWEEN {min_discount_rate} AND {max_discount_rate}"
            ),
            expression("customer_order_sequence", ">= 1"),
            expression("customer_cumulative_spend", ">= gross_order_amount"),
        ],
    },
    "dimension": {
        "dim_customers": [
            *not_null("customer_id", "country"),
            *unique("customer_id", "email"),
            accepted_values("country", COUNTRIES),
        ],
        "dim_products": [
            *not_null("product_id", "product_name", "category", "unit_price"),
            *unique("product_id", "product_name"),
            expression("unit_price", "> 0"),
        ],
    },
}
