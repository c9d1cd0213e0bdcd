"""Classifications of orders, customers and test results."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillhouse.rules import DEFAULT_SETTINGS, ERROR_THRESHOLD, VOID_STATUSES, Settings


def is_valid_sale() -> Column:
    """Check whether an order counts as a sale: it has a positive amount and a non-null, non-void status."""
    return ~col("status").isin(*VOID_STATUSES) & (col("order_amount") > 0)


def is_completed() -> Column:
    return col("status") == "COMPLETED"


def customer_status(
    days_since_last_order: Column, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Classify a customer as Active, At Risk or Inactive by order recency. Customers with no orders are Inactive."""
    return (
        when(days_since_last_order <= settings.active_customer_days, "Active")
        .when(days_since_last_order <= settings.at_risk_customer_days, "At Risk")
        .otherwise("Inactive")
    )


def severity(
    failure_count: Column, error_threshold: Column | int = ERROR_THRESHOLD
) -> Column:
    """Return 'pass' for zero failures, 'error' above the threshold, and 'warn' otherwise."""
    return (
        when(failure_count == 0, "pass")
        .when(failure_count > error_threshold, "error")
        .otherwise("warn")
    )
