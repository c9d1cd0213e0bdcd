"""Exact decimal arithmetic on an order's monetary columns. Null operands propagate to the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

MONEY_TOTAL_TYPE = "decimal(20,2)"


def net_amount() -> Column:
    """Return the order amount minus the discount."""
    return expr("CAST(order_amount - discount_amount AS decimal(12,2))")


def fees() -> Column:
    """Return the sum of tax and shipping."""
    return expr("CAST(tax_amount + shipping_cost AS decimal(12,2))")


def total_value() -> Column:
    """Return the total charged to the customer: net amount plus fees."""
    return (net_amount() + fees()).cast("decimal(12,2)")


def discount_rate() -> Column:
    """Return the discount as a fraction of the order amount, to four decimal places, or null if the amount is zero.

    The dividend is widened to prevent double-rounding errors for values near a rounding midpoint.
    """
    return expr(
        "CAST(try_divide(CAST(discount_amount AS decimal(14,6)), order_amount) AS decimal(15,4))"
    )


def average_item_price() -> Column:
    """Return the order amount per item, rounded to the cent, or null if there are no items."""
    return expr("CAST(try_divide(order_amount, item_count) AS decimal(10,2))")


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the numeric type."""
    return coalesce(value, expr("CAST(0 AS tinyint)"))


def safe_divide(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient, or null if the divisor is zero."""
    return expr(f"try_divide(CAST({dividend} AS double), CAST({divisor} AS double))")
