"""Bronze-to-silver staging of the latest row per key. If that row is invalid, there is no fallback to an older one."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, to_date, trim

from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.statuses import is_valid_sale
from tillhouse.functions.text import clean_email, clean_phone, first_matching_label
from tillhouse.operators.joins import lookup
from tillhouse.rules import COUNTRIES


def built_at(run_time: datetime) -> Column:
    return timestamp_ntz_literal(run_time).alias("built_at")


def customer_rejection_rules() -> dict[str, Column]:
    """Return the rules that exclude a raw customer from silver. Country is not normalized, so 'us' is rejected."""
    null_checks = {
        f"null_{name}": isnull(name)
        for name in ("first_name", "last_name", "email", "country")
    }
    return {**null_checks, "unlisted_country": ~col("country").isin(*COUNTRIES)}


def is_valid_customer() -> Column:
    return first_matching_label(customer_rejection_rules()).isNull()


def stage_customers(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Filter to valid customers and normalize their names and contact details."""
    return customers.filter(is_valid_customer()).select(
        "customer_id",
        trim("first_name").alias("first_name"),
        trim("last_name").alias("last_name"),
        clean_email("email").alias("email"),
        clean_phone("phone").alias("phone"),
        "country",
        to_date("_loaded_at").alias("load_date"),
        to_date("_updated_at").alias("update_date"),
        built_at(run_time),
    )


def stage_orders(
    orders: DataFrame, staged_customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Filter to valid orders placed by staged customers, leaving their values unchanged."""
    valid_orders = lookup(
        orders.filter(is_valid_sale()),
        staged_customers.select("customer_id"),
        "customer_id",
        "semi",
    )
    return valid_orders.select(*ORDERS.columns, built_at(run_time))


def stage_order_items(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Stage all order lines. Orphaned lines are kept because their order may arrive late."""
    return lines.select(*ORDER_ITEMS.columns, built_at(run_time))


def stage_products(products: DataFrame, run_time: datetime) -> DataFrame:
    """Stage all products with their last update date."""
    return products.select(
        *PRODUCTS.columns,
        to_date("_updated_at").alias("update_date"),
        built_at(run_time),
    )
