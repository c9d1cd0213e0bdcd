"""Gold-layer dimension and fact tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dayofweek,
    lit,
    month,
    quarter,
    struct,
    when,
    year,
)

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, PRODUCTS
from tillhouse.functions import money
from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.statuses import is_completed
from tillhouse.models.staging import built_at
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import busy_keys, with_running_totals

# Columns that each fact denormalizes from its joined inputs. Changes to their other columns do not affect the fact.
ORDER_FACT_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "country")
ORDER_FACT_PRODUCT_COLUMNS = ("product_name", "category")
LINE_FACT_ORDER_COLUMNS = ("customer_id", "order_date", "status")
LINE_FACT_PRODUCT_COLUMNS = ("product_name", "category", "subcategory")

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "customer_country",
    "order_date",
    "order_year",
    "order_month",
    "order_quarter",
    "order_day_of_week",
    "gross_order_amount",
    "tax_amount",
    "shipping_cost",
    "discount_amount",
    "net_order_amount",
    "total_order_value",
    "item_count",
    "distinct_products",
    "product_names",
    "product_categories",
    "status",
    "is_completed_flag",
    "avg_item_price",
    "discount_rate",
    "customer_order_sequence",
    "customer_cumulative_spend",
)


def customer_dimension(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Build the customer dimension from the current attributes of staged customers."""
    return customers.select(*CUSTOMERS.columns, built_at(run_time))


def product_dimension(products: DataFrame, run_time: datetime) -> DataFrame:
    """Build the product dimension from the current attributes of staged products."""
    return products.select(*PRODUCTS.columns, built_at(run_time))


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from the first order date to the last. Sunday is weekday 1."""
    date_range = orders.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    return date_range.select(
        explode_date_range(col("first_day"), col("last_day")).alias("date_day")
    ).selectExpr(
        "date_day",
        "year(date_day) AS calendar_year",
        "quarter(date_day) AS calendar_quarter",
        "month(date_day) AS calendar_month",
        "dayofweek(date_day) AS day_of_week",
        "trunc(date_day, 'week') AS week_start",
        "dayofweek(date_day) IN (1, 7) AS is_weekend",
    )


def with_customer_history(orders: DataFrame) -> DataFrame:
    """Add each customer's order sequence number (by date and id) and cumulative spend through the order date."""
    return _with_history(orders, busy_keys(orders, "customer_id"))


def with_order_metrics(
    orders: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the order fact columns that depend only on the order and its customer, which is all most reports need.

    By default, orders with a missing customer are kept with null customer attributes so the orphan check can detect them.
    """
    return _with_metrics(
        lookup(orders, _select_customer_attributes(customers), "customer_id", how)
    )


def _with_history_and_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer history and order metrics. Unless ``customer_id`` is skewed, the join reuses the history's shuffle."""
    skewed_keys = busy_keys(orders, "customer_id")
    orders_with_history = _with_history(orders, skewed_keys)
    if skewed_keys is None:
        return _with_metrics(
            orders_with_history.join(
                _select_customer_attributes(customers), "customer_id", "left"
            )
        )
    return with_order_metrics(orders_with_history, customers)


def _with_history(orders: DataFrame, skewed_keys: DataFrame | None) -> DataFrame:
    return with_running_totals(
        orders, "customer_id", "order_date", "order_id", "order_amount", skewed_keys
    ).selectExpr(
        *orders.columns,
        "sequence AS customer_order_sequence",
        f"CAST(running_total AS {money.MONEY_TOTAL_TYPE}) AS customer_cumulative_spend",
    )


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    customer_attributes = customers.select("customer_id", *ORDER_FACT_CUSTOMER_COLUMNS)
    return customer_attributes.withColumnRenamed("country", "customer_country")


def _with_metrics(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "order_quarter": quarter("order_date"),
            "order_day_of_week": dayofweek("order_date"),
            "gross_order_amount": col("order_amount"),
            "net_order_amount": money.net_amount(),
            "total_order_value": money.total_value(),
            "is_completed_flag": when(is_completed(), 1).otherwise(0),
            "avg_item_price": money.average_item_price(),
            "discount_rate": money.discount_rate(),
        }
    )


def aggregate_order_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct catalog product count and sorted product names and categories for each order with lines.

    The arrays have one element per line, so the aggregation buffer is no larger than the output row and map-side
    aggregation would not reduce the data. Repartitioning the lines first halves the shuffle size and runtime.
    """
    catalog = products.selectExpr(
        "product_id", "product_id AS known_id", *ORDER_FACT_PRODUCT_COLUMNS
    )
    return (
        lookup(lines.select("order_id", "product_id"), catalog, "product_id")
        .repartition("order_id")
        .groupBy("order_id")
        .agg(
            collect_list(struct("known_id", *ORDER_FACT_PRODUCT_COLUMNS)).alias("lines")
        )
        .selectExpr(
            "order_id",
            "bigint(size(array_compact(array_distinct(lines.known_id)))) AS distinct_products",
            "sort_array(array_compact(lines.product_name)) AS product_names",
            "sort_array(array_compact(lines.category)) AS product_categories",
        )
    )


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build one denormalized row per staged order. Customer history is computed first, while rows are still narrow."""
    return enrich_orders(
        _with_history_and_metrics(orders, customers),
        aggregate_order_products(lines, products),
        run_time,
    )


def enrich_orders(
    orders: DataFrame, order_products: DataFrame, run_time: datetime
) -> DataFrame:
    """Build order fact rows from orders that already have customer history and order metrics."""
    return orders.join(order_products, "order_id", "left").select(
        *ORDER_FACT_COLUMNS, *order_fact_audit_columns(run_time)
    )


def order_fact_audit_columns(run_time: datetime) -> list[Column]:
    return [
        built_at(run_time),
        lit(f"{run_time:%Y-%m-%d %H:%M:%S}").alias("run_started_at"),
    ]


def build_completed_order_fact(
    orders: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a narrow fact table of completed orders. Sequence and cumulative spend include only completed orders."""
    return _with_history_and_metrics(orders.filter(is_completed()), customers).select(
        "order_id",
        "customer_id",
        "first_name",
        col("customer_country").alias("country"),
        "order_date",
        "order_year",
        "order_month",
        col("gross_order_amount").alias("gross_amount"),
        "discount_amount",
        col("net_order_amount").alias("net_amount"),
        money.fees().alias("fees"),
        col("total_order_value").alias("total_value"),
        "discount_rate",
        "customer_order_sequence",
        "customer_cumulative_spend",
        built_at(run_time),
    )


def line_fact(
    lines: DataFrame, orders: DataFrame, products: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one row per line of a staged order. Lines with an unknown product are kept with null product attributes."""
    order_headers = orders.select("order_id", *LINE_FACT_ORDER_COLUMNS)
    catalog = products.select("product_id", *LINE_FACT_PRODUCT_COLUMNS)
    order_lines = lookup(
        lines.select(*ORDER_ITEMS.columns), order_headers, "order_id", "inner"
    )
    return lookup(order_lines, catalog, "product_id").select("*", built_at(run_time))
