"""Per-customer and per-product summaries of staged orders. Each aggregates before joining to its dimension."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    lit,
    size,
)

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import MONEY_TOTAL_TYPE, zero_if_null, safe_divide
from tillhouse.functions.statuses import customer_status
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import busy_keys
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.storage.sizes import is_large, estimate_aggregation_tasks


def aggregate_customer_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order frequency, spend and recency per customer. ``orders`` must have one row per order."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        # Dates have low cardinality, so collect_set stays small and avoids the extra shuffle of a distinct count.
        size(collect_set("order_date")).cast("long").alias("distinct_order_days"),
        F.sum("order_amount").alias("total_spent"),
        safe_divide("sum(order_amount)", "count(order_amount)").alias(
            "avg_order_value"
        ),
        F.max("order_amount").alias("max_order_value"),
        F.min("order_amount").alias("min_order_value"),
        F.sum("item_count").alias("total_items_ordered"),
        safe_divide("sum(item_count)", "count(item_count)").alias(
            "avg_items_per_order"
        ),
        F.max("order_date").alias("last_order_date"),
    )


def recency(
    last_order_date: Column, as_of: date, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, Column]:
    """Return the recency and status columns, which change with ``as_of`` even when the orders do not."""
    days_since_last_order = datediff(lit(as_of), last_order_date)
    return {
        "days_since_last_order": days_since_last_order,
        "customer_status": customer_status(days_since_last_order, settings),
    }


def customer_orders_summary(
    customers: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return every staged customer with their order totals (zero if no orders) and status as of the run date."""
    totals = aggregate_customer_orders(orders)
    measures = [
        name
        for name in totals.columns
        if name not in ("customer_id", "last_order_date")
    ]
    summary = (
        customers.select("customer_id", "first_name", "last_name", "email", "country")
        .join(totals, "customer_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures})
    )
    return with_current_recency(summary, run_time, settings).withColumn(
        "metric_calculated_at", timestamp_ntz_literal(run_time)
    )


def with_current_recency(
    summary: DataFrame, run_time: datetime, settings: Settings
) -> DataFrame:
    """Recompute recency as of the run date. ``last_order_date`` defaults to the run time if there is no dated order."""
    last_order_date = expr(
        "IF(distinct_order_days > 0, to_date(last_order_date), NULL)"
    )
    last_order_ts = coalesce(
        last_order_date.cast("timestamp_ntz"), timestamp_ntz_literal(run_time)
    )
    return summary.withColumns(
        {
            "last_order_date": last_order_ts,
            **recency(last_order_date, run_time.date(), settings),
        }
    )


def build_buyer_summary(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize spend, recency and status for customers with at least one staged order."""
    totals = aggregate_customer_orders(orders).select(
        "customer_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "last_order_date",
    )
    buyers = customers.select("customer_id", "email", "country").join(
        totals, "customer_id"
    )
    return buyers.withColumns(recency(col("last_order_date"), as_of, settings))


def compute_fanout_totals(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each customer's actual order count and spend, and the inflated values from a fan-out join to order lines.

    Lines are counted per order before the join, so no order rows are duplicated.
    """
    line_counts = lines.groupBy("order_id").agg(count("*").alias("lines"))
    totals = (
        orders.join(line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(lines) AS line_count"),
            expr("sum(order_amount) AS total_spent"),
            expr("sum(coalesce(lines, 1)) AS inflated_order_count"),
            expr(
                f"CAST(sum(order_amount * coalesce(lines, 1)) AS {MONEY_TOTAL_TYPE}) AS inflated_spent"
            ),
        )
    )
    customer_totals = customers.select("customer_id").join(
        totals, "customer_id", "left"
    )
    return customer_totals.withColumns(
        {name: zero_if_null(name) for name in totals.columns[1:]}
    )


def product_performance(
    products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute sales and customer metrics for every staged product from the lines of staged orders (zero if unsold).

    Aggregating by order, then by customer, gives both distinct counts without expanding rows, and mitigates skew
    by spreading a hot product across its orders and customers. When ``lines`` is large and has no skewed
    ``order_id``, the first aggregation reuses the join's shuffle.
    """
    order_headers = orders.select("order_id", "customer_id", "order_date")
    if is_large(lines) and busy_keys(lines, "order_id") is None:
        joined = lines.repartition(estimate_aggregation_tasks(lines), "order_id").join(
            order_headers, "order_id"
        )
    else:
        joined = lookup(lines, order_headers, "order_id", "inner")
    sales = joined.selectExpr(
        "product_id",
        "customer_id",
        "order_id",
        "quantity AS units",
        "line_total AS revenue",
        "order_date AS first_order_date",
        "order_date AS last_order_date",
    )
    shared_aggs = [
        expr("sum(units) AS units"),
        expr("sum(revenue) AS revenue"),
        expr("min(first_order_date) AS first_order_date"),
        expr("max(last_order_date) AS last_order_date"),
    ]
    per_order = sales.groupBy("product_id", "customer_id", "order_id").agg(*shared_aggs)
    per_customer = per_order.groupBy("product_id", "customer_id").agg(
        expr("count(*) AS orders"), *shared_aggs
    )
    per_product = per_customer.groupBy("product_id").agg(
        expr("sum(orders) AS order_count"),
        expr("count(*) AS customer_count"),
        *shared_aggs,
    )
    return products.join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        *(
            zero_if_null(name).alias(name)
            for name in ("order_count", "customer_count", "units")
        ),
        zero_if_null("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        safe_divide("coalesce(revenue, 0)", "units").alias("avg_unit_revenue"),
        "first_order_date",
        "last_order_date",
    )
