"""Publish metrics, reports and forecasts from warehouse tables for use in dashboards."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.analytics import customers, metrics, products, revenue
from tillhouse.analytics.attribution import attribute_orders
from tillhouse.analytics.identity import identity_clusters
from tillhouse.analytics.orders import status_durations
from tillhouse.entities import ORDERS
from tillhouse.functions.statuses import is_completed
from tillhouse.learning.forecasts import CHURN, LOG_SPEND
from tillhouse.learning.jobs import forecast_next_horizon, segment_customers
from tillhouse.models.intermediate import build_buyer_summary, compute_fanout_totals
from tillhouse.models.marts import build_completed_order_fact
from tillhouse.plans.stored import Stored
from tillhouse.storage.table import Table

REPORTS: dict[str, Callable[[Stored], DataFrame]] = {
    "total_revenue": lambda ctx: metrics.compute_metric(
        metrics.TOTAL_REVENUE, ctx["fct_orders"]
    ),
    "completed_revenue": lambda ctx: metrics.compute_metric(
        metrics.TOTAL_REVENUE, ctx["fct_orders"].filter(is_completed())
    ),
    "order_count": lambda ctx: metrics.compute_metric(
        metrics.ORDER_COUNT, ctx["fct_orders"]
    ),
    "avg_order_value": lambda ctx: metrics.compute_metric(
        metrics.AVG_ORDER_VALUE, ctx["fct_orders"]
    ),
    "monthly_revenue": lambda ctx: revenue.monthly_revenue(
        ctx["fct_orders"], ctx.as_of
    ),
    "order_value_quantiles": lambda ctx: revenue.order_value_quantiles(
        ctx["fct_orders"]
    ),
    "completed_orders": lambda ctx: build_completed_order_fact(
        ctx["stg_orders"], ctx["dim_customers"], ctx.run_time
    ),
    "status_durations": lambda ctx: status_durations(ctx.feed(ORDERS)),
    "buyers": lambda ctx: build_buyer_summary(
        ctx["stg_customers"], ctx["stg_orders"], ctx.as_of, ctx.warehouse.settings
    ),
    "customer_totals": lambda ctx: compute_fanout_totals(
        ctx["stg_customers"], ctx["stg_orders"], ctx["stg_order_items"]
    ),
    "customer_dashboard": lambda ctx: customers.summarize_by_status(
        ctx["int_customer_orders_summary"]
    ),
    "rfm_scores": lambda ctx: customers.score_rfm(
        customers.build_rfm_profiles(ctx["stg_orders"], ctx.as_of)
    ),
    "cohorts": lambda ctx: customers.compute_cohort_values(
        ctx["stg_orders"], ctx.as_of
    ),
    "status_transitions": lambda ctx: customers.status_transitions(
        ctx["stg_customers"], ctx["stg_orders"], ctx.as_of
    ),
    "active_customers": lambda ctx: customers.estimate_active_customers(
        ctx["stg_orders"],
        ctx.as_of - timedelta(days=365),
        ctx.as_of - timedelta(days=1),
    ),
    "identity_clusters": lambda ctx: identity_clusters(ctx["bronze_customers"]),
    "top_products": lambda ctx: products.top_products(
        ctx["fct_order_items"], ctx["dim_customers"], ctx["dim_products"]
    ),
    "category_sales": lambda ctx: products.category_sales(ctx["fct_order_items"]),
    "product_pairs": lambda ctx: products.find_product_pairs(
        ctx["stg_order_items"], ctx["stg_orders"]
    ),
    "campaign_attribution": lambda ctx: attribute_orders(
        ctx.contacts(), ctx["stg_orders"]
    ),
    "customer_segments": lambda ctx: segment_customers(
        ctx.warehouse, ctx["stg_orders"], ctx.as_of
    ),
    "churn_forecast": lambda ctx: forecast_next_horizon(
        ctx.warehouse, CHURN, ctx["stg_orders"], ctx.as_of
    ),
    "spend_forecast": lambda ctx: forecast_next_horizon(
        ctx.warehouse, LOG_SPEND, ctx["stg_orders"], ctx.as_of
    ),
}


def publish_report(stored: Stored, name: str) -> Table:
    """Overwrite the table ``reports/<name>``. Readers see the previous version until the write completes."""
    return stored.warehouse.table("reports", name).replace(REPORTS[name](stored))
