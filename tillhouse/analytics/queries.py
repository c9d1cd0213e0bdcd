"""Metric and report queries, computed from scratch from a directory of exported raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, metrics, orders, products, revenue
from tillhouse.analytics.attribution import attribute_orders
from tillhouse.analytics.identity import identity_clusters
from tillhouse.dataset import AS_OF, Dataset
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.functions.statuses import is_completed
from tillhouse.operators.frames import create_inline_table, union_all
from tillhouse.operators.latest import latest_rows
from tillhouse.sources.queries import campaign_load
from tillhouse.storage.scratch import materialize

LAST_YEAR = (date(2025, 1, 1), date(2025, 12, 31))
BUYER_COUNT = metrics.Metric(
    "count(DISTINCT customer_id)", ("month", "quarter"), ("customer_country",)
)
METRIC_REQUESTS = (
    ("total_revenue", "quarter", ["customer_country"]),
    ("order_count", "week", []),
    ("avg_order_value", "year", []),
    ("buyer_count", "quarter", ["customer_country"]),
    ("order_count", "year", []),
    ("avg_order_value", "month", ["customer_country"]),
)


def metric_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue at every time grain, for every combination of country, year and month."""
    return metrics.compute_metric(
        metrics.TOTAL_REVENUE, Dataset(spark, data_dir).order_figures()
    )


def metric_completed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``metric_total_revenue`` breakdowns for completed orders only."""
    return metrics.compute_metric(
        metrics.TOTAL_REVENUE,
        Dataset(spark, data_dir).order_figures().filter(is_completed()),
    )


def metric_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and completed orders by day, week and month."""
    return metrics.compute_metric(
        metrics.ORDER_COUNT, Dataset(spark, data_dir).order_figures()
    )


def metric_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value by day, month and year.

    Orders are weighted equally at each grain: a monthly value is not an average of daily averages.
    """
    return metrics.compute_metric(
        metrics.AVG_ORDER_VALUE, Dataset(spark, data_dir).order_figures()
    )


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue dashboard, with one row per country and month.

    Each row includes prior-month, prior-year and year-to-date revenue, and the country's share of the month.
    """
    return revenue.monthly_revenue(Dataset(spark, data_dir).order_figures(), AS_OF)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country and year.

    Unlike the mean, the median and upper percentiles are robust to a few very large orders.
    """
    return revenue.order_value_quantiles(Dataset(spark, data_dir).order_figures())


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dashboard, with one row per country and status.

    Each row includes the customer count and share, buyer and repeat buyer counts, and total and median spend.
    """
    return customers.summarize_by_status(Dataset(spark, data_dir).customer_summary())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    Each score is the customer's quintile among all buyers, which supports rule-based campaign segmentation.
    """
    return customers.score_rfm(
        customers.build_rfm_profiles(
            Dataset(spark, data_dir).table("stg_orders"), AS_OF
        )
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative lifetime value for each first-purchase cohort."""
    return customers.compute_cohort_values(
        Dataset(spark, data_dir).table("stg_orders"), AS_OF
    )


def customer_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly customer transitions between Active, At Risk and Inactive over two years."""
    dataset = Dataset(spark, data_dir)
    return customers.status_transitions(
        dataset.table("stg_customers"), dataset.live_orders(), AS_OF
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and engaged customer counts for each day of the last year."""
    return customers.estimate_active_customers(
        Dataset(spark, data_dir).table("stg_orders"), *LAST_YEAR
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to an identity cluster based on shared email addresses and phone numbers.

    A person who registered several times counts as several customers, which deduplication by ID cannot detect.
    """
    return identity_clusters(Dataset(spark, data_dir).bronze(CUSTOMERS))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five best-selling products."""
    dataset = Dataset(spark, data_dir)
    return products.top_products(
        *map(dataset.table, ("fct_order_items", "dim_customers", "dim_products"))
    )


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales at each level of the product hierarchy."""
    return products.category_sales(Dataset(spark, data_dir).table("fct_order_items"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that were bought together in at least three orders.

    A lift above 1 means the products co-occur more often than they would if bought independently.
    """
    dataset = Dataset(spark, data_dir)
    return products.find_product_pairs(
        dataset.latest(ORDER_ITEMS, "product_id"), dataset.table("stg_orders")
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every order to its customer's details as of the order date, including change feed records.

    Joining to the current dimension instead would attribute historical sales to the customer's current country.
    """
    dataset = Dataset(spark, data_dir)
    latest = latest_rows(
        dataset.bronze_and_feed(ORDERS),
        ORDERS.keys,
        ["customer_id", "order_date", "order_amount"],
    )
    return orders.join_customers_as_of(latest, dataset.bronze_and_feed(CUSTOMERS))


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and durations from the order change feed."""
    return orders.status_durations(Dataset(spark, data_dir).feed(ORDERS))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's cost with its attributed orders.

    Uses last-touch attribution: each order is credited once, to the customer's last contact in the prior seven days.
    """
    return attribute_orders(
        campaign_load(spark, data_dir), Dataset(spark, data_dir).table("stg_orders")
    )


def metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the numbered metric requests, including one for a caller-defined metric, and union the results.

    A request for an undeclared grain or dimension yields a single ``refusal`` row without failing the other requests.
    """
    required_cols = "order_date", "customer_id", "customer_country", "total_order_value"
    order_fact = materialize(
        Dataset(spark, data_dir).order_figures().select(*required_cols)
    )

    def run_request(request: tuple) -> DataFrame:
        try:
            return metrics.query_metric(
                order_fact,
                *request,
                metrics=metrics.METRICS | {"buyer_count": BUYER_COUNT},
            )
        except metrics.UndeclaredError as error:
            return create_inline_table(spark, [(error.kind,)], ["refusal"])

    results = enumerate(map(run_request, METRIC_REQUESTS), start=1)
    return union_all(
        (
            df.selectExpr(f"{request_no} AS request_no", "*")
            for request_no, df in results
        ),
        pad=True,
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving and corrected feed records change previously reported revenue by month and country."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_restatement(
        dataset.order_figures(), dataset.order_figures(with_feeds=True), before=AS_OF
    )
