"""Run data quality tests, gates and audits from scratch on a directory of exported raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import AS_OF, LAST_RUN, NEXT_RUN, Dataset
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS
from tillhouse.models.marts import with_customer_history, with_order_metrics
from tillhouse.models.staging import is_valid_customer
from tillhouse.plans.stored import read_stored
from tillhouse.quality import amounts, feeds, profiles, reconciliation
from tillhouse.quality.anomalies import detect_volume_anomalies
from tillhouse.quality.gates import check_freshness, gate_orders
from tillhouse.quality.runner import run_suite, store_failures
from tillhouse.quality.suites import SUITES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the raw customers and orders.

    The source enforces no primary or foreign key constraints, so the results show what staging will have to drop.
    """
    return run_suite(
        Warehouse.temporary(spark), "source", Dataset(spark, data_dir).table, LAST_RUN
    ).results


def silver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the staged customers, staged orders and customer summary."""
    return _run_suite_on_stored_models(Dataset(spark, data_dir), "silver")


def dimension_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the customer and product dimensions."""
    return _run_suite_on_stored_models(Dataset(spark, data_dir), "dimension")


def fact_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on the order fact table. Product columns are not built because no test uses them."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.table("dim_customers")
    order_fact = materialize(
        with_order_metrics(
            with_customer_history(dataset.store("stg_orders")), customers
        )
    )
    tables = {"fct_orders": order_fact, "dim_customers": customers}
    return run_suite(Warehouse.temporary(spark), "fact", tables.get, LAST_RUN).results


def stored_order_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the raw order rows that fail each source test, for debugging."""
    checks = SUITES["source"][ORDERS.bronze]
    failures_table = store_failures(
        Warehouse.temporary(spark),
        ORDERS.bronze,
        checks,
        Dataset(spark, data_dir).table,
        AS_OF,
    )
    columns = [
        "check_name",
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "status",
        "_updated_at",
    ]
    return failures_table.read().select(*columns)


def order_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for negative-amount, future-dated and orphaned orders before and after cleaning.

    Any violation in gold fails the run. The bronze counts show how much the cleaning removed.
    """
    dataset = Dataset(spark, data_dir)
    tables = (
        dataset.latest(ORDERS),
        dataset.order_figures(),
        dataset.table("dim_customers"),
    )
    return gate_orders(Warehouse.temporary(spark), *tables, LAST_RUN).results


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold tables and feeds that are stale when the next run starts.

    A stalled feed fails no other test, so only the freshness check detects it.
    """
    dataset = Dataset(spark, data_dir)
    tables = {
        "dim_customers": dataset.latest(CUSTOMERS).filter(is_valid_customer()),
        "fct_orders": dataset.order_figures(),
        **{entity.feed: dataset.feed(entity) for entity in ENTITIES},
    }
    return check_freshness(Warehouse.temporary(spark), tables, NEXT_RUN).results


def order_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose amount or discount rate is out of range."""
    return amounts.find_range_violations(
        Dataset(spark, data_dir).latest(ORDERS, "order_amount", "discount_amount")
    )


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the negative values in each monetary column in bronze."""
    return amounts.check_not_negative(
        Warehouse.temporary(spark), Dataset(spark, data_dir).bronze
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, order and product foreign keys that have no parent row in bronze.

    A parent row that is pending in its feed arrives with the next merge. The rest must be requested from the source.
    """
    dataset = Dataset(spark, data_dir)
    return reconciliation.orphans(dataset.bronze, dataset.feed)


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the customers rejected by staging.

    Each row reports all rejection reasons and the orders dropped as a result, so fixes can be prioritized by impact.
    """
    dataset = Dataset(spark, data_dir)
    orders = dataset.latest(ORDERS, "customer_id", "order_amount")
    rejected_df = reconciliation.find_rejected_customers(
        dataset.latest(CUSTOMERS), orders
    )
    return (
        Warehouse.temporary(spark)
        .table("quarantine", "customers")
        .replace(rejected_df)
        .read()
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the orders rejected by staging."""
    dataset = Dataset(spark, data_dir)
    rejected_df = reconciliation.find_rejected_orders(
        dataset.latest(ORDERS), dataset.table("stg_customers")
    )
    return (
        Warehouse.temporary(spark)
        .table("quarantine", "orders")
        .replace(rejected_df)
        .read()
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email address shared by multiple staged customers, with the list of those customers.

    These are the values that fail the email uniqueness test.
    """
    return reconciliation.group_duplicate_emails(
        Dataset(spark, data_dir).table("stg_customers")
    )


def duplicate_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged customer with a duplicate email address."""
    return reconciliation.find_duplicate_email_accounts(
        Dataset(spark, data_dir).table("stg_customers")
    )


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders that do not reconcile with their line items.

    Revenue by order and revenue by product have the same total only if the result is empty.
    """
    dataset = Dataset(spark, data_dir)
    return reconciliation.find_order_line_mismatches(
        dataset.latest(ORDERS, "order_amount", "item_count"),
        dataset.latest(ORDER_ITEMS, "line_total"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order row counts and amounts by month and bronze-to-silver outcome.

    The counts sum to the raw table's row count, so every row is accounted for.
    """
    dataset = Dataset(spark, data_dir)
    return reconciliation.order_outcomes(
        dataset.bronze(ORDERS), dataset.table("stg_customers")
    )


def merge_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of each feed into its bronze table and count the outcomes.

    A high number of replays or stale keys suggests that the source is resending old data.
    """
    dataset = Dataset(spark, data_dir)
    return feeds.merge_outcomes(dataset.bronze, dataset.feed)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and out-of-order changes in the order feed per day, with the required backfill start date."""
    return feeds.late_arrivals(Dataset(spark, data_dir).feed(ORDERS))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order volume with a trailing four-week baseline.

    A sharp drop usually indicates an outage, while a spike indicates a sale or a duplicate load.
    """
    return detect_volume_anomalies(
        Dataset(spark, data_dir).latest(ORDERS, "order_date"), AS_OF
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every bronze column.

    This takes a single scan and does not shuffle the rows, so it is a cheap check to run before the exact tests.
    """
    return profiles.profile_columns(Dataset(spark, data_dir).bronze)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and customers that account for at least 0.1% of raw line items or orders, respectively.

    These best sellers and shared accounts are the keys that cause join skew.
    """
    return profiles.find_hot_keys(Dataset(spark, data_dir).bronze)


def _run_suite_on_stored_models(dataset: Dataset, suite: str) -> DataFrame:
    warehouse = dataset.warehouse_with(*SUITES[suite])
    return run_suite(
        warehouse, suite, partial(read_stored, warehouse), LAST_RUN
    ).results
