"""Silver and gold model queries, each built from scratch from a directory of exported raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import AS_OF, LAST_RUN, Dataset
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Entity
from tillhouse.models.history import Snapshot, get_attribute_changes, upsert_scd1
from tillhouse.models.intermediate import build_buyer_summary, compute_fanout_totals
from tillhouse.models.marts import build_completed_order_fact
from tillhouse.plans.catalog import MODELS
from tillhouse.storage.warehouse import Warehouse


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per valid customer.

    A customer is valid if their latest version has a first and last name, an email address and a supported country.
    """
    return Dataset(spark, data_dir).store("stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid order placed by a valid customer.

    An order is valid if its latest version has a positive amount and was neither cancelled nor returned. All sales
    metrics are derived from this table.
    """
    return Dataset(spark, data_dir).store("stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and line number."""
    return Dataset(spark, data_dir).store("stg_order_items")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each product."""
    return Dataset(spark, data_dir).store("stg_products")


def int_customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals, recency and status for each customer.

    Marketing uses the status to identify churn risk: Active up to 30 days after the last order, At Risk up to
    90, and Inactive after that or if the customer has no orders.
    """
    dataset = Dataset(spark, data_dir)
    return dataset.store("int_customer_orders_summary", dataset.customer_summary())


def int_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and distinct order and customer counts for each product.

    Products with no sales are included with zero totals.
    """
    return Dataset(spark, data_dir).store("int_product_performance")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the persisted silver customers table."""
    return (
        MODELS["dim_customers"]
        .table(Dataset(spark, data_dir).warehouse_with("dim_customers"))
        .read()
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the persisted silver products table."""
    return (
        MODELS["dim_products"]
        .table(Dataset(spark, data_dir).warehouse_with("dim_products"))
        .read()
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the first order date through the last.

    Reports can join to it to include days with no sales.
    """
    return Dataset(spark, data_dir).store("dim_date")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with customer and product attributes, amounts, order sequence and cumulative spend.

    The grain is one row per staged order, so analysts can aggregate it without joins or double counting.
    """
    dataset = Dataset(spark, data_dir)
    dataset.store("stg_orders")
    return dataset.store("fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with order and product attributes."""
    return Dataset(spark, data_dir).store("fct_order_items")


def fct_orders_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a narrow fact table of completed orders.

    Order sequence and cumulative spend cover completed orders only, so open orders do not affect them.
    """
    dataset = Dataset(spark, data_dir)
    return build_completed_order_fact(
        dataset.store("stg_orders"), dataset.table("dim_customers"), LAST_RUN
    )


def customer_summary_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, recency and status for customers with at least one valid order."""
    dataset = Dataset(spark, data_dir)
    return build_buyer_summary(
        dataset.table("stg_customers"), dataset.live_orders(), AS_OF
    )


def fanout_safe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, line count and spend, alongside the totals inflated by join fan-out.

    Joining orders to order lines duplicates each order once per line. The difference between the two sets of totals
    shows how much a report that aggregates after that join would overcount.
    """
    dataset = Dataset(spark, data_dir)
    line_keys = (
        dataset.bronze(ORDER_ITEMS).select(*ORDER_ITEMS.keys).dropna().distinct()
    )
    return compute_fanout_totals(
        dataset.table("stg_customers"), dataset.live_orders(), line_keys
    )


def dim_customers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer attributes after an SCD Type 1 upsert of the feed, with each customer's change type."""
    return _build_scd1_dimension(Dataset(spark, data_dir), CUSTOMERS)


def dim_products_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog after an SCD Type 1 upsert of the feed, with each product's change type."""
    return _build_scd1_dimension(Dataset(spark, data_dir), PRODUCTS)


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from bronze and the feed, with a validity period for each version.

    The dimension holds only the current state. This table supports point-in-time lookups of country and contact data.
    """
    return _build_snapshot(Dataset(spark, data_dir), CUSTOMERS)


def snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, category and list price, with validity periods."""
    return _build_snapshot(Dataset(spark, data_dir), PRODUCTS)


def customer_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer attribute change, with its timestamp and the old and new values."""
    return get_attribute_changes(
        CUSTOMERS, Dataset(spark, data_dir).bronze_and_feed(CUSTOMERS)
    )


def _build_scd1_dimension(dataset: Dataset, entity: Entity) -> DataFrame:
    dimension = Warehouse.temporary(dataset.spark).table(
        "gold", f"dim_{entity.name}_scd1", entity.keys
    )
    upsert_scd1(dimension, entity, dataset.bronze(entity))
    return upsert_scd1(dimension, entity, dataset.feed(entity)).read()


def _build_snapshot(dataset: Dataset, entity: Entity) -> DataFrame:
    snapshot = Snapshot(Warehouse.temporary(dataset.spark), entity)
    return (
        snapshot.apply(dataset.bronze(entity))
        .apply(dataset.feed(entity))
        .read()
        .drop("ended_by_deletion")
    )
