"""Bronze jobs, run from scratch against an exported directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.archive import archive_old_rows, build_tier_report
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import AS_OF, NEXT_RUN, Dataset
from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.operators.latest import latest_rows, get_latest_rows_with_counts
from tillhouse.session import run_in_parallel
from tillhouse.storage.warehouse import Warehouse


def bronze_customers_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the customer table and load it from the feed with default metadata values. Creation is idempotent."""
    customers = latest_rows(
        Dataset(spark, data_dir).feed(CUSTOMERS), CUSTOMERS.keys, CUSTOMERS.attributes
    )
    bronze = (
        Bronze(Warehouse.temporary(spark), CUSTOMERS)
        .create()
        .insert(customers, NEXT_RUN)
    )
    return bronze.create().table.read()


def bronze_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into bronze twice, simulating a retry, and return the table.

    A customer is only updated by a strictly newer change, so stale and duplicate records have no effect.
    ``_operation`` records whether a row's last write was an insert or an update.
    """
    dataset = Dataset(spark, data_dir)
    return (
        _merge_feed(dataset, CUSTOMERS)
        .merge_newer(dataset.feed(CUSTOMERS), NEXT_RUN)
        .table.read()
    )


def bronze_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into bronze and return the table.

    A strictly newer change replaces the whole row. Orders are not filtered by status or amount at this stage.
    """
    return _merge_feed(Dataset(spark, data_dir), ORDERS).table.read()


def bronze_order_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order item feed into bronze by order ID and line number, and return the table."""
    return _merge_feed(Dataset(spark, data_dir), ORDER_ITEMS).table.read()


def bronze_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into bronze and return the table."""
    return _merge_feed(Dataset(spark, data_dir), PRODUCTS).table.read()


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each raw order, with its row count before deduplication.

    Retries leave duplicates and stale versions in bronze, which aggregations would otherwise double-count.
    """
    return get_latest_rows_with_counts(
        Dataset(spark, data_dir).bronze(ORDERS), ORDERS.keys
    )


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old rows from copies of the bronze tables and summarize each storage tier by load month.

    The archive tier can use cheaper storage. Models read both tiers, so archiving does not affect their results.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def copy_and_archive(entity: Entity) -> Bronze:
        bronze = Bronze(warehouse, entity)
        bronze.table.replace(dataset.bronze(entity))
        archive_old_rows(bronze, AS_OF)
        return bronze

    return build_tier_report(run_in_parallel(spark, copy_and_archive, ENTITIES))


def _merge_feed(dataset: Dataset, entity: Entity) -> Bronze:
    bronze = Bronze(Warehouse.temporary(dataset.spark), entity).import_history(
        dataset.bronze(entity)
    )
    return bronze.merge_newer(dataset.feed(entity), NEXT_RUN)
