"""Queries that replay exported raw tables through the streaming jobs in several deliveries, restarting after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import NEXT_RUN, Dataset
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity
from tillhouse.plans.catalog import Model
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.line_archive import RestoredFiles
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads, orders, summaries
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import drain


def stream_campaign_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older half of the campaign files, restart, ingest the rest, and return the contacts."""
    warehouse = Warehouse.temporary(spark)
    files = RestoredFiles(Dataset(spark, data_dir).campaign_lines())
    writer = loads.ingest_campaigns(warehouse, files.inbox)
    is_older = (
        col("modified_at")
        <= files.listing.agg(percentile_approx("modified_at", 0.5)).scalar()
    )
    for file_filter in (is_older, ~is_older):
        files.deliver(file_filter)
        drain(writer)
    return files.with_real_names(Campaigns(warehouse).contacts.read()).drop("folder")


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed in micro-batches and return the bronze customers."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bronze = Bronze(warehouse, CUSTOMERS).import_history(dataset.bronze(CUSTOMERS))
    replay(
        _load_feeds(dataset, CUSTOMERS),
        partial(loads.upsert_bronze, warehouse, CUSTOMERS),
    )
    return bronze.table.read()


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated order changes that arrived on time.

    Redeliveries are dropped. Rows that have a null key or are over a day late go to a side table for backfill.
    """
    warehouse = Warehouse.temporary(spark)
    replay(
        _load_feeds(Dataset(spark, data_dir), ORDERS),
        partial(orders.deduplicate_changes, warehouse),
        stateful=True,
    )
    return orders.OrderTables(warehouse).changes.read().select(*orders.CHANGE_COLUMNS)


def stream_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order change with its customer's country, its route and any quarantine reasons."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with("dim_customers")
    replay(_load_feeds(dataset, ORDERS), partial(orders.validate_changes, warehouse))
    tables = orders.OrderTables(warehouse)
    output_cols = [
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "status",
        "_updated_at",
        "customer_country",
    ]
    return (
        tables.accepted.read()
        .unionByName(tables.quarantined.read())
        .select(*output_cols, "route", "reasons")
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per order date after applying streamed cancellations, returns and corrections."""
    return _run_streaming_summary(Dataset(spark, data_dir), summaries.DAILY_REVENUE)


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend and status after applying the streamed order changes."""
    return _run_streaming_summary(Dataset(spark, data_dir), summaries.CUSTOMER_SPEND)


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join newly placed orders to the lines that arrived within a day of them.

    Orders and lines come from separate feeds, and either may arrive first.
    """
    warehouse = Warehouse.temporary(spark)
    feeds = _load_feeds(Dataset(spark, data_dir), ORDERS, ORDER_ITEMS)
    replay(feeds, partial(orders.pair_orders_with_lines, warehouse), stateful=True)
    return orders.OrderTables(warehouse).placed_lines.read()


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed's total, late and invalid row counts over 24-hour sliding windows.

    A window's status is ``warn`` with any invalid row and ``error`` with more than ten. This surfaces problems hours
    before the nightly tests would.
    """
    warehouse = Warehouse.temporary(spark)
    replay(
        _load_feeds(Dataset(spark, data_dir), ORDERS),
        partial(orders.monitor_feed, warehouse),
    )
    return orders.OrderTables(warehouse).monitor.read()


def _load_feeds(dataset: Dataset, *entities: Entity) -> dict[Entity, DataFrame]:
    return {entity: dataset.feed(entity) for entity in entities}


def _run_streaming_summary(dataset: Dataset, model: Model) -> DataFrame:
    warehouse = Warehouse.temporary(dataset.spark)
    Bronze(warehouse, ORDERS).import_history(dataset.bronze(ORDERS))
    job = partial(
        summaries.maintain_summaries, warehouse, summaries=[model], run_time=NEXT_RUN
    )
    replay(_load_feeds(dataset, ORDERS), job)
    return model.table(warehouse).read()
