"""Entry points that run the builds and the nightly job from scratch on a directory of exported raw tables."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.bronze.archive import archive_old_rows
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import AS_OF, LAST_RUN, NEXT_RUN, Dataset
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.models.history import Snapshot
from tillhouse.models.staging import stage_customers
from tillhouse.operators.changes import drift
from tillhouse.operators.frames import union_all
from tillhouse.operators.latest import latest_rows
from tillhouse.plans.backfill import backfill_orders
from tillhouse.plans.build import build_models
from tillhouse.plans.catalog import MODELS, resolve_upstream_tables
from tillhouse.plans.control_totals import (
    control_totals,
    compute_tier_totals,
    compute_table_totals,
)
from tillhouse.plans.high_water import stage_customers_from_watermark
from tillhouse.plans.nightly import NightlyJob
from tillhouse.plans.refresh import RUN_AUDIT_COLUMNS
from tillhouse.plans.settings_impact import settings_impact
from tillhouse.plans.stored import read_stored
from tillhouse.plans.takeover import import_warehouse
from tillhouse.quality.gates import gate_orders
from tillhouse.rules import Settings
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import Capture
from tillhouse.sources.line_archive import RestoredFiles
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

NEXT_RUN_PREVIOUS_DAY = datetime(2026, 1, 31)
LAST_QUARTER = (date(2025, 10, 1), date(2025, 12, 31))
STRICTER_SETTINGS = Settings(
    first_checkpoint=datetime(2025, 12, 1),
    active_customer_days=14,
    at_risk_customer_days=60,
    min_order_amount=Decimal("5"),
    max_order_amount=Decimal("1000"),
    max_discount_rate=Decimal("0.2"),
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return control totals for all landing, bronze, silver and gold tables.

    The job extracts the feeds and campaign files, merges them into bronze, builds the models, and runs all tests and
    quality gates. A failed test marks the run as failed in the run log but does not roll back the tables.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = import_warehouse(
        Warehouse.temporary(spark), dataset.bronze, with_history=False
    )
    feeds = {entity: dataset.feed(entity) for entity in ENTITIES}
    inbox = RestoredFiles(dataset.campaign_lines()).deliver().inbox
    NightlyJob(warehouse, feeds, campaign_inbox=inbox).run(NEXT_RUN)
    return control_totals(warehouse)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals after two incremental runs, the second of which stops after bronze and is restarted.

    The restart relies only on persisted state and must not lose or duplicate rows.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = import_warehouse(
        Warehouse.temporary(spark), dataset.bronze, with_history=False
    )
    build_models(warehouse, LAST_RUN, full_refresh=True)
    feeds = {entity: dataset.feed(entity) for entity in ENTITIES}
    first_run_feeds = {
        entity: feed.filter(
            col("_loaded_at") < timestamp_ntz_literal(NEXT_RUN_PREVIOUS_DAY)
        )
        for entity, feed in feeds.items()
    }
    NightlyJob(warehouse, first_run_feeds, capture=Capture.ARRIVAL_TIME).run(
        NEXT_RUN_PREVIOUS_DAY, last_stage="marts"
    )
    NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME).run(
        NEXT_RUN, last_stage="bronze"
    )
    NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME).run(
        NEXT_RUN, last_stage="marts"
    )
    return control_totals(warehouse, [*MODELS, ORDERS.feed])


def full_refresh_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models from bronze, layer by layer, and return their control totals.

    Use a full refresh to recover after a model or a business rule has changed.
    """
    return control_totals(Dataset(spark, data_dir).warehouse_with(*MODELS), MODELS)


def backfill_orders_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late changes to last quarter's orders and return the main columns of the order fact table.

    Late changes older than the nightly checkpoint are never extracted. A backfill ingests them without a rebuild.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with("fct_orders")
    backfill_orders(warehouse, dataset.feed(ORDERS), *LAST_QUARTER, NEXT_RUN)
    fact_df = MODELS["fct_orders"].table(warehouse).read()
    return fact_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "gross_order_amount",
        "total_order_value",
        "distinct_products",
        "customer_order_sequence",
        "customer_cumulative_spend",
    )


def stg_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after upserting the feed rows at or after the high watermark."""
    dataset = Dataset(spark, data_dir)
    table = MODELS["stg_customers"].table(Warehouse.temporary(spark))
    stage_customers_from_watermark(table, dataset.bronze(CUSTOMERS), LAST_RUN)
    return stage_customers_from_watermark(
        table, dataset.feed(CUSTOMERS), NEXT_RUN
    ).read()


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that differ between a watermark-based load and a full refresh.

    A watermark-based load misses late records and never deletes rows. The row count shows when a full refresh is due.
    """
    customers = latest_rows(
        Dataset(spark, data_dir).bronze_and_feed(CUSTOMERS), CUSTOMERS.keys
    )
    rebuilt_df = stage_customers(customers, NEXT_RUN)
    return drift(
        stg_customers_incremental(spark, data_dir),
        rebuilt_df,
        CUSTOMERS.keys,
        ignore=RUN_AUDIT_COLUMNS,
    )


def stg_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders after an incremental update for changed orders and customers.

    Unchanged orders are also inserted or deleted along with their customer, so that the table matches a full rebuild.
    """
    return _run_incremental_update(spark, data_dir, "stg_orders")


def stg_order_items_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order lines after an update that reads only changed lines and merges them on the composite key."""
    return _run_incremental_update(spark, data_dir, "stg_order_items")


def stg_products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver products after an update that reads only the changed products."""
    return _run_incremental_update(spark, data_dir, "stg_products")


def customer_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary after re-aggregating only the affected customers.

    Their totals cover their full history. Recency and status are recalculated for all customers as of the new date.
    """
    return _run_incremental_update(spark, data_dir, "int_customer_orders_summary")


def fct_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after an incremental update that keeps sequences and cumulative spend correct.

    A late, corrected or cancelled order affects the customer's subsequent orders, so those are recomputed too.
    """
    return _run_incremental_update(spark, data_dir, "fct_orders")


def fct_order_items_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line fact table after an incremental update for changed lines, orders, customers and products."""
    return _run_incremental_update(spark, data_dir, "fct_order_items")


def late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer attributes before and after a late-arriving customer dimension is refreshed.

    The fact table retains orders whose customer is missing from the dimension, and these orphans fail the quality
    gate. Refreshing the dimension then repairs only those customers' rows.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with("fct_orders")
    required_tables = resolve_upstream_tables("fct_orders")
    run_in_parallel(
        spark,
        lambda entity: Bronze(warehouse, entity).merge_latest(dataset.feed(entity)),
        (CUSTOMERS, ORDERS),
    )

    def build_and_run_gates(names: set[str]) -> DataFrame:
        build_models(warehouse, NEXT_RUN, names=names)
        fact_df = read_stored(warehouse, "fct_orders")
        customers_df = read_stored(warehouse, "dim_customers")
        gate_results = gate_orders(
            warehouse,
            Bronze(warehouse, ORDERS).current(),
            fact_df,
            customers_df,
            NEXT_RUN,
        ).results
        orphan_count = (
            gate_results.filter("layer = 'gold' AND gate = 'orphaned_orders'")
            .first()
            .violations
        )
        return fact_df.selectExpr(
            "order_id",
            "customer_id",
            "email",
            "customer_country",
            f"{orphan_count}L AS orphans",
        )

    stale_df = materialize(
        build_and_run_gates(required_tables - {"dim_customers"})
    ).alias("stale")
    return (
        build_and_run_gates(required_tables)
        .alias("now")
        .join(stale_df, "order_id", "left")
        .selectExpr(
            "order_id",
            "now.customer_id",
            "stale.customer_country IS NULL AS was_orphan",
            "stale.email AS stale_email",
            "stale.customer_country AS stale_country",
            "now.email",
            "now.customer_country",
            "stale.orphans AS orphans_before",
            "now.orphans AS orphans_after",
        )
    )


def warehouse_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an existing warehouse and return control totals for both bronze tiers, the models and customer history.

    The raw tables are imported and their old rows archived. A nightly run then applies every change, regardless of
    its age or its record's storage tier, and rows that have since aged out are archived too.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def archive_bronze(as_of: date) -> None:
        run_in_parallel(
            spark,
            lambda entity: archive_old_rows(Bronze(warehouse, entity), as_of),
            ENTITIES,
        )

    import_warehouse(warehouse, dataset.bronze)
    archive_bronze(AS_OF)
    full_history_warehouse = Warehouse(
        spark, warehouse.root, Settings(first_checkpoint=datetime.min)
    )
    feeds = {entity: dataset.feed(entity) for entity in ENTITIES}
    NightlyJob(full_history_warehouse, feeds, snapshots=True).run(
        NEXT_RUN, last_stage="marts"
    )
    archive_bronze(NEXT_RUN.date())
    snapshot_totals = compute_table_totals(
        Snapshot(warehouse, CUSTOMERS).read(), "snapshot_customers", "snapshot"
    )
    return union_all(
        [
            compute_tier_totals(warehouse),
            control_totals(warehouse, MODELS),
            snapshot_totals,
        ]
    )


def run_settings_impact(
    spark: SparkSession, data_dir: str, settings: Settings = STRICTER_SETTINGS
) -> DataFrame:
    """Count the changes, customers and orders that are classified differently under ``settings`` than the defaults."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.latest(ORDERS, "order_amount", "discount_amount")
    return settings_impact(
        settings, dataset.feed(CUSTOMERS), dataset.customer_summary(), orders
    )


def _run_incremental_update(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Build a model and its inputs, merge the feeds into bronze, update incrementally, and return the model's rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with(model_name)
    required_tables = resolve_upstream_tables(model_name)
    source_entities = [
        entity for entity in ENTITIES if entity.bronze in required_tables
    ]
    run_in_parallel(
        spark,
        lambda entity: Bronze(warehouse, entity).merge_latest(dataset.feed(entity)),
        source_entities,
    )
    build_models(warehouse, NEXT_RUN, names=required_tables)
    return MODELS[model_name].table(warehouse).read()
