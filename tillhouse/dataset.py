"""Read a directory of exported raw tables and expose the models as views over it.

An export contains a snapshot of the four bronze tables after a nightly load, the four change feeds for the following
month, and the raw lines of the campaign and seed files, each stored as ``<name>.parquet``. Each package's ``queries``
module runs that package's jobs from scratch against an export and returns the results.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import (
    ENTITIES_BY_BRONZE_NAME,
    CUSTOMERS,
    ID,
    ORDERS,
    TEXT,
    Entity,
    build_schema,
)
from tillhouse.functions.statuses import is_valid_sale
from tillhouse.models.intermediate import customer_orders_summary
from tillhouse.models.marts import with_order_metrics
from tillhouse.models.staging import stage_customers
from tillhouse.operators.changes import OPERATION_COLUMN
from tillhouse.operators.latest import latest_rows
from tillhouse.plans.build import build_models
from tillhouse.plans.catalog import MODELS, resolve_upstream_tables
from tillhouse.sources.line_archive import LINE_SCHEMA
from tillhouse.storage.warehouse import Warehouse

# Run times of the load that produced the bronze snapshot and of the next run, which ingests the feeds.
LAST_RUN = datetime(2026, 1, 1, 2)
NEXT_RUN = datetime(2026, 2, 1, 2)
AS_OF = LAST_RUN.date()


class Dataset:
    """Reads an export with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._models: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def bronze(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.bronze_schema).parquet(
            self.path(entity.bronze)
        )

    def feed(self, entity: Entity, with_operation: bool = False) -> DataFrame:
        """Read a change feed. ``with_operation`` includes the column that marks deletions (null if absent)."""
        schema = (
            entity.feed_schema.add(OPERATION_COLUMN, TEXT)
            if with_operation
            else entity.feed_schema
        )
        return self.spark.read.schema(schema).parquet(self.path(entity.feed))

    def bronze_and_feed(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(entity.feed_schema).parquet(
            self.path(entity.bronze), self.path(entity.feed)
        )

    def campaign_lines(self) -> DataFrame:
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path("campaign_lines"))

    def lookup_lines(self) -> DataFrame:
        return self.spark.read.schema(build_schema(line_no=ID, line_text=TEXT)).parquet(
            self.path("lookup_lines")
        )

    def latest(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the latest bronze row per key. If ``columns`` are given, select only those and the keys."""
        return latest_rows(self.bronze(entity), entity.keys, columns or None)

    def table(self, name: str) -> DataFrame:
        """Return a raw bronze table, or compute a model from bronze on demand as of the last run."""
        if name not in MODELS:
            return self.bronze(ENTITIES_BY_BRONZE_NAME[name])
        if name not in self._models:
            model = MODELS[name]
            inputs = [
                (
                    self.table(dep)
                    if dep in MODELS
                    else self.latest(ENTITIES_BY_BRONZE_NAME[dep])
                )
                for dep in model.inputs
            ]
            self._models[name] = model.compute(*inputs, run_time=LAST_RUN)
        return self._models[name]

    def store(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Materialize a model in a new warehouse and read it back. Models computed later use the stored rows."""
        df = self.table(name) if df is None else df
        self._models[name] = (
            MODELS[name].table(Warehouse.temporary(self.spark)).replace(df).read()
        )
        return self._models[name]

    def live_orders(self) -> DataFrame:
        """Return staged orders without customer validation, for jobs that already join to staged customers.

        This avoids one shuffle of all orders, and jobs that pre-aggregate never shuffle a skewed customer's raw rows.
        """
        return self.latest(ORDERS).filter(is_valid_sale())

    def order_figures(self, with_feeds: bool = False) -> DataFrame:
        """Return the order fact rows without the expensive product and history columns.

        The inner join replaces the staging filter by dropping orders that have no valid customer.
        """
        read_versions = self.bronze_and_feed if with_feeds else self.bronze
        orders, customers = (
            latest_rows(read_versions(entity), entity.keys)
            for entity in (ORDERS, CUSTOMERS)
        )
        return with_order_metrics(
            orders.filter(is_valid_sale()),
            stage_customers(customers, LAST_RUN),
            "inner",
        )

    def customer_summary(self) -> DataFrame:
        """Compute the rows of ``int_customer_orders_summary``."""
        return customer_orders_summary(
            self.table("stg_customers"), self.live_orders(), LAST_RUN
        )

    def warehouse_with(self, *names: str) -> Warehouse:
        """Create a warehouse over the bronze files and materialize the named models and their dependencies."""
        warehouse = Warehouse.temporary(self.spark)
        required_tables = resolve_upstream_tables(*names)
        for name in required_tables & ENTITIES_BY_BRONZE_NAME.keys():
            Bronze(warehouse, ENTITIES_BY_BRONZE_NAME[name]).attach(self.path(name))
        build_models(warehouse, LAST_RUN, names=required_tables, full_refresh=True)
        return warehouse
