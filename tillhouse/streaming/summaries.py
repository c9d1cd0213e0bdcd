"""Order summaries maintained incrementally from a stream of order changes, retracting superseded order versions.

A correction can arrive years after its order, so the state needed for retractions must never expire. The bronze order
table is therefore used instead of streaming state. Each micro-batch is merged into that table, and the summaries are
then refreshed from it like any other incremental model.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import ORDERS
from tillhouse.functions.dates import utc_now
from tillhouse.functions.money import sum_money, total_value
from tillhouse.functions.statuses import is_valid_sale
from tillhouse.models.intermediate import recency
from tillhouse.operators.frames import union_all
from tillhouse.plans.build import refresh_model
from tillhouse.plans.catalog import Model
from tillhouse.plans.refresh import ModelInput, ModelTarget
from tillhouse.rules import Settings
from tillhouse.session import run_in_parallel
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runtime import for_each_batch


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute the order count and revenue of valid sales per order date."""
    return _aggregate_by_date(_revenue_deltas(orders, sign=1))


def update_daily_revenue(target: ModelTarget, orders: ModelInput) -> None:
    """Add the new versions of changed orders to the totals and retract the old ones. The table has one row per day."""
    additions = _revenue_deltas(orders.new_rows(), sign=1)
    retractions = _revenue_deltas(orders.old_rows(), sign=-1)
    target.replace(
        _aggregate_by_date(
            union_all([target.table.read(), additions, retractions])
        ).filter("order_count > 0")
    )


def _revenue_deltas(orders: DataFrame, sign: int) -> DataFrame:
    sales_df = orders.filter(is_valid_sale() & isnotnull("order_date"))
    return sales_df.select(
        "order_date",
        lit(sign).alias("order_count"),
        (total_value() * sign).alias("revenue"),
    )


def _aggregate_by_date(deltas: DataFrame) -> DataFrame:
    agg_exprs = F.sum("order_count").alias("order_count"), sum_money("revenue").alias(
        "revenue"
    )
    return deltas.groupBy("order_date").agg(*agg_exprs)


def customer_spend(
    orders: DataFrame, run_time: datetime, settings: Settings
) -> DataFrame:
    """Compute order count, spend and status for each customer with a valid sale, including unknown customer IDs."""
    return _with_status(
        _aggregate_by_customer(_spend_deltas(orders, sign=1)).drop("is_in_doubt"),
        run_time,
        settings,
    )


def update_customer_spend(target: ModelTarget, orders: ModelInput) -> None:
    """Apply additions and retractions from changed orders to the customer totals.

    A maximum cannot be retracted incrementally, so a customer whose maximum order amount or last order date is removed
    is recomputed from bronze. The first batch of each day also updates customers whose status changed with the date.
    """
    deltas = _spend_deltas(orders.new_rows(), sign=1).unionByName(
        _spend_deltas(orders.old_rows(), sign=-1)
    )
    affected_keys = deltas.select("customer_id")
    if target.has_aged():
        stored_df = target.table.read().withColumnRenamed("customer_status", "earlier")
        status_changes = _with_status(
            stored_df, target.run_time, target.settings
        ).filter("customer_status != earlier")
        affected_keys = affected_keys.union(status_changes.select("customer_id"))
    stale_df = materialize(target.table.read(within=affected_keys.distinct()))
    totals_df = _aggregate_by_customer(
        deltas.unionByName(stale_df.drop("customer_status").withColumn("sign", lit(0)))
    )
    totals_df = materialize(totals_df.filter("total_orders > 0"))
    updated_df = _with_status(
        totals_df.filter("NOT is_in_doubt").drop("is_in_doubt"),
        target.run_time,
        target.settings,
    )
    recompute_keys = totals_df.filter("is_in_doubt").select("customer_id")
    target.revise(
        stale_df,
        (
            updated_df
            if recompute_keys.isEmpty()
            else updated_df.unionByName(target.compute(orders.now(recompute_keys)))
        ),
    )


def _spend_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(is_valid_sale() & isnotnull("customer_id")).selectExpr(
        "customer_id",
        f"{sign} AS sign",
        f"{sign} AS total_orders",
        f"order_amount * {sign} AS total_spent",
        "order_amount AS max_order_value",
        "order_date AS last_order_date",
    )


def _aggregate_by_customer(deltas: DataFrame) -> DataFrame:
    """Aggregate by customer, setting ``is_in_doubt`` if the maximum amount or date is retracted and not re-added."""
    max_cols = ("max_order_value", "last_order_date")
    max_retracted_sql = " OR ".join(
        f"max({name}) = max(IF(sign < 0, {name}, NULL)) AND NOT max({name}) <=> max(IF(sign > 0, {name}, NULL))"
        for name in max_cols
    )
    return deltas.groupBy("customer_id").agg(
        F.sum("total_orders").alias("total_orders"),
        sum_money("total_spent").alias("total_spent"),
        *(F.max(name).alias(name) for name in max_cols),
        expr(f"({max_retracted_sql}) IS TRUE AS is_in_doubt"),
    )


def _with_status(
    totals_df: DataFrame, run_time: datetime, settings: Settings
) -> DataFrame:
    status = recency(col("last_order_date"), run_time.date(), settings)[
        "customer_status"
    ]
    return totals_df.withColumn("customer_status", status)


DAILY_REVENUE = Model(
    "live_daily_revenue",
    "marts",
    keys=("order_date",),
    inputs=("bronze_orders",),
    function=daily_revenue,
    update=update_daily_revenue,
    stamped=False,
    ranged=False,
)
CUSTOMER_SPEND = Model(
    "live_customer_spend",
    "marts",
    keys=("customer_id",),
    inputs=("bronze_orders",),
    function=customer_spend,
    update=update_customer_spend,
    ages=True,
)


def maintain_summaries(
    warehouse: Warehouse,
    order_changes: DataFrame,
    summaries: Sequence[Model] = (DAILY_REVENUE, CUSTOMER_SPEND),
    run_time: datetime | None = None,
) -> DataStreamWriter:
    """Refresh the summaries from bronze now and after each batch. ``run_time`` defaults to the current UTC time."""
    bronze_orders = Bronze(warehouse, ORDERS).create()

    def refresh_summaries() -> None:
        run_in_parallel(
            warehouse.spark,
            lambda model: refresh_model(warehouse, model, run_time or utc_now()),
            summaries,
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        bronze_orders.merge_latest(batch)
        refresh_summaries()

    refresh_summaries()
    return for_each_batch(order_changes, warehouse, "order_summaries", process_batch)
