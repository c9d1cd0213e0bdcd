"""Order validity and freshness gates that a run's gold tables must pass before use."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import anti_join
from tillhouse.quality.runner import CheckOutcome, record_outcome
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.storage.warehouse import Warehouse

ORPHANS_IN_GOLD = "layer = 'gold' AND gate = 'orphaned_orders' AND NOT passed"


def order_gates(
    orders: DataFrame, amount_column: str, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per gate, counting negative-amount orders, future-dated orders and distinct unknown customers."""
    per_customer_df = orders.groupBy("customer_id").agg(
        expr(f"count_if({amount_column} < 0) AS negative"),
        expr(f"count_if(order_date > DATE '{as_of}') AS future"),
    )
    totals_df = per_customer_df.join(
        customers.selectExpr("customer_id", "true AS known"), "customer_id", "left"
    ).selectExpr(
        "coalesce(sum(negative), 0) AS negative_orders",
        "coalesce(sum(future), 0) AS future_orders",
        "count_if(customer_id IS NOT NULL AND known IS NULL) AS orphaned_orders",
    )
    return totals_df.unpivot([], totals_df.columns, "gate", "violations").selectExpr(
        "*", "violations = 0 AS passed"
    )


def gate_orders(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    order_fact: DataFrame,
    customers: DataFrame,
    run_time: datetime,
) -> CheckOutcome:
    """Run the order gates on bronze and gold. Only gold can fail the check; bronze shows what cleaning removed.

    Overwrites ``failures/orphaned_orders`` with the fact rows that reference unknown customers.
    """
    results_by_layer = {
        "bronze": order_gates(raw_orders, "order_amount", customers, run_time.date()),
        "gold": order_gates(
            order_fact, "gross_order_amount", customers, run_time.date()
        ),
    }
    results_df = union_labelled("layer", results_by_layer)
    outcome = record_outcome(
        warehouse, "order_gates", results_df, "layer = 'gold' AND NOT passed", run_time
    )
    has_orphans = (
        not outcome.passed and not outcome.results.filter(ORPHANS_IN_GOLD).isEmpty()
    )
    orphans_df = anti_join(
        order_fact.filter("customer_id IS NOT NULL"), customers.select("customer_id")
    )
    warehouse.table("failures", "orphaned_orders").replace(
        orphans_df.filter(lit(has_orphans))
    )
    return outcome


def select_freshness_rows(
    df: DataFrame, check_time: datetime, settings: Settings
) -> DataFrame:
    """Return the recently loaded rows, or all rows if there are none, so only stale tables need a full scan."""
    recent_df = df.filter(
        col("_loaded_at")
        >= timestamp_ntz_literal(check_time - timedelta(hours=settings.freshness_hours))
    )
    return df if recent_df.isEmpty() else recent_df


def find_stale_tables(
    tables: Mapping[str, DataFrame],
    check_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the non-empty tables whose latest ``_loaded_at`` is older than the freshness threshold, in whole hours."""
    return (
        union_labelled(
            "table_name", {name: df.select("_loaded_at") for name, df in tables.items()}
        )
        .groupBy("table_name")
        .agg(F.max("_loaded_at").alias("last_update"))
        .withColumn("age", timestamp_ntz_literal(check_time) - col("last_update"))
        .selectExpr(
            "table_name", "last_update", "age DIV INTERVAL 1 HOUR AS hours_since_update"
        )
        .filter(col("hours_since_update") > settings.freshness_hours)
    )


def check_freshness(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run_time: datetime
) -> CheckOutcome:
    """Fail if any table is stale. For a gold table, pass its upstream raw rows, which determine its freshness."""
    return record_outcome(
        warehouse,
        "freshness",
        find_stale_tables(tables, run_time, warehouse.settings),
        "true",
        run_time,
    )
