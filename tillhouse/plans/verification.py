"""Run all data quality tests and gates against the warehouse tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import CUSTOMERS, ORDERS, Entity
from tillhouse.plans.stored import read_stored
from tillhouse.quality.gates import check_freshness, gate_orders, select_freshness_rows
from tillhouse.quality.runner import CheckOutcome, run_suite
from tillhouse.quality.suites import SUITES
from tillhouse.session import run_in_parallel
from tillhouse.storage.warehouse import Warehouse


def verify_warehouse(
    warehouse: Warehouse, run_time: datetime, feeds: Mapping[Entity, DataFrame]
) -> bool:
    """Run all test suites, the order gates and the freshness check without failing fast. Return True if all pass."""
    read_table = partial(read_stored, warehouse)
    orders = read_table("fct_orders")
    customers = read_table("dim_customers")
    raw_orders, raw_customers = (
        Bronze(warehouse, entity).current() for entity in (ORDERS, CUSTOMERS)
    )

    def run_freshness_check(check_time: datetime) -> CheckOutcome:
        gold_sources = {
            "dim_customers": raw_customers.join(
                customers.select("customer_id"), "customer_id"
            ),
            "fct_orders": raw_orders.join(orders.select("order_id"), "order_id"),
        }
        tables = {
            name: select_freshness_rows(df, check_time, warehouse.settings)
            for name, df in gold_sources.items()
        }
        return check_freshness(
            warehouse,
            tables | {entity.feed: feed for entity, feed in feeds.items()},
            check_time,
        )

    checks = [
        *(partial(run_suite, warehouse, suite, read_table) for suite in SUITES),
        partial(gate_orders, warehouse, raw_orders, orders, customers),
        run_freshness_check,
    ]
    return all(
        outcome.passed
        for outcome in run_in_parallel(
            warehouse.spark, lambda check: check(run_time), checks
        )
    )
