"""Backfill late-arriving data into the models for a range of order dates."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import ORDERS
from tillhouse.plans.build import build_models
from tillhouse.plans.catalog import MODELS
from tillhouse.storage.warehouse import Warehouse


def backfill_orders(
    warehouse: Warehouse,
    feed: DataFrame,
    start_date: date,
    end_date: date,
    run_time: datetime,
) -> None:
    """Merge changes to orders in the date range, regardless of their age, and update the affected stored models.

    The changes bypass landing, so the nightly checkpoint does not advance. Only the current and previous customers
    of those orders are recomputed. The backfill is idempotent.
    """
    if start_date > end_date:
        raise ValueError(
            f"the window starts on {start_date}, after its end on {end_date}"
        )
    Bronze(warehouse, ORDERS).merge_latest(
        feed.filter(col("order_date").between(start_date, end_date))
    )
    build_models(
        warehouse,
        run_time,
        names=[
            name for name, model in MODELS.items() if model.table(warehouse).exists()
        ],
    )
