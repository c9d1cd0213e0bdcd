"""Range and non-negativity checks for monetary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, when

from tillhouse.entities import ENTITIES, Entity, EntityReader
from tillhouse.functions.money import discount_rate, sum_money
from tillhouse.operators.frames import explode_records, record, union_labelled
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.session import run_in_parallel
from tillhouse.storage.warehouse import Warehouse


def build_range_checks(settings: Settings) -> dict[str, Column]:
    """Build a struct per range check with the order's ``observed`` value and the violated bound (``side``), if any."""
    amount = col("order_amount").cast("decimal(15,4)")
    ranges = {
        "order_amount": (amount, settings.min_order_amount, settings.max_order_amount),
        "discount_rate": (
            discount_rate(),
            settings.min_discount_rate,
            settings.max_discount_rate,
        ),
    }
    return {
        name: record(
            check_name=name,
            observed=value,
            side=when(value < min_value, "low").when(value > max_value, "high"),
        )
        for name, (value, min_value, max_value) in ranges.items()
    }


def find_range_violations(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per order and failed range check, with the observed value and violated bound. Nulls pass."""
    return orders.select(
        "order_id", explode_records(build_range_checks(settings).values())
    ).filter("side IS NOT NULL")


def check_not_negative(warehouse: Warehouse, read_bronze: EntityReader) -> DataFrame:
    """Store the raw rows with any negative amount, and return one summary row per table and monetary column."""
    monetary_entities = {
        entity.bronze: entity for entity in ENTITIES if entity.money_columns
    }
    reports = run_in_parallel(
        warehouse.spark,
        lambda entity: _audit_negative_amounts(warehouse, entity, read_bronze(entity)),
        monetary_entities.values(),
    )
    return union_labelled("table_name", dict(zip(monetary_entities, reports)))


def _audit_negative_amounts(
    warehouse: Warehouse, entity: Entity, df: DataFrame
) -> DataFrame:
    failures_df = df.filter(
        " OR ".join(f"{column} < 0" for column in entity.money_columns)
    )
    stored_failures_df = (
        warehouse.table("failures", f"{entity.bronze}_negative_amounts")
        .replace(failures_df)
        .read()
    )
    negative_amounts = {
        column: expr(f"IF({column} < 0, {column}, NULL)")
        for column in entity.money_columns
    }
    summaries = [
        record(
            column_name=column,
            negative_rows=count(negative_amount),
            negative_total=sum_money(negative_amount),
            lowest=F.min(negative_amount),
            table_failing_rows=count("*"),
        )
        for column, negative_amount in negative_amounts.items()
    ]
    return stored_failures_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
