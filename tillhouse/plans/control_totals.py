"""Control totals (row counts and amount sums) of stored tables, used to reconcile one run against another."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.bronze.archive import TIERS, read_tier
from tillhouse.bronze.tables import Bronze
from tillhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS
from tillhouse.functions.money import MONEY_TOTAL_TYPE
from tillhouse.operators.frames import union_all
from tillhouse.plans.catalog import MODELS
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.landing import landing_table
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

RAW_AMOUNT_COLUMNS = {ORDERS: "order_amount", ORDER_ITEMS: "line_total"}


@dataclass(frozen=True)
class ControlTableSpec:
    """A table written by the nightly run, with its layer and optional amount column."""

    layer: str
    table: Table
    amount: str | None


def compute_table_totals(
    df: DataFrame, table_name: str, layer: str, amount_col: str | None = None
) -> DataFrame:
    """Return a single row with the table's row count and amount total."""
    agg_exprs = (
        "count(*) AS row_count",
        f"CAST({f'sum({amount_col})' if amount_col else 'NULL'} AS {MONEY_TOTAL_TYPE}) AS amount_total",
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name", f"'{layer}' AS layer", *agg_exprs
    )


def compute_tier_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for each bronze table and storage tier, with the tier in the ``layer`` column."""
    return union_all(
        compute_table_totals(
            read_tier(Bronze(warehouse, entity), tier),
            entity.bronze,
            tier,
            RAW_AMOUNT_COLUMNS.get(entity),
        )
        for entity in ENTITIES
        for tier in TIERS
    )


def get_nightly_tables(warehouse: Warehouse) -> dict[str, ControlTableSpec]:
    """Return the landing, bronze and model table specs by name, including tables that do not exist yet."""
    specs = {
        "campaigns": ControlTableSpec(
            "landing", Campaigns(warehouse).contacts, "amount"
        )
    }
    for entity in ENTITIES:
        specs[entity.feed] = ControlTableSpec(
            "landing", landing_table(warehouse, entity), RAW_AMOUNT_COLUMNS.get(entity)
        )
        specs[entity.bronze] = ControlTableSpec(
            "bronze", Bronze(warehouse, entity).table, RAW_AMOUNT_COLUMNS.get(entity)
        )
    return specs | {
        name: ControlTableSpec(model.layer, model.table(warehouse), model.amount)
        for name, model in MODELS.items()
    }


def control_totals(
    warehouse: Warehouse, names: Iterable[str] | None = None
) -> DataFrame:
    """Return ``row_count`` and ``amount_total`` for each named table, defaulting to all existing tables.

    Totals for a bronze table include both storage tiers.
    """
    specs = get_nightly_tables(warehouse)
    names = (
        [name for name, spec in specs.items() if spec.table.exists()]
        if names is None
        else list(names)
    )
    if not names:
        raise FileNotFoundError(f"no tables in {warehouse.root}")
    return union_all(
        compute_table_totals(
            specs[name].table.read(), name, specs[name].layer, specs[name].amount
        )
        for name in names
    )
