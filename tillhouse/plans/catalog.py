"""Model catalog: each stored model's layer, keys, inputs, transformation and incremental update strategy."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.models import intermediate, marts, staging
from tillhouse.plans import incremental
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

LAYER_TO_AREA = {"staging": "silver", "intermediate": "silver", "marts": "gold"}
LAYERS = tuple(LAYER_TO_AREA)


@dataclass(frozen=True)
class Model:
    """A stored table that is computed from bronze tables and other models.

    ``function`` takes one DataFrame per input, plus the run time if ``stamped`` is set. If ``update`` is None, the
    model is rebuilt whenever an input changes. ``ages`` marks a model that also depends on the run date; its function
    takes the run settings too. ``ranged`` range-partitions a large model on its first key, so that an update rewrites
    only the affected partitions. ``amount`` names the monetary column summed in control totals.
    """

    name: str
    layer: str
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    function: Callable[..., DataFrame]
    update: Callable[..., None] | None = incremental.update_row_by_row
    stamped: bool = True
    ages: bool = False
    ranged: bool = True
    amount: str | None = None

    def compute(
        self,
        *inputs: DataFrame,
        run_time: datetime,
        settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        if self.ages:
            return self.function(*inputs, run_time, settings)
        return (
            self.function(*inputs, run_time) if self.stamped else self.function(*inputs)
        )

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            LAYER_TO_AREA[self.layer], self.name, self.keys, ranged=self.ranged
        )


_MODEL_DEFINITIONS = (
    Model(
        "stg_customers",
        "staging",
        ("customer_id",),
        ("bronze_customers",),
        staging.stage_customers,
    ),
    Model(
        "stg_products",
        "staging",
        ("product_id",),
        ("bronze_products",),
        staging.stage_products,
    ),
    Model(
        "stg_order_items",
        "staging",
        keys=("order_id", "item_sequence"),
        inputs=("bronze_order_items",),
        function=staging.stage_order_items,
        amount="line_total",
    ),
    Model(
        "stg_orders",
        "staging",
        keys=("order_id",),
        inputs=("bronze_orders", "stg_customers"),
        function=staging.stage_orders,
        update=incremental.update_staged_orders,
        amount="order_amount",
    ),
    Model(
        "int_customer_orders_summary",
        "intermediate",
        keys=("customer_id",),
        inputs=("stg_customers", "stg_orders"),
        function=intermediate.customer_orders_summary,
        update=incremental.update_customer_summary,
        ages=True,
        ranged=False,
        amount="total_spent",
    ),
    Model(
        "int_product_performance",
        "intermediate",
        keys=("product_id",),
        inputs=("stg_products", "stg_order_items", "stg_orders"),
        function=intermediate.product_performance,
        update=None,
        stamped=False,
        ranged=False,
        amount="revenue",
    ),
    Model(
        "dim_customers",
        "marts",
        ("customer_id",),
        ("stg_customers",),
        marts.customer_dimension,
    ),
    Model(
        "dim_products",
        "marts",
        ("product_id",),
        ("stg_products",),
        marts.product_dimension,
    ),
    Model(
        "dim_date",
        "marts",
        keys=("date_day",),
        inputs=("stg_orders",),
        function=marts.date_dimension,
        update=None,
        stamped=False,
        ranged=False,
    ),
    Model(
        "fct_orders",
        "marts",
        keys=("order_id",),
        inputs=("stg_orders", "dim_customers", "stg_order_items", "dim_products"),
        function=marts.order_fact,
        update=incremental.update_order_fact,
        amount="total_order_value",
    ),
    Model(
        "fct_order_items",
        "marts",
        keys=("order_id", "item_sequence"),
        inputs=("stg_order_items", "stg_orders", "dim_products"),
        function=marts.line_fact,
        update=incremental.update_line_fact,
        amount="line_total",
    ),
)

# In build order: every model comes after its inputs.
MODELS = {model.name: model for model in _MODEL_DEFINITIONS}


def resolve_upstream_tables(*names: str) -> set[str]:
    """Return the given table names plus those of all their upstream models and bronze tables."""
    return set(names).union(
        *(
            resolve_upstream_tables(*MODELS[name].inputs)
            for name in names
            if name in MODELS
        )
    )
