"""The four source entities, with their keys and declared schemas.

Every row is a full version of its record with two timestamps: ``_loaded_at`` (ingestion time) and
``_updated_at`` (source update time). Both are timezone-naive UTC.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a source entity, its change feed and its bronze table."""

    name: str
    feed: str
    keys: tuple[str, ...]
    columns: dict[str, DataType]
    tags_operation: bool = False

    @property
    def bronze(self) -> str:
        return f"bronze_{self.name}"

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def money_columns(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == MONEY]

    @property
    def feed_schema(self) -> StructType:
        return build_schema(**self.columns, _loaded_at=TIME, _updated_at=TIME)

    @property
    def bronze_schema(self) -> StructType:
        return (
            self.feed_schema.add("_operation", TEXT)
            if self.tags_operation
            else self.feed_schema
        )


CUSTOMERS = Entity(
    name="customers",
    feed="customer_feed",
    keys=("customer_id",),
    columns={
        "customer_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "country": TEXT,
    },
    tags_operation=True,
)
ORDERS = Entity(
    name="orders",
    feed="order_feed",
    keys=("order_id",),
    columns={
        "order_id": ID,
        "customer_id": ID,
        "order_date": DATE,
        "order_amount": MONEY,
        "tax_amount": MONEY,
        "shipping_cost": MONEY,
        "discount_amount": MONEY,
        "item_count": INTEGER,
        "status": TEXT,
    },
)
ORDER_ITEMS = Entity(
    name="order_items",
    feed="order_item_feed",
    keys=("order_id", "item_sequence"),
    columns={
        "order_id": ID,
        "item_sequence": INTEGER,
        "product_id": ID,
        "quantity": INTEGER,
        "unit_price": MONEY,
        "line_total": MONEY,
    },
)
PRODUCTS = Entity(
    name="products",
    feed="product_feed",
    keys=("product_id",),
    columns={
        "product_id": ID,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "unit_price": MONEY,
    },
)

ENTITIES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)
ENTITIES_BY_BRONZE_NAME = {entity.bronze: entity for entity in ENTITIES}

# Foreign key relationships as (child, parent). The child references the parent's key.
RELATIONS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_order": (ORDER_ITEMS, ORDERS),
    "line_product": (ORDER_ITEMS, PRODUCTS),
}

# Reads an entity's rows from one layer, such as bronze or the feeds.
EntityReader = Callable[[Entity], DataFrame]
