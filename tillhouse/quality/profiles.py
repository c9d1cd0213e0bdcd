"""Lightweight profiling of the raw tables to catch problems before running the exact tests."""

from pyspark.sql import DataFrame

from tillhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS, EntityReader
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.sketches import column_profile, hot_keys


def profile_columns(read_bronze: EntityReader) -> DataFrame:
    """Return null counts and approximate distinct counts for every bronze column."""
    return union_labelled(
        "table_name",
        {entity.bronze: column_profile(read_bronze(entity)) for entity in ENTITIES},
    )


def find_hot_keys(read_bronze: EntityReader) -> DataFrame:
    """Find keys that cause join skew: products in at least 0.1% of raw lines, customers in at least 0.1% of orders."""
    return hot_keys(read_bronze(ORDER_ITEMS), "product_id").unionByName(
        hot_keys(read_bronze(ORDERS), "customer_id")
    )
