"""Product reports over the order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    trunc,
    xxhash64,
)

from tillhouse.functions.money import sum_money, zero_if_null
from tillhouse.operators.frames import explode_records, record
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import SLICES_PER_TASK
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.storage.scratch import materialize
from tillhouse.storage.sizes import estimate_aggregation_tasks


def top_products(
    line_fact: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each country's ``top_n`` catalog products by units sold, breaking ties by lowest product ID."""
    sales = (
        lookup(
            line_fact,
            customers.select("customer_id", "country"),
            "customer_id",
            "inner",
        )
        .groupBy("country", "product_id")
        .agg(
            zero_if_null(F.sum("quantity")).alias("units"),
            sum_money("line_total").alias("revenue"),
        )
        .join(products.select("product_id", "product_name"), "product_id")
    )
    # Spark applies the rank limit in every task before the shuffle, which avoids a full sort per country.
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("units"), "product_id")
    )
    ranked = sales.select(
        "country",
        rank.alias("sales_rank"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )
    return ranked.filter(col("sales_rank") <= top_n)


def category_sales(line_fact: DataFrame) -> DataFrame:
    """Aggregate monthly sales by subcategory, category and overall, with distinct order and customer counts.

    The levels are rolled up per order and then per customer, because two distinct counts on top of a rollup would
    shuffle every line nine times. Both aggregations have about as many groups as rows, so the partition count scales
    with the input to keep task size stable. Orders are pre-aggregated in hash buckets to reduce customer skew.
    """
    group_cols = ["level", "month_start", "category", "subcategory"]
    num_partitions = estimate_aggregation_tasks(line_fact)
    category = col("category")
    subcategory = col("subcategory")
    levels = explode_records(
        [
            record(level="subcategory", category=category, subcategory=subcategory),
            record(level="category", category=category, subcategory=lit(None)),
            record(level="month", category=lit(None), subcategory=lit(None)),
        ]
    )
    sum_exprs = F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    order_totals = (
        line_fact.filter("order_date IS NOT NULL")
        .withColumn("month_start", trunc("order_date", "month"))
        .withColumn(
            "slice", pmod(xxhash64("order_id"), lit(SLICES_PER_TASK * num_partitions))
        )
        .repartition(num_partitions, "month_start", "slice")
        .select(
            "slice",
            "month_start",
            "customer_id",
            "order_id",
            "quantity",
            "line_total",
            levels,
        )
        .groupBy(*group_cols, "slice", "customer_id", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    customer_totals = (
        order_totals.groupBy(*group_cols, "slice", "customer_id")
        .agg(*sum_exprs, count("*").alias("orders"))
        .repartition(num_partitions, *group_cols, "customer_id")
        .groupBy(*group_cols, "customer_id")
        .agg(*sum_exprs, F.sum("orders").alias("orders"))
    )
    return customer_totals.groupBy(*group_cols).agg(
        zero_if_null(F.sum("units")).alias("units"),
        sum_money("revenue").alias("revenue"),
        F.sum("orders").alias("order_count"),
        count("*").alias("customer_count"),
    )


def find_product_pairs(
    lines: DataFrame, orders: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    valid_lines = lookup(
        lines.filter("product_id IS NOT NULL"),
        orders.select("order_id"),
        "order_id",
        "semi",
    )
    basket_items = materialize(
        valid_lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    num_baskets = basket_items.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
    )
    return pairs.withColumn(
        "lift",
        expr("double(pair_orders)") * num_baskets / expr("double(orders_a) * orders_b"),
    )
