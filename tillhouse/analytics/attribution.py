"""Last-touch attribution of orders to marketing campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.money import sum_money, zero_if_null
from tillhouse.operators.ordered import join_as_of_day


def attribute_orders(
    contacts_df: DataFrame, orders_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return each campaign's contacts, reach, cost and attributed orders.

    An order is attributed to the customer's latest contact if it is dated 0 to ``window_days`` days after that
    contact. Ties go to the first campaign by name, and duplicate contacts count once. Orders are aggregated per
    customer and day and matched with an as-of join, avoiding a many-to-many join between contacts and orders.
    """
    campaign_metrics_df = (
        contacts_df.distinct()
        .groupBy("file_name")
        .agg(
            count("*").alias("contacts"),
            count_distinct("customer_id").alias("customers_reached"),
            sum_money("amount").alias("cost"),
        )
    )
    touchpoints_df = (
        contacts_df.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id", "created_at")
        .agg(F.min("file_name").alias("file_name"))
        .selectExpr(
            "customer_id",
            "to_date(created_at) AS day",
            "struct(created_at, file_name) AS event",
        )
    )
    daily_orders_df = (
        orders_df.filter("order_date IS NOT NULL")
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(count("*").alias("orders"), F.sum("order_amount").alias("amount"))
    )
    attributed_df = (
        join_as_of_day(daily_orders_df, touchpoints_df, "customer_id", "day")
        .filter(f"datediff(day, to_date(event.created_at)) <= {window_days}")
        .groupBy("event.file_name")
        .agg(
            F.sum("orders").alias("attributed_orders"),
            sum_money("amount").alias("attributed_amount"),
        )
    )
    return campaign_metrics_df.join(attributed_df, "file_name", "left").withColumns(
        {c: zero_if_null(c) for c in attributed_df.columns[1:]}
    )
