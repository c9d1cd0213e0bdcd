"""Order history reports: point-in-time customer details and status durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.dates import seconds_between
from tillhouse.models.history import with_version_as_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_rows
from tillhouse.operators.ordered import with_previous
from tillhouse.operators.ranks import medians
from tillhouse.storage.scratch import materialize


def join_customers_as_of(orders: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Join orders to the customer's raw email and country as of the end of the order date, plus the current country."""
    current_customers = latest_rows(customer_versions, CUSTOMERS.keys, ["country"])
    enriched_orders = with_version_as_of(
        orders, "order_date", CUSTOMERS, customer_versions, ["email", "country"]
    )
    return lookup(enriched_orders, current_customers, "customer_id").selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "then._updated_at AS valid_from",
        "then.email AS email_then",
        "then.country AS country_then",
        "country AS country_now",
    )


def status_durations(order_changes: DataFrame) -> DataFrame:
    """Count order status transitions and summarize the hours spent in the previous status.

    Each duration is measured from the first of a run of consecutive versions with the same status.
    """
    updates = order_changes.filter("status IS NOT NULL").select(
        "order_id", "status", "_loaded_at", "_updated_at"
    )
    versions = latest_rows(updates, ["order_id", "_updated_at"], ["status"])
    status_starts = with_previous(versions, ["order_id"], "_updated_at", ["status"])
    status_starts = status_starts.filter(
        "previous.status IS DISTINCT FROM status"
    ).drop("previous")
    transitions = materialize(
        with_previous(
            status_starts, ["order_id"], "_updated_at", ["status", "_updated_at"]
        )
        .filter("previous IS NOT NULL")
        .select(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
            seconds_between(col("previous._updated_at"), col("_updated_at")).alias(
                "seconds"
            ),
        )
    )
    group_cols = ["from_status", "to_status"]
    totals = transitions.groupBy(*group_cols).agg(
        count("*").alias("transitions"),
        F.sum("seconds").alias("total"),
        F.max("seconds").alias("longest"),
    )
    return totals.join(
        medians(transitions, group_cols, "seconds"), group_cols
    ).selectExpr(
        *group_cols,
        "transitions",
        "double(total) / transitions / 3600 AS avg_hours",
        "median / 3600 AS median_hours",
        "double(longest) / 3600 AS max_hours",
    )
