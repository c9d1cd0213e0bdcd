"""Reconciliation audits that account for rows and amounts across layers and find inconsistent records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    trunc,
)

from tillhouse.entities import ORDERS, RELATIONS, EntityReader
from tillhouse.functions.money import sum_money, zero_if_null
from tillhouse.functions.text import first_matching_label, matching_labels
from tillhouse.models.staging import customer_rejection_rules
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_rows
from tillhouse.rules import VOID_STATUSES


def orphans(bronze: EntityReader, feed: EntityReader) -> DataFrame:
    """Return orphaned foreign keys per relation. ``in_feed`` distinguishes late-arriving parents from missing ones."""
    orphans_by_relation = {
        name: _find_missing_parents(
            bronze(child), *parent.keys, bronze(parent), feed(parent)
        )
        for name, (child, parent) in RELATIONS.items()
    }
    return union_labelled("relation", orphans_by_relation)


def _find_missing_parents(
    children: DataFrame, key: str, parents: DataFrame, parent_feed: DataFrame
) -> DataFrame:
    children_by_key = children.filter(isnotnull(key)).groupBy(key)
    feed_keys = parent_feed.select(key).distinct().withColumn("in_feed", lit(True))
    return (
        children_by_key.agg(
            count("*").alias("child_rows"), F.min("_loaded_at").alias("first_loaded_at")
        )
        .join(parents.select(key).distinct(), key, "anti")
        .join(feed_keys, key, "left")
        .selectExpr(
            f"{key} AS missing_id",
            "child_rows",
            "first_loaded_at",
            "in_feed IS NOT NULL AS in_feed",
        )
    )


def find_rejected_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest raw customers that staging rejects, with all reasons and totals of their latest raw orders."""
    rules = customer_rejection_rules()
    rejected = customers.filter(first_matching_label(rules).isNotNull())
    totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("order_amount").alias("amount")
    )
    return rejected.join(totals, "customer_id", "left").select(
        "customer_id",
        "email",
        "country",
        matching_labels(rules).alias("reasons"),
        zero_if_null("orders").alias("order_count"),
        zero_if_null("amount").alias("order_total"),
    )


def shared_emails(customers: DataFrame) -> DataFrame:
    """Return emails used by more than one customer, with their customer and country counts."""
    email_counts = customers.groupBy("email").agg(
        count("*").alias("customer_count"),
        count_distinct("country").alias("country_count"),
    )
    return email_counts.filter("customer_count > 1")


def find_duplicate_email_accounts(customers: DataFrame) -> DataFrame:
    """Return one row per customer with a duplicate email. Scales to any number of customers per email."""
    return lookup(
        customers.select("email", "customer_id", "country"),
        shared_emails(customers),
        "email",
        "inner",
    )


def group_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return one row per duplicate email with an array of its customer IDs, which must fit in a single row."""
    per_email = customers.groupBy("email").agg(
        expr("count(*) AS customer_count"),
        expr("sort_array(collect_list(customer_id)) AS customer_ids"),
        expr("CAST(size(collect_set(country)) AS bigint) AS country_count"),
    )
    return per_email.filter("customer_count > 1")


def find_order_line_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find item count or amount mismatches between orders and lines, orders without lines, and orphaned lines."""
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), sum_money("line_total").alias("total")
    )
    mismatch_sql = """CASE
        WHEN has_order IS NULL THEN 'no_order'
        WHEN lines IS NULL THEN 'no_lines'
        WHEN item_count IS DISTINCT FROM lines THEN 'item_count'
        WHEN order_amount IS DISTINCT FROM total THEN 'amount'
    END"""
    return (
        orders.withColumn("has_order", lit(True))
        .join(line_totals, "order_id", "full")
        .select(
            "order_id",
            expr(mismatch_sql).alias("problem"),
            "order_amount",
            zero_if_null("total").alias("line_sum"),
            "item_count",
            zero_if_null("lines").alias("line_count"),
        )
        .filter("problem IS NOT NULL")
    )


def find_rejected_orders(orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Return the latest raw orders that staging rejects, with all rejection reasons."""
    rules = _order_rejection_rules()
    rejected = _with_customer_known(orders, staged_customers).filter(
        first_matching_label(rules).isNotNull()
    )
    return rejected.select(*ORDERS.columns, matching_labels(rules).alias("reasons"))


def order_outcomes(versions: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Aggregate raw order row counts and amounts by month and staging outcome.

    Ranking every row would sort all versions of a hot key in one task. Instead, all rows with a non-null key are
    counted as superseded, and offsetting adjustments reclassify each order's latest row to its actual outcome.
    """
    baseline = versions.selectExpr(
        "order_date",
        "IF(order_id IS NULL, 'null_key', 'superseded') AS outcome",
        "1 AS rows",
        "order_amount AS amount",
    )
    adjustments = (
        _with_customer_known(latest_rows(versions, ORDERS.keys), staged_customers)
        .withColumn(
            "fate",
            coalesce(first_matching_label(_order_rejection_rules()), lit("staged")),
        )
        .selectExpr(
            "order_date",
            "stack(2, 'superseded', -1, -order_amount, fate, 1, order_amount) AS (outcome, rows, amount)",
        )
    )
    return (
        baseline.unionByName(adjustments)
        .groupBy(trunc("order_date", "month").alias("month_start"), "outcome")
        .agg(
            F.sum("rows").alias("row_count"), sum_money("amount").alias("amount_total")
        )
        .filter("row_count > 0")
    )


def _with_customer_known(orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    return lookup(
        orders,
        staged_customers.selectExpr("customer_id", "true AS customer_known"),
        "customer_id",
    )


def _order_rejection_rules() -> dict[str, Column]:
    return {
        "status": isnull("status") | col("status").isin(*VOID_STATUSES),
        "amount": expr("order_amount IS NULL OR order_amount <= 0"),
        "customer": isnull("customer_known"),
    }
