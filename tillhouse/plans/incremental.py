"""Incremental update strategies for each model, producing the same result as a full rebuild.

Each update first finds the keys that the changes can affect and then recomputes those keys from their complete
history. Using only the changed rows would restart sequences and truncate totals. Tables are range-partitioned by
key, so reading a subset of orders scans only their partitions. Updates handle data changes only: after changing
a model or a business rule, run a full refresh.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from tillhouse.entities import ORDERS
from tillhouse.models import marts
from tillhouse.models.intermediate import with_current_recency
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import restrict_to_any
from tillhouse.operators.membership import among, exclude_keys
from tillhouse.plans.refresh import ModelInput, ModelTarget
from tillhouse.storage.schema_guard import validate_schema
from tillhouse.storage.scratch import materialize
from tillhouse.storage.sizes import is_large


def update_row_by_row(target: ModelTarget, source: ModelInput) -> None:
    """Update a model whose rows each derive from the input row with the same key, without scanning the input table."""
    target.follow(source.changed())


def update_staged_orders(
    target: ModelTarget, orders: ModelInput, customers: ModelInput
) -> None:
    """Recompute changed orders and the orders of customers who became valid or invalid."""
    affected_orders = orders.now(customers.altered().select("customer_id"))
    target.follow(orders.changed(along_with=affected_orders), customers.whole())


def update_customer_summary(
    target: ModelTarget, customers: ModelInput, orders: ModelInput
) -> None:
    """Re-aggregate orders for changed customers and for the previous and current customers of changed orders.

    All other customers keep their totals; only their recency is recalculated as of the run date.
    """
    affected_customer_ids = union_affected_keys(
        ["customer_id"], customers.touched(), orders.old_rows(), orders.new_rows()
    )
    recomputed_df = target.compute(
        customers.now(affected_customer_ids), orders.now(affected_customer_ids)
    )
    validate_schema(target.table.path, target.table.schema, recomputed_df.schema)
    unaffected_df = exclude_keys(target.table.read(), affected_customer_ids)
    target.replace(
        with_current_recency(
            unaffected_df, target.run_time, target.settings
        ).unionByName(recomputed_df)
    )


def update_order_fact(
    target: ModelTarget,
    orders: ModelInput,
    customers: ModelInput,
    lines: ModelInput,
    products: ModelInput,
) -> None:
    """Update changed orders, their customers' other orders, and orders with a changed customer, line or product.

    Unchanged orders come from the existing fact table, so staged orders are not scanned. Product lists are reused too,
    so lines are read only for orders that are new or have a changed line or product. The header, history and basket
    columns are each recomputed only where they can differ, and the wide fact rows are shuffled once to join them.
    """
    changed_customers = customers.altered(*marts.ORDER_FACT_CUSTOMER_COLUMNS)
    affected_customer_ids = union_affected_keys(
        ["customer_id"], orders.old_rows(), orders.new_rows(), changed_customers
    )
    changed_product_lines = lines.now(
        products.altered(*marts.ORDER_FACT_PRODUCT_COLUMNS).select("product_id")
    )
    inserted_orders = orders.revisions.filter("old IS NULL")
    basket_order_ids = materialize(
        union_affected_keys(
            ["order_id"], inserted_orders, lines.touched(), changed_product_lines
        )
    )

    def read_unchanged_orders(customers_df: DataFrame) -> DataFrame:
        existing_df = exclude_keys(
            target.table.read(within=customers_df.select("customer_id")),
            orders.touched(),
        )
        return existing_df.withColumnRenamed("gross_order_amount", "order_amount")

    header_orders = union_all(
        df.select(*ORDERS.columns)
        for df in (read_unchanged_orders(changed_customers), orders.new_rows())
    )
    headers = marts.with_order_metrics(header_orders, customers.now()).drop(
        "order_amount"
    )
    histories = materialize(
        _recompute_affected_histories(
            read_unchanged_orders(affected_customer_ids), orders.new_rows()
        )
    )
    baskets = basket_order_ids.join(
        marts.aggregate_order_products(lines.now(basket_order_ids), products.now()),
        "order_id",
        "left",
    )
    output_schema = marts.enrich_orders(
        headers.join(histories, "order_id"), baskets, target.run_time
    ).schema
    validate_schema(target.table.path, target.table.schema, output_schema)

    affected_order_ids = materialize(
        union_affected_keys(
            ["order_id"], orders.touched(), header_orders, histories, basket_order_ids
        )
    )
    joined_df = affected_order_ids.join(
        target.table.read(within=affected_order_ids).selectExpr(
            "order_id", "struct(*) AS old"
        ),
        "order_id",
        "left",
    )
    column_exprs = {}
    for group, df in {
        "header": headers,
        "history": histories,
        "basket": baskets,
    }.items():
        joined_df = joined_df.join(
            df.withColumn(f"has_{group}", lit(True)), "order_id", "left"
        )
        column_exprs |= {
            name: expr(f"IF(has_{group}, {name}, old.{name})").alias(name)
            for name in df.columns
        }
    joined_df = joined_df.join(
        orders.touched().withColumn("touched", lit(True)), "order_id", "left"
    )
    new_row = struct(
        *(column_exprs[name] for name in marts.ORDER_FACT_COLUMNS),
        *marts.order_fact_audit_columns(target.run_time),
    )
    is_staged = expr("has_header OR (old IS NOT NULL AND touched IS NULL)")
    target.revise_paired(
        joined_df.select("order_id", "old", when(is_staged, new_row).alias("new"))
    )


def _recompute_affected_histories(
    existing_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Return the order sequence and cumulative spend for changed orders, and for existing orders where either differs."""
    input_cols = "order_id", "customer_id", "order_date", "order_amount"
    history_cols = "customer_order_sequence", "customer_cumulative_spend"
    previous_df = existing_df.selectExpr(
        *input_cols, *(f"{name} AS old_{name}" for name in history_cols)
    )
    recomputed_df = marts.with_customer_history(
        union_all([previous_df, changed_df.select(*input_cols)], pad=True)
    )
    updated_df = recomputed_df.filter(
        " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in history_cols)
    )
    return updated_df.select("order_id", *history_cols)


def update_line_fact(
    target: ModelTarget, lines: ModelInput, orders: ModelInput, products: ModelInput
) -> None:
    """Update changed lines, and lines whose order or product was inserted, deleted or updated in a denormalized column."""
    changed_order_ids = orders.altered(*marts.LINE_FACT_ORDER_COLUMNS).select(
        "order_id"
    )
    changed_product_ids = products.altered(*marts.LINE_FACT_PRODUCT_COLUMNS).select(
        "product_id"
    )
    if changed_product_ids.isEmpty():
        affected_lines = lines.changed(along_with=lines.now(changed_order_ids))
    else:  # A product's lines can be in any partition, so partitions cannot be pruned.
        all_lines = lines.now()
        filter_by_keys = among if is_large(all_lines) else restrict_to_any
        affected_lines = lines.changed(
            along_with=filter_by_keys(all_lines, changed_order_ids, changed_product_ids)
        )
    parent_orders = orders.now(union_affected_keys(["order_id"], *affected_lines))
    target.follow(
        affected_lines, orders.changed(along_with=parent_orders), products.whole()
    )


def union_affected_keys(keys: list[str], *dfs: DataFrame) -> DataFrame:
    """Return the distinct keys across all the given DataFrames."""
    return union_all(df.select(*keys) for df in dfs).distinct()
