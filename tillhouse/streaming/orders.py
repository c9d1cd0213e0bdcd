"""Streaming jobs for the order feeds: deduplication, validation, the order-line join, and monitoring.

Watermarks use ``_loaded_at``, since feeds are normally delivered in that order. Rows that arrive so far out of order
that they may be behind a watermark are written to side tables for backfill.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import (
    is_late_arrival,
    from_instant,
    timestamp_ntz_literal,
    to_instant,
)
from tillhouse.functions.statuses import severity
from tillhouse.functions.text import matching_labels
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.plans.catalog import MODELS
from tillhouse.rules import (
    DEFAULT_SETTINGS,
    LATE_ARRIVAL_THRESHOLD,
    ORDER_STATUSES,
    Settings,
)
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    append_to_tables,
    append_once,
    computed_once,
    for_each_batch,
    is_new_batch,
)

# How far a row may lag behind the latest arrival time seen in previous batches.
DELIVERY_GRACE_PERIOD = timedelta(hours=1)
# How far the source clock is normally expected to run ahead of the warehouse clock.
MAX_CLOCK_SKEW = timedelta(hours=1)
# How long a change stays in the deduplication state. Also the watermark delay for deduplication.
DEDUP_WINDOW = LATE_ARRIVAL_THRESHOLD + MAX_CLOCK_SKEW + DELIVERY_GRACE_PERIOD
# Maximum difference in arrival time for an order and a line to be joined.
JOIN_WINDOW = timedelta(hours=24)
# Number of salt buckets per order, so that the lines of a very large order are spread across several tasks.
JOIN_BUCKETS = 4
# Number of salt buckets for known hot keys. Hot orders are rare, so replicating them adds little state.
HOT_ORDER_BUCKETS = 256

CHANGE_COLUMNS = [*ORDERS.columns, "_updated_at"]


class OrderTables:
    """Output tables of the order streaming jobs."""

    def __init__(self, warehouse: Warehouse):
        self.changes = warehouse.table("silver", "order_changes")
        self.postdated = warehouse.table("silver", "postdated_order_changes")
        self.diverted = warehouse.table("quarantine", "diverted_order_changes")
        self.accepted = warehouse.table("silver", "accepted_order_changes")
        self.quarantined = warehouse.table("quarantine", "invalid_order_changes")
        self.placed_lines = warehouse.table("silver", "placed_order_lines")
        self.straggling_orders = warehouse.table("quarantine", "straggling_orders")
        self.straggling_lines = warehouse.table("quarantine", "straggling_lines")
        self.monitor = warehouse.table(
            "quality", "order_feed_monitor", keys=["window_start"]
        )


def deduplicate_changes(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataStreamWriter:
    """Deduplicate order changes and append them to the silver table.

    Rows that have a null key, are over a day late or may be behind the watermark are quarantined for backfill.
    A change stays in state for as long as a redelivery could still be on time. The rare future-dated change must be
    tracked after its streaming state expires, so it is stored in a small separate table.
    """
    tables = OrderTables(warehouse)
    tables.changes.create(ORDERS.feed_schema)
    tables.diverted.create(ORDERS.feed_schema)
    tables.postdated.create(ORDERS.feed_schema.add("batch_id", "long"))
    is_invalid = isnull("order_id") | is_late_arrival()
    deduped_stream = (
        _with_watermark(deliveries.filter(~is_invalid), "arrival", DEDUP_WINDOW)
        .dropDuplicatesWithinWatermark(CHANGE_COLUMNS)
        .drop("arrival")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        known_df = tables.postdated.read(where=f"batch_id < {batch_id}")
        maybe_late = _may_be_late(DEDUP_WINDOW, tables.diverted)
        with computed_once(batch):
            deduped_df, raw_df = _demultiplex_batch(batch)
            new_df = _exclude_known_changes(deduped_df.filter(~maybe_late), known_df)
            append_once(tables.changes, new_df, batch_id)
            if is_new_batch(tables.diverted, batch_id):
                valid_df = raw_df.filter(~is_invalid)
                tables.postdated.replace(
                    _prune_expired_changes(known_df, valid_df).unionByName(
                        _get_future_dated_changes(new_df, batch_id)
                    )
                )
                _append_to_side_table(
                    tables.diverted,
                    raw_df.filter(is_invalid | maybe_late),
                    valid_df,
                    batch_id,
                )

    return for_each_batch(
        _multiplex_streams(deduped_stream, deliveries),
        warehouse,
        "order_changes",
        process_batch,
    )


def _exclude_known_changes(changes: DataFrame, known_df: DataFrame) -> DataFrame:
    dedup_key = struct(*CHANGE_COLUMNS)
    return changes.join(
        known_df.select(dedup_key.alias("known")), dedup_key == col("known"), "anti"
    )


def _get_future_dated_changes(changes: DataFrame, batch_id: int) -> DataFrame:
    is_future_dated = col("_updated_at") - col("_loaded_at") > lit(MAX_CLOCK_SKEW)
    return changes.filter(is_future_dated).withColumn(
        "batch_id", lit(batch_id).cast("long")
    )


def _prune_expired_changes(known_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep only the known changes that could still be redelivered on time after this batch."""
    cutoff = batch.agg(
        F.max("_loaded_at") - lit(LATE_ARRIVAL_THRESHOLD + DEDUP_WINDOW)
    ).scalar()
    return known_df.filter(coalesce(col("_updated_at") >= cutoff, lit(True)))


def validated(
    changes: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the customer's country, the failed checks (``reasons``) and the resulting ``route`` to each change."""
    is_amount_in_range = col("order_amount").between(
        settings.min_order_amount, settings.max_order_amount
    )
    failure_conditions = {
        "order_id": isnull("order_id"),
        "customer": isnull("customer_country"),
        "order_date": expr("order_date IS NULL OR order_date > to_date(_loaded_at)"),
        "amount": isnull("order_amount") | ~is_amount_in_range,
        "status": ~col("status").isin(*ORDER_STATUSES),
    }
    return (
        lookup(
            changes,
            customers.selectExpr("customer_id", "country AS customer_country"),
            "customer_id",
        )
        .withColumn("reasons", matching_labels(failure_conditions))
        .withColumn("route", expr("IF(size(reasons) = 0, 'accepted', 'quarantined')"))
    )


def validate_changes(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Validate each change against the rules and the stored customer dimension, then accept or quarantine it."""
    tables = OrderTables(warehouse)
    customers = MODELS["dim_customers"].table(warehouse)
    schema = validated(changes, customers.read()).schema
    routes = {
        tables.accepted.create(schema): "accepted",
        tables.quarantined.create(schema): "quarantined",
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(
            validated(batch, customers.read(), warehouse.settings)
        ) as validated_df:
            append_to_tables(
                {
                    table: validated_df.filter(col("route") == route)
                    for table, route in routes.items()
                },
                batch_id,
            )

    return for_each_batch(changes, warehouse, "order_validation", process_batch)


def pair_orders_with_lines(
    warehouse: Warehouse,
    order_changes: DataFrame,
    line_changes: DataFrame,
    groups: int = JOIN_BUCKETS,
    hot_orders: Collection[int] = (),
) -> DataStreamWriter:
    """Join pending orders to their lines in a stream-stream join and append the result. Either side may arrive first.

    Exact duplicates are dropped before the join to avoid fan-out. To handle skew in either feed, each line is assigned
    one time bucket and one salt bucket, and each order is replicated to every salt bucket of the two time buckets that
    its join window overlaps. Rows are evicted from state once the other feed has advanced too far for them to match.

    Increasing ``groups`` (the salt bucket count) spreads the load further but stores more copies of each order. IDs in
    ``hot_orders`` get more buckets at no cost to other orders. Changing either on restart raises ``ValueError``,
    because rows buffered in state would miss their matches.
    """
    tables = OrderTables(warehouse)
    salt_config = {"groups": groups, "hot_orders": sorted(set(hot_orders))}
    if groups < 1:
        raise ValueError("groups must be positive")
    if (
        stored_config := tables.placed_lines.progress.get("grouping", salt_config)
    ) != salt_config:
        raise ValueError(
            f"the stream was started with {stored_config}, and cannot go on with {salt_config}"
        )

    def get_bucket_count(id_col: str) -> Column:
        return when(
            col(id_col).isin(salt_config["hot_orders"]), max(groups, HOT_ORDER_BUCKETS)
        ).otherwise(groups)

    window = lit(JOIN_WINDOW)
    pending_orders = order_changes.filter("status = 'PENDING' AND order_id IS NOT NULL")
    salted_orders = (
        _with_watermark(
            pending_orders.select(
                "order_id", "customer_id", "order_date", "_loaded_at"
            ),
            "order_arrival",
        )
        .withColumnRenamed("_loaded_at", "order_loaded_at")
        .dropDuplicates()
        .withColumn(
            "span",
            explode(
                array(
                    *(
                        _time_bucket(col("order_arrival") + offset)
                        for offset in (-window, window)
                    )
                )
            ),
        )
        .withColumn(
            "group", explode(sequence(lit(0), get_bucket_count("order_id") - 1))
        )
    )
    valid_lines = line_changes.filter(
        "order_id IS NOT NULL AND item_sequence IS NOT NULL"
    )
    salted_lines = (
        _with_watermark(valid_lines.drop("unit_price", "_updated_at"), "line_arrival")
        .withColumnsRenamed(
            {"_loaded_at": "line_loaded_at", "order_id": "line_order_id"}
        )
        .dropDuplicates()
        .withColumn("line_span", _time_bucket(col("line_arrival")))
        .withColumn(
            "line_group",
            pmod(
                F.hash("item_sequence", "line_loaded_at"),
                get_bucket_count("line_order_id"),
            ),
        )
    )
    keys_match = expr(
        "order_id = line_order_id AND span = line_span AND group = line_group"
    )
    within_window = col("line_arrival").between(
        col("order_arrival") - window, col("order_arrival") + window
    )
    joined_stream = salted_orders.join(salted_lines, keys_match & within_window).select(
        "order_id",
        "item_sequence",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "line_total",
        "order_loaded_at",
        "line_loaded_at",
    )
    tables.placed_lines.create(joined_stream.schema)
    side_tables = tables.straggling_orders.create(
        pending_orders.schema
    ), tables.straggling_lines.create(valid_lines.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        maybe_late = _may_be_late(DELIVERY_GRACE_PERIOD, *side_tables)
        with computed_once(batch):
            joined_df, *input_dfs = _demultiplex_batch(batch)
            append_once(tables.placed_lines, joined_df, batch_id, grouping=salt_config)
            for side_table, input_df in zip(side_tables, input_dfs):
                _append_to_side_table(
                    side_table, input_df.filter(maybe_late), input_df, batch_id
                )

    return for_each_batch(
        _multiplex_streams(joined_stream, pending_orders, valid_lines),
        warehouse,
        "placed_order_lines",
        process_batch,
    )


def monitor_feed(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Track the feed's total, late and invalid row counts over 24-hour windows that slide every six hours.

    Each batch is aggregated into the stored windows (four per day). This needs no watermark, so out-of-order rows are
    always counted.
    """
    table = OrderTables(warehouse).monitor.create(
        _aggregate_windows(_assign_windows(changes)).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            metrics_df = _assign_windows(batch).unionByName(table.read().drop("status"))
            table.replace(_aggregate_windows(metrics_df), batch_id=batch_id)

    return for_each_batch(changes, warehouse, "order_feed_monitor", process_batch)


def _assign_windows(changes: DataFrame) -> DataFrame:
    """Expand each change into one row of metrics per sliding window that contains it."""
    has_nulls = expr(
        "order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_amount IS NULL"
    )
    is_invalid = (
        has_nulls | (col("order_amount") <= 0) | ~col("status").isin(*ORDER_STATUSES)
    )
    return changes.withColumn(
        "window", F.window(to_instant("_loaded_at"), "24 hours", "6 hours")
    ).select(
        from_instant("window.start").alias("window_start"),
        lit(1).alias("row_count"),
        is_late_arrival().cast("int").alias("late_rows"),
        when(is_invalid, 1).otherwise(0).alias("bad_rows"),
        col("_updated_at").alias("newest_update"),
    )


def _aggregate_windows(metrics_df: DataFrame) -> DataFrame:
    count_exprs = (
        F.sum(name).alias(name) for name in ("row_count", "late_rows", "bad_rows")
    )
    totals_df = metrics_df.groupBy("window_start").agg(
        *count_exprs, F.max("newest_update").alias("newest_update")
    )
    return totals_df.withColumn("status", severity(col("bad_rows")))


def _multiplex_streams(*streams: DataFrame) -> DataFrame:
    """Union streams as separate struct columns, so that a micro-batch holds both an operator's output and inputs."""
    return union_all(
        (
            df.selectExpr(f"struct(*) AS part{index}")
            for index, df in enumerate(streams)
        ),
        pad=True,
    )


def _demultiplex_batch(batch: DataFrame) -> list[DataFrame]:
    return [
        batch.filter(isnotnull(struct_col)).select(f"{struct_col}.*")
        for struct_col in batch.columns
    ]


def _may_be_late(delay: timedelta, *side_tables: Table) -> Column:
    """Return a predicate for rows that may be behind the watermark. As in Spark, the slowest feed determines it."""
    latest_arrival = min(
        table.progress.get("newest_arrival", "") for table in side_tables
    )
    return (
        col("_loaded_at")
        <= timestamp_ntz_literal(datetime.fromisoformat(latest_arrival) - delay)
        if latest_arrival
        else lit(False)
    )


def _append_to_side_table(
    side_table: Table, df: DataFrame, watermarked_df: DataFrame, batch_id: int
) -> None:
    """Append to a side table and record the feed's latest arrival time with it, to track the watermark."""
    max_loaded_at = watermarked_df.agg(F.max("_loaded_at")).first()[0]
    arrival_times = side_table.progress.get("newest_arrival", ""), (
        max_loaded_at.isoformat() if max_loaded_at else ""
    )
    append_once(side_table, df, batch_id, newest_arrival=max(arrival_times))


def _time_bucket(arrival_time: Column) -> Column:
    """Return the time bucket index of a timestamp. Each bucket spans the full join range, ``2 * JOIN_WINDOW``."""
    return floor(unix_seconds(arrival_time) / (2 * JOIN_WINDOW.total_seconds()))


def _with_watermark(
    changes: DataFrame, event_time_col: str, delay: timedelta = DELIVERY_GRACE_PERIOD
) -> DataFrame:
    timestamped_df = changes.withColumn(event_time_col, to_instant("_loaded_at"))
    return timestamped_df.withWatermark(
        event_time_col, f"{delay.total_seconds():.0f} seconds"
    )
