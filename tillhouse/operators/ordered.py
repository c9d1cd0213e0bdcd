"""Skew-resistant window calculations that avoid sorting all rows of a hot key in one task.

A regular window sends all rows of a key to one task, and a guest checkout account can hold a third of all orders.
Each operator here splits a key's rows into ordered slices, computes within each slice, and combines only the
per-slice summaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.dates import to_epoch_day
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.storage.scratch import materialize

# Keys with more rows than this are split into slices.
HOT_KEY_THRESHOLD = 10_000
# A slice of a hot key spans one day and 2**18 consecutive IDs, which caps it at 2**18 rows.
ID_BLOCK_BITS = 18
# Time slices have equal row counts. They are hash-partitioned across tasks, so allow several per task.
SLICES_PER_TASK = 4


def busy_keys(
    rows: DataFrame, key: str, busy_above: int = HOT_KEY_THRESHOLD
) -> DataFrame | None:
    """Return the hot keys (those with more than ``busy_above`` rows), or None if there are none."""
    counts = rows.filter(isnotnull(key)).groupBy(key).count()
    hot_keys = materialize(counts.filter(col("count") > busy_above).select(key))
    return None if hot_keys.isEmpty() else hot_keys


def with_running_totals(
    rows: DataFrame,
    key: str,
    date_col: str,
    id_col: str,
    amount_col: str,
    hot_keys: DataFrame | None,
    block_bits: int = ID_BLOCK_BITS,
) -> DataFrame:
    """Add each row's ``sequence`` within its key, and the key's ``running_total`` through the end of the row's day.

    Rows are ordered by date, nulls first, then by the unique integer ``id_col``. Without ``hot_keys`` this takes one
    shuffle and one window. With them, ``rows`` is scanned again to aggregate slices, so it should be materialized.
    """
    slice_cols = (
        {"_day": to_epoch_day(date_col), "_block": shiftright(id_col, block_bits)}
        if hot_keys
        else {}
    )
    slice_window = Window.partitionBy(key, *slice_cols)
    sequence = row_number().over(slice_window.orderBy(date_col, id_col)).cast("long")
    running_total = F.sum(amount_col).over(slice_window.orderBy(date_col))
    if hot_keys is None:
        return rows.withColumns({"sequence": sequence, "running_total": running_total})

    offsets = materialize(
        _slice_offsets(
            semi_join(rows, hot_keys).withColumns(slice_cols), key, amount_col
        )
    )
    totals = {
        "sequence": coalesce("_rows_before", lit(0)) + sequence,
        "running_total": coalesce("_through_day", running_total),
    }
    return (
        lookup(rows, hot_keys.withColumn("_busy", lit(True)), key)
        .withColumns(
            {
                name: when(col("_busy"), value).otherwise(0)
                for name, value in slice_cols.items()
            }
        )
        .join(offsets, [key, *slice_cols], "left")
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def _slice_offsets(sliced_df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute each slice's row offset within its key, and the key's running total through that day."""
    block_totals = sliced_df.groupBy(key, "_day", "_block").agg(
        count("*").alias("_rows"), F.sum(amount_col).alias("_amount")
    )
    day_window = Window.partitionBy(key).orderBy("_day")
    day_offsets = (
        block_totals.groupBy(key, "_day")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_amount").alias("_amount"))
        .select(
            key,
            "_day",
            (F.sum("_rows").over(day_window) - col("_rows")).alias("_rows_before_day"),
            F.sum("_amount").over(day_window).alias("_through_day"),
        )
    )
    offset_in_day = F.sum("_rows").over(
        Window.partitionBy(key, "_day").orderBy("_block")
    ) - col("_rows")
    return block_totals.join(day_offsets, [key, "_day"]).select(
        key,
        "_day",
        "_block",
        (col("_rows_before_day") + offset_in_day).alias("_rows_before"),
        "_through_day",
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row. Timestamps must be unique per key."""
    return _with_neighbour(rows, keys, time_col, columns, "previous", ascending=True)


def with_next(
    rows: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the key's following row. Timestamps must be unique per key."""
    return _with_neighbour(rows, keys, time_col, columns, "next", ascending=False)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    output_col: str,
    ascending: bool,
) -> DataFrame:
    """Apply ``lag`` within each slice, then across slice boundaries using only each slice's first and last rows."""
    sort_order = asc(time_col) if ascending else desc(time_col)
    neighbour = lag(struct(*columns))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_order)
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(sort_order)
    return (
        _slice_by_time(rows, keys, time_col)
        .withColumns(
            {
                output_col: neighbour.over(slice_window),
                "_beyond": lead(time_col).over(slice_window),
            }
        )
        .withColumn(
            "_inner_slice",
            expr(f"IF({output_col} IS NULL OR _beyond IS NULL, NULL, _slice)"),
        )
        .withColumn(output_col, coalesce(output_col, neighbour.over(boundary_window)))
        .select(*rows.columns, output_col)
    )


def greatest_before(
    rows: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return ``greatest_before`` per key and timestamp: the max ``value_col`` over the key's strictly earlier rows."""
    # Materialize so that both uses below see the same slice boundaries.
    sliced_df = materialize(
        _slice_by_time(
            rows.groupBy(key, time_col).agg(F.max(value_col).alias(value_col)),
            [key],
            time_col,
        )
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(F.max(value_col).alias(value_col))
        .select(
            key, "_slice", F.max(value_col).over(prior_slices_window).alias("_carried")
        )
    )
    prior_rows_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sliced_df.join(prior_max_df, [key, "_slice"]).select(
        key,
        time_col,
        greatest("_carried", F.max(value_col).over(prior_rows_window)).alias(
            "greatest_before"
        ),
    )


def _slice_by_time(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Range-partition by key and time into evenly sized slices, even when timestamps are tightly clustered."""
    num_slices = SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartitionByRange(num_slices, *keys, time_col).withColumn(
        "_slice", spark_partition_id()
    )


def join_as_of_day(
    probes: DataFrame, events: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each probe row to its key's latest ``event`` on or before its date, or null if there is none.

    ``events`` has the key, the date and an ``event`` struct that sorts by time. ``probes`` has one row per key
    and date. Events are aggregated to the same grain, so a window partition holds at most two rows per date.
    """
    daily_events = events.groupBy(key, date_col).agg(F.max("event").alias("event"))
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        daily_events, allowMissingColumns=True
    )
    as_of_window = Window.partitionBy(key).orderBy(date_col)
    return (
        timeline.withColumn("event", F.max("event").over(as_of_window))
        .filter("_is_probe")
        .drop("_is_probe")
    )
