"""Global prefix sums and deterministic sampling, using only built-in functions and no single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tillhouse.llm.runtime import spare_name

# Ranges vary in size and are hash-partitioned across tasks, so use several per task to reduce skew.
RANGES_PER_TASK = 8


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal of longs, sent to the JVM in one call regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def sorted_struct_array_literal(
    json_strings: Sequence[str], struct_type: DataType
) -> Column:
    """Build a sorted array literal from structs serialized with ``to_json``."""
    return sort_array(
        from_json(lit(f"[{','.join(json_strings)}]"), ArrayType(struct_type))
    )


def search_sorted_right(boundaries: Column, n_boundaries: int, value: Column) -> Column:
    """Count the elements of the sorted array ``boundaries`` that are at most ``value``, using binary search."""

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(boundaries, position + step - 1) <= value, position + step
        ).otherwise(position)

    steps = [1 << bit for bit in reversed(range(max(n_boundaries.bit_length(), 1)))]
    return aggregate(lit(steps), lit(0), advance)


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``output_col``, the sum of the non-null ``amount`` over all preceding rows. Nulls sort first.

    Hash-sampled keys split the sort order into ranges, a few per shuffle partition. Each range's offset is computed
    from the range totals and added to a window sum within the range. Full rows are shuffled once; earlier passes read
    only the keys and the amount, so ``df`` must be deterministic across reads. A skewed value in a leading column is
    split across ranges too, as long as the last column distinguishes its rows.
    """
    key = struct(
        *(col(column).alias(f"key{index}") for index, column in enumerate(order_cols))
    )
    keys = df.select(key.alias("key"))
    target_ranges = RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_keys = keys.filter(
        pmod(xxhash64("key"), lit(df.count() // target_ranges + 1)) == 0
    )
    boundaries = sampled_keys.agg(collect_set(to_json("key"))).first()[0]

    range_col = spare_name("range")
    ranged_df = df.withColumn(
        range_col,
        search_sorted_right(
            sorted_struct_array_literal(boundaries, keys.schema[0].dataType),
            len(boundaries),
            key,
        ),
    )
    totals = dict(ranged_df.groupBy(range_col).agg(F.sum(amount)).collect())
    offsets = long_array_literal(
        accumulate(
            (totals.get(index, 0) for index in range(len(boundaries))), initial=0
        )
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranged_df.withColumn(
        output_col, get(offsets, range_col) + F.sum(amount).over(window) - amount
    ).drop(range_col)


def bounded_sample(df: DataFrame, columns: Sequence[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen by hashing ``columns``. Reads ``df`` twice.

    Prefilters to about twice the sample size, so that tasks do not each send ``max_rows`` rows to the final task.
    """
    row_hash = xxhash64(*columns)
    stride = max(df.count() // (2 * max_rows), 1)
    return (
        df.filter(pmod(row_hash, lit(stride)) == 0)
        .orderBy(row_hash, *columns)
        .limit(max_rows)
    )
