"""Shard data along a Hilbert curve so that filters on any of the clustering columns can skip files."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, get, lit, to_json
from pyspark.sql.types import StructType

from tillhouse.llm.ordering import (
    search_sorted_right,
    sorted_struct_array_literal,
    with_exclusive_prefix_sum,
)
from tillhouse.llm.runtime import ship_library, spare_name, stored
from tillhouse.operators.frames import explode_records, record
from tillhouse.storage.files import HadoopFileSystem


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array of ``bits``-bit cell coordinates per dimension.

    Follows Skilling, "Programming the Hilbert Curve" (2004): undo the reflections and swaps at each level, interleave
    the bits, and decode the result as a Gray code.
    """
    axes = [axis.astype(np.int64) for axis in axes]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def quantise(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return one expression per dimension, mapping values of any orderable type to cells 0 to ``2 ** bits - 1``.

    Cells are derived from each value's exact midrank across all rows, so they preserve order and stay balanced on
    skewed columns. Nulls sort first. At most one boundary per cell is collected to the driver.
    """
    value_types = {
        f"value{axis}": df.schema[name].dataType for axis, name in enumerate(dimensions)
    }
    nulls = {
        value_col: lit(None).cast(data_type)
        for value_col, data_type in value_types.items()
    }
    axis_records = (
        record(axis=axis, **nulls | {f"value{axis}": col(name)})
        for axis, name in enumerate(dimensions)
    )
    counts = stored(
        df.select(explode_records(axis_records)).groupBy("axis", *value_types).count()
    )
    n_rows = max(df.count(), 1)
    cells = with_exclusive_prefix_sum(
        counts, "before", ["axis", *value_types], col("count")
    ).withColumn(
        "cell",
        expr(f"(2 * (before % {n_rows}) + count) * {1 << bits - 1} div {n_rows}"),
    )
    min_exprs = (
        to_json(F.min(record(value=col(value_col), cell=col("cell")))).alias(value_col)
        for value_col in value_types
    )
    boundaries = cells.groupBy("axis", "cell").agg(*min_exprs).collect()

    def build_cell_expr(axis: int) -> Column:
        axis_boundaries = [
            boundary[f"value{axis}"] for boundary in boundaries if boundary.axis == axis
        ]
        table = sorted_struct_array_literal(
            axis_boundaries,
            StructType().add("value", value_types[f"value{axis}"]).add("cell", "long"),
        )
        search_key = record(
            value=col(dimensions[axis]), cell=lit(1 << bits).cast("long")
        )
        return coalesce(
            get(
                table, search_sorted_right(table, len(axis_boundaries), search_key) - 1
            )["cell"],
            lit(0),
        )

    return [build_cell_expr(axis) for axis in range(len(dimensions))]


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows are sorted by curve index, with ``ties`` as tie-breakers, and split into shards whose row counts differ by at
    most one. A hot cell can span several shards. Nulls sort first, duplicate rows get adjacent slots, and some shards
    are empty if there are fewer rows than shards. Existing columns with the output names are replaced. ``df`` is
    scanned several times, but its other columns are read and shuffled only once.
    """
    if n_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard and a dimension, at most 16 bits for each and 63 in all"
        )
    ship_library(df.sparkSession)

    @arrow_udf("long")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([cell.to_numpy() for cell in cells], bits))

    index_col = spare_name("index")
    position_col = spare_name("position")
    n_rows = max(df.count(), 1)
    indexed_df = df.withColumn(index_col, curve_index(*quantise(df, dimensions, bits)))
    shard_sql = f"({position_col} * {n_shards} div {n_rows})"
    output_cols = {
        "curve_index": col(index_col),
        "shard": expr(shard_sql).cast("int"),
        "slot": expr(
            f"{position_col} - ({shard_sql} * {n_rows} + {n_shards - 1}) div {n_shards}"
        ),
    }
    return (
        with_exclusive_prefix_sum(indexed_df, position_col, [index_col, *ties], lit(1))
        .withColumns(output_cols)
        .drop(index_col, position_col)
    )


def write_shards(
    sharded_df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    rows_per_file: int = 100_000,
) -> None:
    """Write Parquet partitioned by shard under a new ``path``, followed by each shard's min/max statistics.

    Each file holds up to ``rows_per_file`` consecutive slots. This spreads a large shard across many tasks and limits
    each file to a short range of the curve, so Parquet's own statistics can prune further.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    spark = sharded_df.sparkSession
    sorted_df = sharded_df.repartition(
        "shard", expr(f"slot DIV {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(f"{path}/data")
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/data")
    bounds = (
        record(low=F.min(name), high=F.max(name)).alias(name) for name in dimensions
    )
    written_df.groupBy("shard").agg(*bounds).write.parquet(f"{path}/bounds")
    HadoopFileSystem(spark, path).publish_json(
        f"{path}/schema.json", sharded_df.schema.jsonValue()
    )


def find_overlapping_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the shards whose bounds overlap the inclusive ``(low, high)`` range of every given dimension."""
    predicates = (
        (col(name)["low"] <= high) & (col(name)["high"] >= low)
        for name, (low, high) in ranges.items()
    )
    bounds = spark.read.parquet(f"{path}/bounds").filter(
        reduce(and_, predicates, lit(True))
    )
    return sorted(row.shard for row in bounds.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``ranges``, pruning shards that cannot contain a match."""
    schema = StructType.fromJson(
        HadoopFileSystem(spark, path).read_json(f"{path}/schema.json")
    )
    predicates = (col(name).between(low, high) for name, (low, high) in ranges.items())
    partition_filter = col("shard").isin(find_overlapping_shards(spark, path, ranges))
    return (
        spark.read.schema(schema)
        .parquet(f"{path}/data")
        .filter(reduce(and_, predicates, partition_filter))
    )
