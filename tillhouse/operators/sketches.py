"""Approximate aggregations using fixed-size sketches, computed in one scan without shuffling the input rows.

Each task produces a sketch, and a large table can have a million tasks. Sketches are therefore merged in two stages
so that no single task has to fetch them all.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Maximum number of partial sketches after the first merge stage.
MERGE_GROUPS = 1024


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the exact row count, exact null count and approximate distinct count for each column."""
    partial_aggs = _by_merge_group(df).agg(
        count("*").alias("_rows"),
        *(count(name).alias(f"filled_{name}") for name in df.columns),
        *(distinct_sketch(name).alias(f"sketch_{name}") for name in df.columns),
    )
    profile_exprs = [f"""struct(
            '{name}' AS column_name,
            coalesce(sum(_rows), 0) AS row_count,
            coalesce(sum(_rows - filled_{name}), 0) AS null_count,
            hll_sketch_estimate(hll_union_agg(sketch_{name})) AS distinct_estimate
        )""" for name in df.columns]
    return partial_aggs.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).select(inline("profiles"))


def hot_keys(df: DataFrame, column: str, one_in: int = 1000) -> DataFrame:
    """Find the values that occur in at least ``1 / one_in`` of the non-null rows.

    Values below half that frequency are never returned. The sketch tracks enough items to keep its error under a
    quarter of the target frequency, so a threshold at three quarters of it separates the two groups.
    """
    max_items_tracked = 20 * one_in
    return (
        _by_merge_group(df.filter(isnotnull(column)).select(column))
        .agg(
            expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit(column).alias("key_name"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            "key_name",
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (key_value, rows_estimate)",
            "total_rows",
        )
        .filter(f"rows_estimate * {4 * one_in} >= total_rows * 3")
    )


def _by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
