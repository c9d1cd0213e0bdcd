"""Exact order statistics of large groups, without sorting or collecting a group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, posexplode, shiftright

from tillhouse.operators.joins import lookup

# Adjacent bins differ by a factor of e**(1/2000), so values up to 10**20 need fewer than 200,000 bins.
BINS_PER_LOG_UNIT = 2000


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return the values at the requested 1-based ranks within each group, ranked in ascending order.

    ``ranks_fn`` maps the group size to a list of ranks. The result has one row per group and rank, with the
    rank's list index in ``choice``. ``value_col`` must be numeric and non-null.

    The first pass builds a histogram with narrow logarithmic bins to locate the bin containing each rank. The
    second counts rows per distinct value in those bins only. ``df`` is scanned twice, so it should be materialized.
    """
    binned_df = df.withColumn(
        "_bin",
        expr(
            f"floor(signum({value_col}) * log1p(abs({value_col})) * {BINS_PER_LOG_UNIT})"
        ),
    )
    group_window = Window.partitionBy(*group_cols)
    target_bins = (
        binned_df.groupBy(*group_cols, "_bin")
        .count()
        .withColumns(
            {
                "_below": F.sum("count").over(group_window.orderBy("_bin"))
                - col("count"),
                "_size": F.sum("count").over(group_window),
            }
        )
        .withColumn(
            "_ranks", array(*(rank - col("_below") for rank in ranks_fn(col("_size"))))
        )
        .filter(exists("_ranks", lambda rank: rank.between(1, col("count"))))
        .select(*group_cols, "_bin", "_ranks")
    )
    bin_window = Window.partitionBy(*group_cols, "_bin").orderBy(value_col)
    return (
        lookup(binned_df, target_bins, ["_bin", *group_cols], "inner")
        .groupBy(*group_cols, "_bin", "_ranks", value_col)
        .count()
        .withColumn("_through", F.sum("count").over(bin_window))
        .select("*", posexplode("_ranks").alias("choice", "_rank"))
        .filter("_rank > _through - count AND _rank <= _through")
        .select(*group_cols, "choice", value_col)
    )


def medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median``: its middle value, or the mean of the two middle values."""
    middle_values = values_at_ranks(
        df,
        group_cols,
        value_col,
        lambda size: [shiftright(size + 1, 1), shiftright(size, 1) + 1],
    )
    return middle_values.groupBy(*group_cols).agg(
        (F.sum(value_col).cast("double") / 2).alias("median")
    )
