"""Many-to-one joins that stay eligible for skew join optimization in adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that has at most one row per key. Supports left, inner, semi and anti joins.

    Spark broadcasts the dimension if it is small enough. Otherwise AQE splits skewed fact partitions across
    tasks, but only when both sides come directly from the join's own shuffle and no downstream operator relies
    on that partitioning. Deduplicating the dimension by the join key just before the join, or aggregating by
    that key after it, silently disables the optimization. Joining on a computed copy of the key, which the
    planner cannot relate to the original, keeps it enabled in every plan.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    key_copy = greatest(first_key, first_key)
    dimension = dimension.withColumn("_key", key_copy).drop(first_key)
    return (
        facts.withColumn("_key", key_copy)
        .join(dimension, ["_key", *other_keys], how)
        .drop("_key")
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all of its columns.

    Duplicate keys do not affect the result, but AQE can only split the ``rows`` side: deduplicate ``keys`` if skewed.
    """
    return lookup(rows, keys, keys.columns, "semi")


def restrict_to_any(rows: DataFrame, *key_lists: DataFrame) -> DataFrame:
    """Return the rows that match any of ``key_lists``, in a single pass. Each list must have distinct keys."""
    flag_cols = [f"_listed_{index}" for index in range(len(key_lists))]
    flagged_df = rows
    for flag_col, keys in zip(flag_cols, key_lists):
        flagged_df = lookup(
            flagged_df, keys.withColumn(flag_col, lit(True)), keys.columns
        )
    return flagged_df.filter(" OR ".join(flag_cols)).select(*rows.columns)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, including rows with a null join key."""
    return lookup(rows, keys, keys.columns, "anti")
