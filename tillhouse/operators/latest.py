"""Deduplicate versioned records to the latest row per key.

The latest row has the maximum ``_updated_at``. Ties go to the earliest ``_loaded_at``, so a redelivered record never
replaces the original. Remaining ties are broken by the attributes in column order, descending with nulls last, so the
result is deterministic regardless of input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number

from tillhouse.operators.membership import marked
from tillhouse.storage.sizes import is_large

STAMPS = ("_loaded_at", "_updated_at")


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def precedence_struct(attributes: Sequence[str], of: str | None = None) -> Column:
    """Pack a row into a struct that sorts higher for later versions. ``of`` names a struct column to read instead."""
    loaded_at, updated_at, *values = (
        f"{of}.{name}" if of else name for name in (*STAMPS, *attributes)
    )
    fields = [
        updated_at,
        f"{updated_at} - {loaded_at} AS _promptness",
        loaded_at,
        *values,
    ]
    return expr(f"struct({', '.join(fields)})")


def latest_rows(
    versions: DataFrame,
    keys: Sequence[str],
    needed: Sequence[str] | None = None,
    ranked_first_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per non-null key, ranking by ``ranked_first_by`` (ascending) before recency.

    Spark keeps each task's top row per key before the shuffle (a partial ``WindowGroupLimit``), so a hot key shuffles
    only one row per task. If ``needed`` is given, only the keys and those columns are returned. Attributes after the
    last needed one are pruned from the scan, because using them as tiebreakers cannot change the result.
    """
    output_cols = versions.columns if needed is None else [*keys, *needed]
    attributes = _attribute_columns(versions, keys)
    while attributes and attributes[-1] not in output_cols:
        attributes.pop()
    sort_order = (
        *ranked_first_by,
        desc("_updated_at"),
        "_loaded_at",
        *map(desc, attributes),
    )
    window = Window.partitionBy(*keys).orderBy(*sort_order)
    ranked_df = versions.filter(has_non_null_key(keys)).withColumn(
        "_rank", row_number().over(window)
    )
    return ranked_df.filter("_rank = 1").selectExpr(*output_cols)


def get_latest_stored_rows(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``latest_rows``, for persisted input that is cheap to rescan. Large inputs shuffle only duplicates in full."""
    if not is_large(versions):
        return latest_rows(versions, keys)
    keyed_df = versions.filter(has_non_null_key(keys))
    flagged_df = marked(
        keyed_df,
        keyed_df.groupBy(*keys).count().filter("count > 1").select(*keys),
        "_repeated",
    )
    unique_df, duplicates_df = (
        flagged_df.filter(condition).drop("_repeated")
        for condition in ("NOT _repeated", "_repeated")
    )
    return unique_df.unionByName(latest_rows(duplicates_df, keys))


def get_latest_rows_with_counts(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row and the input row count (``source_rows``) per non-null key, in a single aggregation."""
    return (
        versions.filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(
            F.max(precedence_struct(_attribute_columns(versions, keys))).alias(
                "_latest"
            ),
            count("*").alias("source_rows"),
        )
        .selectExpr(
            *(name if name in keys else f"_latest.{name}" for name in versions.columns),
            "source_rows",
        )
    )


def _attribute_columns(versions: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in versions.columns if name not in (*keys, *STAMPS)]
