"""Bitmap membership tests that match a large table against many keys without shuffling the table.

A batch's keys quickly exceed the auto-broadcast threshold, and a regular join then shuffles the whole table. A bitmap
with 64 IDs per word is much smaller. It is exact for any IDs; sparse IDs just need more words.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize
from tillhouse.storage.sizes import is_large

# Bitmaps with more words than this use a shuffle join, so no process has to hold the whole bitmap in memory.
BROADCAST_WORDS = 2**21


def marked(rows: DataFrame, keys: DataFrame, mark: str) -> DataFrame:
    """Add a boolean column ``mark`` that flags rows matching ``keys`` on all of its columns. Nulls never match."""
    first_key, *other_keys = keys.columns
    if not all(
        isinstance(df.schema[first_key].dataType, IntegralType) for df in (rows, keys)
    ):
        flagged_df = lookup(
            rows, keys.distinct().withColumn(mark, lit(True)), keys.columns
        )
        return flagged_df.select(*rows.columns, isnotnull(mark).alias(mark))
    word_index = expr(f"shiftright(bigint({first_key}), 6)")
    bit_mask = f"shiftleft(1L, int({first_key} & 63))"
    bitmap = materialize(
        keys.groupBy(word_index.alias("_word"), *other_keys).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and bitmap.count() <= BROADCAST_WORDS:
        bitmap = broadcast(bitmap)
    joined_df = lookup(
        rows.withColumn("_word", word_index), bitmap, ["_word", *other_keys]
    )
    return joined_df.select(
        *rows.columns, expr(f"((_bits & {bit_mask}) != 0) IS TRUE").alias(mark)
    )


def among(rows: DataFrame, *key_lists: DataFrame) -> DataFrame:
    """Return the rows that match a key in any of ``key_lists``."""
    flag_cols = [f"_listed_{index}" for index in range(len(key_lists))]
    flagged_df = rows
    for flag_col, keys in zip(flag_cols, key_lists):
        flagged_df = marked(flagged_df, keys, flag_col)
    return flagged_df.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``. For small inputs, an anti join is faster than building a bitmap."""
    if not is_large(rows):
        return rows.join(keys, keys.columns, "anti")
    return marked(rows, keys, "_listed").filter("NOT _listed").drop("_listed")
