"""Change detection between two snapshots of a table that has one row per key.

Each *changeset* row holds a key and its ``old`` and ``new`` rows as structs, null on the side where the key is absent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.text import matching_labels

# Optional column that holds a CDC record's operation type.
OPERATION_COLUMN = "_operation"


def is_deletion(changes: DataFrame) -> Column:
    return (
        col(OPERATION_COLUMN).eqNullSafe("DELETE")
        if OPERATION_COLUMN in changes.columns
        else lit(False)
    )


def differs_in(columns: Sequence[str]) -> Column:
    """Check whether the ``old`` or ``new`` struct is null, or the two differ in any of ``columns`` (null-safe)."""
    conditions = [
        "old IS NULL",
        "new IS NULL",
        *(f"old.{name} IS DISTINCT FROM new.{name}" for name in columns),
    ]
    return expr(" OR ".join(conditions))


def compute_changeset(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the minimal changeset from ``old_df`` to ``new_df``. Columns in ``ignore`` are not compared."""
    before = old_df.selectExpr(*keys, "struct(*) AS old")
    after = new_df.selectExpr(*keys, "struct(*) AS new")
    compare_cols = [name for name in new_df.columns if name not in (*keys, *ignore)]
    return before.join(after, list(keys), "full").filter(differs_in(compare_cols))


def old_rows(changeset: DataFrame) -> DataFrame:
    return changeset.filter("old IS NOT NULL").select("old.*")


def new_rows(changeset: DataFrame) -> DataFrame:
    return changeset.filter("new IS NOT NULL").select("new.*")


def drift(
    incremental_df: DataFrame,
    rebuilt_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compare an incremental table with a full rebuild and label mismatches 'missing', 'extra' or 'different'."""
    compare_cols = sorted(
        name for name in rebuilt_df.columns if name not in (*keys, *ignore)
    )
    drift_type = expr(
        "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra' ELSE 'different' END"
    )
    diff_conditions = {
        name: expr(f"drift = 'different' AND old.{name} IS DISTINCT FROM new.{name}")
        for name in compare_cols
    }
    return (
        compute_changeset(incremental_df, rebuilt_df, keys, ignore)
        .withColumn("drift", drift_type)
        .select(
            *keys, "drift", matching_labels(diff_conditions).alias("differing_columns")
        )
    )
