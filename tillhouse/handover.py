"""Change log for propagating changed keys to downstream pipeline steps.

Each step computes its *revisions*, the ``old`` and ``new`` row for every changed key, and writes them to a plain
Parquet directory before applying them. Its progress metadata lists the directories of its most recent batches. A
downstream step is fully rebuilt if it lags beyond the retained batches or if its input was rebuilt.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, min_by
from pyspark.sql.types import StructType

from tillhouse.operators.changes import new_rows
from tillhouse.operators.frames import create_empty_df
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.table import COMPACT_PARQUET, Table

BATCHES_KEPT = 100


def get_last_batch_id(table: Table) -> int:
    return table.progress.get("batch", 0)


def get_rebuild_progress(table: Table) -> dict:
    """Return progress metadata that signals to downstream steps that any row may have changed."""
    return {"batch": get_last_batch_id(table) + 1, "handed_over": []}


def commit_revision_batch(table: Table, revisions: DataFrame, **progress) -> None:
    """Commit revisions as the table's next batch. Tables without keys are append-only and retain the old rows."""
    batch = get_last_batch_id(table) + 1
    batch_dir = f"revisions/{uuid4().hex[:16]}"
    revisions.withColumn("batch", lit(batch)).write.options(**COMPACT_PARQUET).parquet(
        f"{table.path}/{batch_dir}"
    )
    stored_revisions = table.spark.read.schema(revisions.schema).parquet(
        f"{table.path}/{batch_dir}"
    )
    progress |= {
        "batch": batch,
        "handed_over": [*table.progress.get("handed_over", []), batch_dir][
            -BATCHES_KEPT:
        ],
    }
    if table.keys:
        table.revise(stored_revisions, **progress)
    else:
        table.append(new_rows(stored_revisions), **progress)


def read_revisions_since(
    table: Table, batch: int, keys: Sequence[str]
) -> DataFrame | None:
    """Return the net change (``old`` and ``new`` row) per key since ``batch``, or None if history is unavailable."""
    lag = get_last_batch_id(table) - batch
    batch_dirs = table.progress.get("handed_over", [])
    row_schema = table.schema
    schema = (
        StructType([row_schema[key] for key in keys])
        .add("old", row_schema)
        .add("new", row_schema)
        .add("batch", "integer")
    )
    if not 0 <= lag <= len(batch_dirs):
        return None
    if lag == 0:
        return create_empty_df(table.spark, schema).drop("batch")
    revisions = table.spark.read.schema(schema).parquet(
        *(f"{table.path}/{batch_dir}" for batch_dir in batch_dirs[-lag:])
    )
    if lag == 1:
        return revisions.drop("batch")
    return revisions.groupBy(*keys).agg(
        min_by("old", "batch").alias("old"), max_by("new", "batch").alias("new")
    )


def list_unused_revision_dirs(table: Table) -> list[str]:
    """List revision directories no longer referenced by the table's progress metadata."""
    batch_dirs = HadoopFileSystem(table.spark, table.path).matching(
        table.path, "revisions/*"
    )
    return [
        f"{table.path}/{batch_dir}"
        for batch_dir in batch_dirs
        if batch_dir not in table.progress.get("handed_over", [])
    ]
