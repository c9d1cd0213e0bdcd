"""Building blocks for incremental updates: reading input changes and writing to a model's target table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.handover import (
    get_rebuild_progress,
    commit_revision_batch,
    get_last_batch_id,
    read_revisions_since,
)
from tillhouse.operators.changes import (
    differs_in,
    new_rows,
    old_rows,
    compute_changeset,
)
from tillhouse.rules import Settings
from tillhouse.storage.schema_guard import validate_schema
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

# Audit columns that record when a row was computed. Rows that differ only in these columns are not updated.
RUN_AUDIT_COLUMNS = ("built_at", "run_started_at", "metric_calculated_at")


class InputSnapshots(NamedTuple):
    """Two snapshots of the same subset of an input: as the model last processed it, and as it is now."""

    before: DataFrame
    now: DataFrame


class ModelInput:
    """An input table pinned to one version, with the ID of the last batch that the model processed (``seen``).

    ``now`` returns the current row for each key, optionally filtered by a DataFrame of values. Changes are derived
    solely from the table's published revision batches.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        read_current: Callable[..., DataFrame],
        processed_batch_id: int,
    ):
        self.table = table
        self.keys = list(keys)
        self.now = read_current
        self.seen = processed_batch_id
        self.batch = get_last_batch_id(table)

    @cached_property
    def revisions(self) -> DataFrame | None:
        """Each changed key with its ``old`` and ``new`` row, or None if the model must be rebuilt instead."""
        return read_revisions_since(self.table, self.seen, self.keys)

    def touched(self) -> DataFrame:
        """Return the keys of the changed rows."""
        return self.revisions.select(*self.keys)

    def altered(self, *columns: str) -> DataFrame:
        """Return the revisions that are inserts, deletes, or updates to any of ``columns``."""
        return self.revisions.filter(differs_in(columns))

    def new_rows(self) -> DataFrame:
        return new_rows(self.revisions)

    def old_rows(self) -> DataFrame:
        return old_rows(self.revisions)

    def whole(self) -> InputSnapshots:
        """Return the previous and current snapshots of the full table."""
        return InputSnapshots(
            self.old_rows().unionByName(
                self.now().join(self.touched(), self.keys, "anti")
            ),
            self.now(),
        )

    def changed(self, along_with: DataFrame | None = None) -> InputSnapshots:
        """Return the previous and current rows for the changed keys, adding any unchanged ``along_with`` rows to both."""
        if along_with is None:
            return InputSnapshots(self.old_rows(), self.new_rows())
        unchanged_df = materialize(along_with.join(self.touched(), self.keys, "anti"))
        return InputSnapshots(
            self.old_rows().unionByName(unchanged_df),
            self.new_rows().unionByName(unchanged_df),
        )


@dataclass(frozen=True)
class ModelTarget:
    """The target table of a model update. Every write also records the processed input batch IDs."""

    table: Table
    run_time: datetime
    settings: Settings
    progress: dict
    compute: Callable[..., DataFrame]

    def has_aged(self) -> bool:
        """Return whether the run date or recency thresholds have changed since the model was last computed."""
        return self.table.progress["as_of"] != self.progress["as_of"]

    def follow(self, *inputs: InputSnapshots) -> None:
        """Compute the model on the previous and current input snapshots, and apply the difference."""
        self.revise(*(self.compute(*input_dfs) for input_dfs in zip(*inputs)))

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``. Unchanged partitions are not rewritten."""
        validate_schema(self.table.path, self.table.schema, new_df.schema)
        commit_revision_batch(
            self.table,
            compute_changeset(old_df, new_df, self.table.keys, RUN_AUDIT_COLUMNS),
            **self.progress
        )

    def revise_paired(self, paired_df: DataFrame) -> None:
        """Apply changes like ``revise``, given ``old`` and ``new`` rows that are already joined by key."""
        compare_cols = [
            name for name in self.table.schema.names if name not in RUN_AUDIT_COLUMNS
        ]
        revisions = paired_df.filter("old IS NOT NULL OR new IS NOT NULL").filter(
            differs_in(compare_cols)
        )
        commit_revision_batch(self.table, revisions, **self.progress)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows, enforcing the existing schema."""
        validate_schema(self.table.path, self.table.schema, rows.schema)
        self.start_over(rows)

    def start_over(self, rows: DataFrame) -> None:
        """Overwrite all rows and the schema."""
        self.table.replace(rows, **self.progress, **get_rebuild_progress(self.table))
