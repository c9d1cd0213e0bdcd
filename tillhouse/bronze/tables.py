"""Create bronze tables and merge change records into them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.entities import Entity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.handover import (
    get_rebuild_progress,
    commit_revision_batch,
    get_last_batch_id,
)
from tillhouse.operators.changes import OPERATION_COLUMN, is_deletion
from tillhouse.operators.joins import semi_join
from tillhouse.operators.latest import (
    has_non_null_key,
    latest_rows,
    get_latest_stored_rows,
    precedence_struct,
)
from tillhouse.storage.schema_guard import validate_schema
from tillhouse.storage.warehouse import Warehouse

LOAD_DATE_PARTITIONING = {"load_date": "to_date(_loaded_at)"}


def column_defaults(run_time: datetime) -> dict[str, Column]:
    """Return default values for metadata columns missing from an inserted row."""
    return {
        "_loaded_at": timestamp_ntz_literal(run_time),
        "_updated_at": timestamp_ntz_literal(run_time),
        OPERATION_COLUMN: lit("INSERT"),
    }


class Bronze:
    """Bronze table holding an entity's raw records in one of two forms.

    A created or imported table is maintained by upserts and holds one row per key. A table backed by attached
    files holds every version in those files and is deduplicated on read.

    Changes may include an ``_operation`` column. 'DELETE' removes a key if its row is strictly older. ``deletions``
    stores a tombstone with each key's latest deletion time, so a late-arriving older version cannot restore the record.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self.entity = entity
        self.keys = list(entity.keys)
        self.table = warehouse.table("bronze", entity.bronze)
        self.deletions = warehouse.table(
            "bronze", f"deleted_{entity.name}", self.keys, ranged=True
        )
        self._warehouse = warehouse

    def create(self, by_load_date: bool | None = None) -> "Bronze":
        """Create an empty table with the declared schema if it does not exist.

        By default, partition by load date if merges preserve a row's load time, and by key range otherwise.
        """
        partition_by_date = (
            self.entity.tags_operation if by_load_date is None else by_load_date
        )
        layout = (
            {"partition_by": LOAD_DATE_PARTITIONING}
            if partition_by_date
            else {"ranged": True}
        )
        self._warehouse.table("bronze", self.entity.bronze, self.keys, **layout).create(
            self.entity.bronze_schema
        )
        return self

    def import_history(self, versions: DataFrame) -> "Bronze":
        """Bootstrap from the latest rows of an existing raw table. If already loaded, keep the newer row per key."""
        validate_schema(self.table.path, self.entity.bronze_schema, versions.schema)
        if get_last_batch_id(self.create(by_load_date=False).table):
            return self.merge_latest(versions.select(*self.entity.feed_schema.names))
        latest = get_latest_stored_rows(
            versions.select(*self.entity.bronze_schema.names), self.keys
        )
        self.table.replace(latest, **get_rebuild_progress(self.table))
        return self

    def attach(self, location: str) -> "Bronze":
        """Register existing Parquet files with the table without copying them."""
        self.table.create(self.entity.bronze_schema).attach(
            location, **get_rebuild_progress(self.table)
        )
        return self

    def current(self, within: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key across all storage tiers, optionally filtered to rows matching ``within``."""
        df = self.table.read(within)
        if self.table.keys:
            return df
        if within is None:
            return get_latest_stored_rows(df, self.keys)
        if set(within.columns) <= set(self.keys):
            return latest_rows(df, self.keys)
        # A row that matches on a non-key column may be superseded by a newer version that does not match.
        return semi_join(self.current(self._keys_of(df)), within).select(*df.columns)

    def insert(self, df: DataFrame, run_time: datetime) -> "Bronze":
        """Insert rows whose keys are not in the table, using defaults for metadata columns missing from ``df``."""
        schema = self.entity.bronze_schema
        missing_cols = set(schema.names) - set(df.columns)
        df = df.withColumns(
            {
                name: value
                for name, value in column_defaults(run_time).items()
                if name in missing_cols
            }
        )
        validate_schema(self.table.path, schema, df.schema)
        joined = latest_rows(df.select(*schema.names), self.keys).join(
            self._stored_for(df), self.keys, "left"
        )
        return self._revise(joined, df, outranks=lit(False))

    def merge_newer(
        self, changes: DataFrame, load_time: datetime | None = None, **progress
    ) -> "Bronze":
        """Upsert ``changes``, replacing existing rows only when the incoming ``_updated_at`` is strictly newer.

        Null keys are dropped and the merge is idempotent. For entities that tag operations, ``_loaded_at`` is
        the key's first load time: updates preserve it and inserts set it to ``load_time``.
        """
        joined = self._beside_stored(changes)
        if self.entity.tags_operation:
            first_loaded_at = (
                timestamp_ntz_literal(load_time) if load_time else col("_loaded_at")
            )
            joined = joined.withColumn(
                "_loaded_at", coalesce("old._loaded_at", first_loaded_at)
            )
        return self._revise(
            joined, changes, expr("_updated_at > old._updated_at"), **progress
        )

    def merge_latest(self, changes: DataFrame, **progress) -> "Bronze":
        """Keep the latest row per key across the table and ``changes``, preserving its timestamps.

        Unlike ``merge_newer``, this breaks ``_updated_at`` ties using the standard row precedence, so the result
        does not depend on batch boundaries or batch order.
        """
        outranks = precedence_struct(self.entity.attributes) > precedence_struct(
            self.entity.attributes, of="old"
        )
        return self._revise(self._beside_stored(changes), changes, outranks, **progress)

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys).filter(has_non_null_key(self.keys)).distinct()

    def _stored_for(self, changes: DataFrame) -> DataFrame:
        """Return stored rows as ``old`` structs, prefiltered to the batch's keys so only matching rows are shuffled."""
        return self.current(within=self._keys_of(changes)).selectExpr(
            *self.keys, "struct(*) AS old"
        )

    def _beside_stored(self, changes: DataFrame) -> DataFrame:
        """Join each changed key's latest version, if any, to its ``old`` row, and record tombstones for deletions."""
        schema = self.entity.feed_schema
        validate_schema(self.table.path, schema, changes.drop(OPERATION_COLUMN).schema)
        has_operation_col = OPERATION_COLUMN in changes.columns
        if has_operation_col:
            self._remember_deletions(
                changes.filter(is_deletion(changes) & has_non_null_key(self.keys))
            )
        versions = latest_rows(
            changes.filter(~is_deletion(changes)).select(*schema.names), self.keys
        )
        joined = versions.join(
            self._stored_for(changes),
            self.keys,
            "full" if has_operation_col else "left",
        )
        return joined.withColumn(
            OPERATION_COLUMN, expr("IF(old IS NULL, 'INSERT', 'UPDATE')")
        )

    def _remember_deletions(self, deletions: DataFrame) -> None:
        if not self.table.keys:
            raise ValueError(
                f"{self.table.path} keeps attached files as they are; import them to apply deletions"
            )
        tombstones = deletions.selectExpr(*self.keys, "_updated_at AS deleted_at")
        existing = self.deletions.create(tombstones.schema).read(
            within=self._keys_of(tombstones)
        )
        self.deletions.merge(
            tombstones.unionByName(existing)
            .groupBy(*self.keys)
            .agg(F.max("deleted_at").alias("deleted_at"))
        )

    def _revise(
        self, joined: DataFrame, changes: DataFrame, outranks: Column, **progress
    ) -> "Bronze":
        should_upsert = isnotnull("_updated_at") & (isnull("old") | outranks)
        merged_row = when(
            should_upsert, struct(*self.entity.bronze_schema.names)
        ).otherwise(col("old"))
        revisions = joined.select(*self.keys, "old", merged_row.alias("new"))
        if self.deletions.exists():
            revisions = revisions.join(
                self.deletions.read(within=self._keys_of(changes)), self.keys, "left"
            )
            revisions = revisions.selectExpr(
                *self.keys, "old", "IF(deleted_at > new._updated_at, NULL, new) AS new"
            )
        commit_revision_batch(
            self.table, revisions.filter("old IS DISTINCT FROM new"), **progress
        )
        return self
