"""Slowly changing dimensions (SCD): type 1 overwrites attributes, type 2 keeps every version and its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, to_date, when

from tillhouse.entities import Entity
from tillhouse.operators.changes import is_deletion, compute_changeset
from tillhouse.operators.frames import explode_records, record
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_rows
from tillhouse.operators.ordered import join_as_of_day, with_next, with_previous
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def upsert_scd1(dimension: Table, entity: Entity, changes: DataFrame) -> Table:
    """Upsert into an SCD type 1 dimension: insert new keys and overwrite those with a strictly newer change.

    The first call performs the initial load. The ``change`` column records the effect of a row's last applied change:
    'INSERT', 'UPDATE', or 'NONE' if it altered no attribute or the row is from the initial load.
    """
    keys = list(entity.keys)
    incoming = latest_rows(changes, keys, [*entity.attributes, "_updated_at"])
    if not dimension.exists():
        return dimension.replace(incoming.withColumn("change", lit("NONE")))
    attributes = struct(*entity.attributes)
    existing = dimension.read(within=incoming.select(*keys))
    existing = existing.select(
        *keys, attributes.alias("stored"), col("_updated_at").alias("stored_at")
    )
    change_type = (
        when(isnull("stored_at"), "INSERT")
        .when(attributes != col("stored"), "UPDATE")
        .otherwise("NONE")
    )
    upserts = incoming.join(existing, keys, "left").filter(
        "stored_at IS NULL OR _updated_at > stored_at"
    )
    return dimension.merge(
        upserts.select(*incoming.columns, change_type.alias("change"))
    )


def deduplicate_versions(entity: Entity, versions: DataFrame) -> DataFrame:
    """Keep one row per key and ``_updated_at``, using the default ``latest_rows`` precedence."""
    return latest_rows(
        versions.select(*entity.feed_schema.names), [*entity.keys, "_updated_at"]
    )


class Snapshot:
    """An entity's SCD type 2 history table, storing each version with its validity period.

    A deletion is stored as a separate period that closes the previous version. Load timestamps are retained to
    deduplicate later redeliveries.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self.entity = entity
        keys = [*entity.keys, "valid_from"]
        self.table = warehouse.table(
            "snapshots", f"snapshot_{entity.name}", keys, ranged=True
        )

    def read(self) -> DataFrame:
        """Return all versions with ``valid_from``, ``valid_to``, ``is_current`` and ``ended_by_deletion``."""
        return self.table.read(where="NOT is_deletion").drop(
            "_loaded_at", "is_deletion"
        )

    def apply(self, changes: DataFrame, **progress) -> "Snapshot":
        """Apply versions and deletions in any order. A late arrival is inserted by event time, shortening the prior period.

        History is recomputed only for the keys in ``changes``.
        """
        events = changes.select(
            *self.entity.feed_schema.names, is_deletion(changes).alias("is_deletion")
        )
        if not self.table.exists():
            self.table.replace(self._periods(events), **progress)
            return self
        existing_periods = self.table.read(
            within=events.select(*self.entity.keys).distinct()
        )
        existing_events = existing_periods.withColumnRenamed(
            "valid_from", "_updated_at"
        ).select(*events.columns)
        updated_periods = self._periods(existing_events.unionByName(events))
        self.table.revise(
            materialize(
                compute_changeset(existing_periods, updated_periods, self.table.keys)
            ),
            **progress,
        )
        return self

    def _periods(self, events: DataFrame) -> DataFrame:
        """Build contiguous, non-overlapping validity periods. A version overrides a deletion with the same timestamp."""
        deduplicated = latest_rows(
            events, [*self.entity.keys, "_updated_at"], ranked_first_by=["is_deletion"]
        )
        return with_next(
            deduplicated,
            self.entity.keys,
            "_updated_at",
            ["_updated_at", "is_deletion"],
        ).selectExpr(
            *self.entity.columns,
            "_updated_at AS valid_from",
            "next._updated_at AS valid_to",
            "next IS NULL AS is_current",
            "next.is_deletion IS TRUE AS ended_by_deletion",
            "_loaded_at",
            "is_deletion",
        )


def get_attribute_changes(entity: Entity, versions: DataFrame) -> DataFrame:
    """Return one row per attribute change between a key's consecutive versions, with old and new values as strings."""
    version_pairs = with_previous(
        deduplicate_versions(entity, versions),
        entity.keys,
        "_updated_at",
        entity.attributes,
    )
    attributes = explode_records(
        record(
            attribute=name,
            old_value=expr(f"string(previous.{name})"),
            new_value=expr(f"string({name})"),
        )
        for name in entity.attributes
    )
    return (
        version_pairs.filter("previous IS NOT NULL")
        .select(*entity.keys, col("_updated_at").alias("changed_at"), attributes)
        .filter("old_value IS DISTINCT FROM new_value")
    )


def with_version_as_of(
    facts: DataFrame,
    date_column: str,
    entity: Entity,
    versions: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Add a ``then`` struct with ``_updated_at`` and ``columns`` from the version valid at the end of the fact's date.

    ``versions`` holds the entity's raw versions. ``then`` is null if the date is null or precedes the key's first version.
    The as-of join runs on distinct (key, date) pairs to avoid a many-to-many join between facts and versions.
    """
    (key,) = entity.keys
    dated_versions = versions.select(
        *entity.feed_schema.names, to_date("_updated_at").alias(date_column)
    )
    latest_per_day = latest_rows(
        dated_versions, [key, date_column], ["_updated_at", *columns]
    )
    events = latest_per_day.select(
        key, date_column, struct("_updated_at", *columns).alias("event")
    )
    as_of_versions = join_as_of_day(
        facts.select(key, date_column).dropna().distinct(), events, key, date_column
    )
    return lookup(
        facts, as_of_versions.withColumnRenamed("event", "then"), [key, date_column]
    )
