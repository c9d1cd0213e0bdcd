"""Extract new change records and append them to landing tables."""

from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.entities import INTEGER, TEXT, Entity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.changes import OPERATION_COLUMN
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


class Capture(Enum):
    """The timestamp column that an incremental extract's checkpoint tracks.

    Change time lets the extract query the source for recent updates, but a late record that arrives after newer
    updates were extracted is missed and needs a backfill. Arrival time misses no records.
    """

    CHANGE_TIME = "_updated_at"
    ARRIVAL_TIME = "_loaded_at"


def landing_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's landing table, which holds raw feed rows tagged with the ``run_no`` of their extract."""
    return warehouse.table(
        "landing", entity.feed, partition_by={"run_no": "run_no"}, clustered=True
    )


def get_run_partitions(after: int, through: int) -> set[str]:
    """Return the landing table partitions for the runs in the range ``(after, through]``."""
    return {f"run_no={run_no}" for run_no in range(after + 1, through + 1)}


def get_checkpoint(
    landing: Table,
    capture: Capture = Capture.CHANGE_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> datetime | None:
    """Return the latest timestamp landed so far (the high-water mark).

    Before the first extract, return ``settings.first_checkpoint`` for change time and None for arrival time.
    """
    stored_checkpoint = landing.progress.get(capture.value)
    if stored_checkpoint:
        return datetime.fromisoformat(stored_checkpoint)
    return settings.first_checkpoint if capture is Capture.CHANGE_TIME else None


def land(
    warehouse: Warehouse,
    entity: Entity,
    feed: DataFrame,
    capture: Capture = Capture.CHANGE_TIME,
    run_no: int | None = None,
) -> Table:
    """Append the feed rows that are strictly newer than the checkpoint, and advance the checkpoint.

    Rows land unchanged, including duplicates and null keys. The rows and the checkpoint are committed atomically
    after the write, so a run that fails at any point is safe to retry. ``run_no`` defaults to one more than that of
    the last run that landed any rows.
    """
    schema = (
        entity.feed_schema.add(OPERATION_COLUMN, TEXT)
        if OPERATION_COLUMN in feed.columns
        else entity.feed_schema
    )
    landing = landing_table(warehouse, entity).create(schema.add("run_no", INTEGER))
    timestamp_col = col(capture.value)
    checkpoint = get_checkpoint(landing, capture, warehouse.settings)
    new_df = (
        feed.filter(timestamp_col > timestamp_ntz_literal(checkpoint))
        if checkpoint
        else feed
    )
    max_timestamp = new_df.agg(F.max(timestamp_col)).first()[0]
    if max_timestamp is None:
        return landing
    run_no = run_no or landing.progress.get("run_no", 0) + 1
    # The upper bound defers rows that arrive in a live source during this run to the next run.
    batch_df = new_df.filter(
        timestamp_col <= timestamp_ntz_literal(max_timestamp)
    ).withColumn("run_no", lit(run_no))
    return landing.append(
        batch_df, run_no=run_no, **{capture.value: max_timestamp.isoformat()}
    )
