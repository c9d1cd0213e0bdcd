"""Streaming campaign ingestion and bronze upserts. Both are idempotent, so batches can be retried safely."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import Entity
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.csv_files import list_files
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runtime import for_each_batch


def ingest_campaigns(
    warehouse: Warehouse, input_dir: str, line_sep: str | None = "\n"
) -> DataStreamWriter:
    """Ingest each campaign file once, as it arrives under ``input_dir``.

    The stream lists the files and each micro-batch reads them, so an unreadable file does not fail the query.
    """
    campaigns = Campaigns(warehouse).create()
    files_df = list_files(warehouse.spark, input_dir, stream=True)
    return for_each_batch(
        files_df,
        warehouse,
        "campaigns",
        lambda batch, _: campaigns.load(batch, line_sep),
    )


def upsert_bronze(
    warehouse: Warehouse, entity: Entity, changes: DataFrame
) -> DataStreamWriter:
    """Upsert each micro-batch of change records into the entity's bronze table, with no cutoff for late data."""
    bronze = Bronze(warehouse, entity).create()
    return for_each_batch(
        changes, warehouse, entity.bronze, lambda batch, _: bronze.merge_newer(batch)
    )
