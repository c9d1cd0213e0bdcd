"""Bootstrap a warehouse from the raw tables of an existing one."""

from functools import partial

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import CUSTOMERS, ENTITIES, EntityReader
from tillhouse.models.history import Snapshot
from tillhouse.session import run_in_parallel
from tillhouse.storage.warehouse import Warehouse


def import_warehouse(
    warehouse: Warehouse, read_raw: EntityReader, with_history: bool = True
) -> Warehouse:
    """Import the latest row per key into bronze. Rerunning the import preserves any changes merged since.

    Bronze does not retain older versions, so the customer snapshot can only be seeded with full history here.
    """
    jobs = [
        partial(Bronze(warehouse, entity).import_history, read_raw(entity))
        for entity in ENTITIES
    ]
    if with_history:
        jobs.append(
            partial(
                Snapshot(warehouse, CUSTOMERS).apply,
                read_raw(CUSTOMERS).select(*CUSTOMERS.feed_schema.names),
            )
        )
    run_in_parallel(warehouse.spark, lambda job: job(), jobs)
    return warehouse
