"""Read warehouse tables by name from Python or Spark SQL."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import ENTITIES_BY_BRONZE_NAME, Entity
from tillhouse.operators.changes import is_deletion
from tillhouse.operators.frames import create_empty_df
from tillhouse.plans.catalog import MODELS
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.landing import landing_table
from tillhouse.storage.warehouse import Warehouse

# Views for these areas use the plain table name. All others are named ``<area>_<name>``, e.g. ``failures_fct_orders``.
MAIN_AREAS = ("bronze", "silver", "gold", "snapshots")


def read_stored(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a materialized model, or a bronze table including its archive. Attached versions are returned as is."""
    if name in MODELS:
        return MODELS[name].table(warehouse).read()
    return Bronze(warehouse, ENTITIES_BY_BRONZE_NAME[name]).table.read()


def register_views(
    warehouse: Warehouse, only: Collection[str] | None = None
) -> list[str]:
    """Register the current contents of the tables and ``run_log`` as temporary views, and return the view names."""
    readers = {"run_log": warehouse.run_log}
    for table in warehouse.tables():
        *_, area, name = table.path.split("/")
        readers[name if area in MAIN_AREAS else f"{area}_{name}"] = table.read
    view_names = sorted(
        view_name for view_name in readers if only is None or view_name in only
    )
    for view_name in view_names:
        readers[view_name]().createOrReplaceTempView(f"`{view_name}`")
    return view_names


@dataclass(frozen=True)
class Stored:
    """Inputs for a report or audit: the warehouse tables, the run time and optional source feeds."""

    warehouse: Warehouse
    run_time: datetime
    feeds: Mapping[Entity, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return read_stored(self.warehouse, name)

    @property
    def as_of(self) -> date:
        return self.run_time.date()

    def bronze(self, entity: Entity) -> DataFrame:
        return self[entity.bronze]

    def latest(self, entity: Entity) -> DataFrame:
        return Bronze(self.warehouse, entity).current()

    def feed(self, entity: Entity) -> DataFrame:
        """Return the source feed if provided, otherwise the landing table's rows excluding deletes."""
        if entity in self.feeds:
            return self.feeds[entity]
        landing = landing_table(self.warehouse, entity)
        landing_df = (
            landing.read()
            if landing.exists()
            else create_empty_df(self.warehouse.spark, entity.feed_schema)
        )
        return landing_df.filter(~is_deletion(landing_df)).select(
            *entity.feed_schema.names
        )

    def contacts(self) -> DataFrame:
        """Return the campaign contacts, with ``file_name`` set to the file's path relative to the inbox."""
        relative_path = expr("concat_ws('/', nullif(folder, ''), file_name)")
        return (
            Campaigns(self.warehouse)
            .contacts.read()
            .withColumn("file_name", relative_path)
            .drop("folder")
        )
