"""The nightly job: extract to landing, merge into bronze, build silver and gold, then run tests and quality gates."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.bronze.tables import Bronze
from tillhouse.entities import CUSTOMERS, ENTITIES, Entity
from tillhouse.models.history import Snapshot
from tillhouse.plans.build import build_models
from tillhouse.plans.catalog import LAYERS
from tillhouse.plans.verification import verify_warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.campaigns import Campaigns
from tillhouse.sources.landing import Capture, land, landing_table, get_run_partitions
from tillhouse.storage.scratch import releasing_scratch
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("landing", "bronze", *LAYERS, "checks")


@dataclass(frozen=True)
class NightlyJob:
    """The nightly job, configured with its sources and options.

    ``feeds`` maps each entity to its available source data. Each table commits its progress in the same pointer
    as its data, so the job itself is stateless and can be rerun after an interruption at any point.
    """

    warehouse: Warehouse
    feeds: Mapping[Entity, DataFrame]
    campaign_inbox: str | None = None
    capture: Capture = Capture.CHANGE_TIME
    full_refresh: bool = False
    snapshots: bool = False
    campaign_line_end: str | None = "\n"

    def run(self, run_time: datetime, last_stage: str = STAGES[-1]) -> bool:
        """Run the stages in order through ``last_stage``. Return False if a test reports an error or a quality gate fails.

        The run log records success only if the run completed all stages and passed its checks.
        """
        stages = STAGES[: STAGES.index(last_stage) + 1]
        try:
            with releasing_scratch(self.warehouse.spark):
                self._land()
                if "bronze" in stages:
                    run_in_parallel(
                        self.warehouse.spark,
                        partial(self._merge, run_time=run_time),
                        ENTITIES,
                    )
                build_models(
                    self.warehouse,
                    run_time,
                    layers=stages,
                    full_refresh=self.full_refresh,
                )
                if "checks" not in stages:
                    return True
                passed = verify_warehouse(self.warehouse, run_time, self.feeds)
        except Exception:
            self.warehouse.record("nightly", run_time, succeeded=False)
            raise
        self.warehouse.record("nightly", run_time, passed)
        log.info(
            "the run of %s %s its checks", run_time, "passed" if passed else "failed"
        )
        return passed

    def _land(self) -> None:
        load_tasks = [
            partial(land, self.warehouse, entity, feed, self.capture)
            for entity, feed in self.feeds.items()
        ]
        if self.campaign_inbox:
            load_tasks.append(
                partial(
                    Campaigns(self.warehouse).load_new,
                    self.campaign_inbox,
                    self.campaign_line_end,
                )
            )
        run_in_parallel(self.warehouse.spark, lambda task: task(), load_tasks)

    def _merge(self, entity: Entity, run_time: datetime) -> None:
        bronze = Bronze(self.warehouse, entity).create()
        landing = landing_table(self.warehouse, entity)
        if self.snapshots and entity is CUSTOMERS:
            snapshot = Snapshot(self.warehouse, entity)
            if not snapshot.table.exists():
                snapshot.apply(bronze.table.read())
            _apply_pending_rows(snapshot.table, landing, snapshot.apply)
        if self.capture is Capture.ARRIVAL_TIME:
            _apply_pending_rows(bronze.table, landing, bronze.merge_latest)
        else:
            _apply_pending_rows(
                bronze.table, landing, partial(bronze.merge_newer, load_time=run_time)
            )


def _apply_pending_rows(
    target: Table, landing: Table, merge_fn: Callable[..., object]
) -> None:
    """Merge the landing rows that arrived since the target table's last merged run."""
    last_merged_run = target.progress.get("landed_run", 0)
    last_landed_run = landing.progress.get("run_no", 0)
    if last_landed_run > last_merged_run:
        log.info("merging landed rows into %s", target.path)
        merge_fn(
            landing.read_partitions(
                get_run_partitions(last_merged_run, last_landed_run)
            ).drop("run_no"),
            landed_run=last_landed_run,
        )
