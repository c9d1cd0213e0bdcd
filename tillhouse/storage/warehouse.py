"""Warehouse root directory: table access and the job run log."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tillhouse.entities import TEXT, TIME, build_schema
from tillhouse.functions.dates import utc_now
from tillhouse.operators.frames import create_empty_df
from tillhouse.rules import DEFAULT_SETTINGS, Settings
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import Table

RUN_LOG_SCHEMA = build_schema(job=TEXT, run_time=TIME, status=TEXT, recorded_at=TIME)


class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>``, where the layer is landing, bronze, silver, gold, quarantine, etc.

    All jobs that receive this instance use its ``settings``.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def table(
        self,
        layer: str,
        name: str,
        keys: Sequence[str] = (),
        partition_by: Mapping[str, str] | None = None,
        ranged: bool = False,
        clustered: bool = False,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            keys,
            partition_by,
            ranged,
            clustered,
        )

    def tables(self) -> list[Table]:
        """List the existing tables across all layers."""
        fs = HadoopFileSystem(self.spark, self.root)
        layers = [layer for layer in fs.names_in(self.root) if layer != "run_log"]
        paths = [
            f"{self.root}/{layer}/{name}"
            for layer in layers
            for name in fs.names_in(f"{self.root}/{layer}")
        ]
        return [
            table
            for table in (Table(self.spark, path) for path in paths)
            if table.exists()
        ]

    def record(self, job: str, run_time: datetime, succeeded: bool) -> None:
        """Append the outcome of a job attempt to the run log."""
        entry = {
            "job": job,
            "run_time": run_time.isoformat(),
            "status": "succeeded" if succeeded else "failed",
            "recorded_at": utc_now().isoformat(),
        }
        HadoopFileSystem(self.spark, self.root).publish_json(
            f"{self.root}/run_log/{job}-{uuid4().hex}.json", entry
        )

    def run_log(self) -> DataFrame:
        """Read the run log, with one row per recorded attempt."""
        log_dir = f"{self.root}/run_log"
        if not HadoopFileSystem(self.spark, log_dir).exists(log_dir):
            return create_empty_df(self.spark, RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(log_dir)

    def last_attempts(self) -> DataFrame:
        """Return the latest run log entry for each job."""
        latest_entry = max_by(struct(*RUN_LOG_SCHEMA.names), "recorded_at")
        return (
            self.run_log()
            .groupBy("job")
            .agg(latest_entry.alias("newest"))
            .select("newest.*")
        )
