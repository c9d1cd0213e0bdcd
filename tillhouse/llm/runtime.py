"""Spark session helpers for corpus jobs: shipping code to workers and materializing intermediate results."""

import io
import zipfile
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import materialize, new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without installing it. Runs once per session."""
    package_dir = Path(__file__).parents[1]
    if (
        not package_dir.is_dir()
    ):  # Already running from an archive passed to spark-submit.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}.zip"
    HadoopFileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files.

    This limits a multi-step job's local disk usage to that of its largest step, rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def spare_name(purpose: str) -> str:
    """Return a unique temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid4().hex[:8]}"
