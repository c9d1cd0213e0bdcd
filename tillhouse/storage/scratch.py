"""Scratch space on shared storage, for intermediate results that must survive executor loss.

A job that ends by writing tables deletes its intermediate results. Other jobs leave theirs in place, because lazy
DataFrames may still reference them. Apply the same retention policy to ``<spark.checkpoint.dir>/tillhouse`` as to
Spark's own checkpoints.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopFileSystem

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the session's checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet and reading them back.

    This truncates the lineage. Unlike caching, it survives executor loss, allows column pruning and gives the
    optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    _materialized_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside this context.

    With ``keep_last``, the last folder is kept as the job's result, and any enclosing context takes ownership of it.
    """
    created_paths = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        if keep_last and created_paths:
            _materialized_paths.get([]).append(created_paths.pop())
        for path in created_paths:
            HadoopFileSystem(spark, path).remove(path)
