"""Shared streaming utilities: the feed source, restartable sinks, and an ``availableNow`` runner.

A job is a function from streaming DataFrames to a ``DataStreamWriter``, so the caller chooses the trigger.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.entities import Entity
from tillhouse.session import run_in_parallel
from tillhouse.storage.files import UNLIMITED_FILE_AGE
from tillhouse.storage.scratch import releasing_scratch
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def read_feed(spark: SparkSession, entity: Entity, input_dir: str) -> DataFrame:
    """Read Parquet files arriving under ``input_dir`` as a stream of change records."""
    reader = spark.readStream.schema(entity.feed_schema)
    return reader.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(input_dir)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer checkpointed in the warehouse. After a restart, ``handler`` may receive the last batch again."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with releasing_scratch(warehouse.spark):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{job}"
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return False if a previous attempt already committed this batch to the table."""
    last_batch_id = table.progress.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} holds batch {last_batch_id} but the stream restarted at batch {batch_id}"
        )
    return batch_id > last_batch_id


def append_once(table: Table, df: DataFrame, batch_id: int, **progress) -> None:
    """Append a micro-batch idempotently, skipping the write if it is already committed."""
    if is_new_batch(table, batch_id):
        table.append(df, batch_id=batch_id, **progress)
    else:
        # Force evaluation: a stateful query commits its state only when the batch is computed, and fails otherwise.
        df.write.format("noop").mode("overwrite").save()


def append_to_tables(outputs: Mapping[Table, DataFrame], batch_id: int) -> None:
    """Idempotently append each DataFrame to its target table, in parallel."""
    run_in_parallel(
        next(iter(outputs)).spark,
        lambda table: append_once(table, outputs[table], batch_id),
        outputs,
    )


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while writing it to several tables. Partitions lost with an executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Resume a job from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
