"""Replay stored feeds through a streaming job in arrival order."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.entities import Entity
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_all
from tillhouse.session import run_in_parallel
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.streaming.runtime import drain, read_feed

ROWS_PER_STATE_PARTITION = 100_000


def replay(
    feeds: Mapping[Entity, DataFrame],
    job: Callable[..., DataStreamWriter],
    deliveries: int = 3,
    stateful: bool = False,
) -> list[StreamingQuery]:
    """Split the feeds into equal ``_loaded_at`` intervals and deliver them sequentially to ``job``'s input streams.

    The job is stopped after each delivery and restarted from its checkpoint. Returns the completed queries.
    If ``stateful`` is set, the number of state partitions is tuned to the size of the feeds.
    """
    arrivals_df = union_all(feed.select("_loaded_at") for feed in feeds.values())
    spark = arrivals_df.sparkSession
    row_count, min_ts, max_ts = arrivals_df.selectExpr(
        "count(*)", "min(_loaded_at)", "max(_loaded_at)"
    ).first()
    cutoffs = (
        [
            min_ts + (max_ts - min_ts) * index / deliveries
            for index in range(1, deliveries)
        ]
        if row_count
        else []
    )
    delivery_index = sum(
        ((col("_loaded_at") > timestamp_ntz_literal(ts)).cast("int") for ts in cutoffs),
        lit(0),
    )

    scratch_dir = new_scratch_path(spark)
    fs = HadoopFileSystem(spark, scratch_dir)

    def prepare_input_stream(entity: Entity) -> DataFrame:
        staged_df = feeds[entity].withColumn("delivery", delivery_index)
        staged_df.write.parquet(
            f"{scratch_dir}/waiting/{entity.feed}", partitionBy="delivery"
        )
        fs.make_folder(f"{scratch_dir}/inbox/{entity.feed}")
        return read_feed(spark, entity, f"{scratch_dir}/inbox/{entity.feed}")

    writer = job(*run_in_parallel(spark, prepare_input_stream, feeds))
    queries = []
    for index in range(deliveries):
        for entity in feeds:
            staging_path = f"{scratch_dir}/waiting/{entity.feed}/delivery={index}"
            if fs.exists(staging_path):
                fs.move(staging_path, f"{scratch_dir}/inbox/{entity.feed}/{index}")
        with _tune_state_partitions(spark, row_count) if stateful else nullcontext():
            queries.append(drain(writer))
    return queries


@contextmanager
def _tune_state_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily reduce the number of state partitions for small feeds, since AQE cannot coalesce them.

    No-data micro-batches are also disabled: they would only evict expired state, which the next delivery does anyway.
    """
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        rows // ROWS_PER_STATE_PARTITION + 4,
    )
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
