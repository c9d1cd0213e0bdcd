"""Test that plans handle skew when one key holds a third of the rows and broadcast joins are disabled."""

import gzip
import re
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from tillhouse.dataset import Dataset
from tillhouse.entities import ID, ORDERS, build_schema
from tillhouse.models import marts
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import latest_rows, get_latest_rows_with_counts
from tillhouse.operators.ordered import (
    busy_keys,
    greatest_before,
    with_running_totals,
    with_next,
)
from tillhouse.sources.csv_files import list_files, iter_file_batches, typed_by_position
from tillhouse.storage.table import Table

ROWS = 150_000


@pytest.fixture
def cluster(spark):
    """Return a session with size thresholds scaled down to the test data, so plans match those on a cluster."""
    session = spark.newSession()
    settings = {
        "shuffle.partitions": 32,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def skewed(cluster):
    """Return a skewed DataFrame in which every third row has key 0, all within one hour."""
    return cluster.range(ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 9) AS key",
        "id * 64 AS id",
        "DATE '2025-01-01' AS day",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL '0.02' SECOND AS _updated_at",
        "TIMESTAMP_NTZ '2025-02-01' AS _loaded_at",
        "xxhash64(id) % 1000 AS amount",
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def max_partition_fraction(df) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / ROWS


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_uses_skew_join_unlike_plain_join(skewed, how, capsys):
    dimension_df = (
        skewed.groupBy("key")
        .agg(F.max("id").alias("last"))
        .filter("last > 0 AND key % 7 != 1")
    )

    def get_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns))), capsys
        )

    assert "skew=true" in get_plan(lookup(skewed, dimension_df, "key", how))
    assert "skew=true" not in get_plan(skewed.join(dimension_df, "key", how))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_running_totals(
            df, "key", "day", "id", "amount", busy_keys(df, "key")
        ),
        lambda df: with_next(df, ["key"], "_updated_at", ["amount"]),
        lambda df: greatest_before(df, "key", "_updated_at", "amount"),
    ],
    ids=["running totals", "neighbours", "greatest before"],
)
def test_ordered_operators_distribute_hot_key_across_partitions(skewed, operator):
    assert max_partition_fraction(operator(skewed)) < 0.1


def test_latest_rows_reduces_before_shuffle(skewed, capsys):
    plan = get_executed_plan(latest_rows(skewed, ["key"]), capsys)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.* 1, Partial", plan)
    plan = get_executed_plan(get_latest_rows_with_counts(skewed, ["key"]), capsys)
    assert plan.count("Exchange") == 1
    assert plan.index("partial_max") > plan.index("Exchange")


def test_latest_rows_prunes_unused_columns(spark, odd, capsys):
    odd.latest(ORDERS, "order_date").explain("formatted")
    plan = capsys.readouterr().out
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert columns == [
        "order_id",
        "customer_id",
        "order_date",
        "_loaded_at",
        "_updated_at",
    ]
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


@pytest.mark.usefixtures("narrow_key_ranges")
def test_read_by_keys_prunes_partitions_without_shuffle(spark, warehouse, capsys):
    table = warehouse.table("bronze", "large", ["id"], ranged=True).replace(
        spark.range(200)
    )
    plan = get_executed_plan(
        table.merge(spark.range(10)).read(within=spark.range(5, 15)), capsys
    )
    assert "Exchange hashpartitioning" not in plan and re.search(
        r"PartitionFilters: \[.*key_range#\d+L = 0", plan
    )


def test_skewed_partition_is_written_in_parallel(cluster, skewed, tmp_path):
    table = Table(cluster, str(tmp_path), partition_by={"is_hot": "key = 0"}).replace(
        skewed
    )
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROWS / 5


def test_unsplittable_csv_is_parsed_in_parallel(cluster, tmp_path):
    (tmp_path / "ids.csv.gz").write_bytes(
        gzip.compress("\n".join(["id", *map(str, range(ROWS))]).encode())
    )
    (batch,) = iter_file_batches(list_files(cluster, str(tmp_path)))
    records_df = batch.records(partial(typed_by_position, schema=build_schema(id=ID)))
    assert records_df.selectExpr("count(DISTINCT id)", "count(*)").first() == (
        ROWS,
        ROWS,
    )
    assert (
        max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in records_df.inputFiles()
        )
        < ROWS / 5
    )


@pytest.mark.parametrize(
    "busy_above, scans, shuffles", [(10_000, 4, 6), (0, 6, 10)], ids=["calm", "busy"]
)
def test_order_fact_avoids_forced_broadcasts_and_redundant_scans(
    cluster, odd, capsys, monkeypatch, busy_above, scans, shuffles
):
    monkeypatch.setattr(marts, "busy_keys", partial(busy_keys, busy_above=busy_above))
    dataset = Dataset(cluster, odd.folder)
    for name in ("stg_orders", "dim_customers", "stg_order_items", "dim_products"):
        dataset.store(name)
    dataset.table("fct_orders").explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
    assert not re.search(
        "Broadcast|CartesianProduct|NestedLoop|Python|SinglePartition", plan
    )
