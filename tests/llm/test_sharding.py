import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import index_by_id, read_sample_rows
from tests.support import assert_same_rows, create_df, sample_dir
from tillhouse.llm import queries
from tillhouse.llm.ordering import with_exclusive_prefix_sum
from tillhouse.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    quantise,
    read_shards,
    find_overlapping_shards,
    write_shards,
)


def assert_balanced_contiguous_shards(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_quantise_assigns_cells_by_midrank(spark):
    df = create_df(
        spark,
        [(None, 1e9), ("a", 1.0), ("a", float("nan")), ("é", -5.0)],
        "name string, size double",
    )
    cells_df = df.select(*quantise(df, ["name", "size"], bits=3))
    assert cells_df.collect() == [(1, 5), (4, 3), (4, 7), (7, 1)]


def test_prefix_sum_is_exact_and_spreads_hot_key_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 'hot', nullif(string(id % 50), '1')) AS key", "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        prefix_sum_df = with_exclusive_prefix_sum(
            df, "before", ["key", "id"], col("id") % 7
        )
        rows = prefix_sum_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.sort(key=lambda row: (row.key or "", row.id))
    assert [row.before for row in rows] == list(
        accumulate((row.id % 7 for row in rows[:-1]), initial=0)
    )
    assert len(Counter(row.task for row in rows if row.key == "hot")) >= 6


def test_filter_on_either_dimension_prunes_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(id DIV 64, 3) AS y"
    )
    write_shards(
        assign_hilbert_shards(df, ["x", "y"], 16), str(tmp_path / "out"), ["x", "y"]
    )
    range_filters = [{"x": (0, 15)}, {"y": (0, 15**3)}, {"x": (20, 30), "y": (0, 1000)}]
    assert [
        len(find_overlapping_shards(spark, str(tmp_path / "out"), ranges))
        for ranges in range_filters
    ] == [4, 4, 1]
    actual_df = read_shards(spark, str(tmp_path / "out"), range_filters[2]).select(
        *df.columns
    )
    assert_same_rows(actual_df, df.filter("x BETWEEN 20 AND 30 AND y <= 1000"))


def test_large_shard_is_written_as_contiguous_slot_ranges_by_multiple_tasks(
    spark, tmp_path
):
    df = spark.range(2050).selectExpr("id AS doc_id", "id % 64 AS x")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_shards(
            assign_hilbert_shards(df, ["x"], 1),
            str(tmp_path / "out"),
            ["x"],
            rows_per_file=100,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list(tmp_path.glob("out/data/shard=0/part-*"))
    slots_per_file = sorted(pq.read_table(file)["slot"].to_pylist() for file in files)
    assert slots_per_file == [
        list(range(start, min(start + 100, 2050))) for start in range(0, 2050, 100)
    ]
    assert len({file.name.split("-")[1] for file in files}) >= 6


@pytest.mark.parametrize("n_rows", [0, 3, 101])
def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, n_rows):
    templates = [
        (None, None, None, "x" * 100_000),
        (1, "a", date(2024, 1, 1), ""),
        (1, "a", date(2024, 1, 1), ""),
    ]
    df = create_df(
        spark,
        [templates[i % 3] for i in range(n_rows)],
        "doc_id long, shard string, day date, slot string",
    )
    sharded_rows = assign_hilbert_shards(df, ["shard", "day"], 7).collect()
    assert len(sharded_rows) == n_rows
    assert_balanced_contiguous_shards(sharded_rows, 7)


def test_document_shards_query(spark):
    shards_df = queries.document_shards(spark, sample_dir("sf0.01"))
    assert_balanced_contiguous_shards(shards_df.collect(), 40)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows("documents")
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert (
        index_by_id(
            shards_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        == expected
    )
