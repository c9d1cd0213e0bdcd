import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import get_executed_plan
from tests.support import create_df, sample_dir
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import (
    earliest_deadline_first,
    compute_balanced_weights,
    mix_sources,
    to_integer_weights,
)


def max_schedule_deviation(schedule: list, weights: dict) -> float:
    """Return the maximum deviation, in blocks, of any source from its target share over all schedule prefixes."""
    counts, max_deviation = Counter(), 0
    for n_blocks, source in enumerate(schedule, start=1):
        counts[source] += 1
        for name, weight in weights.items():
            max_deviation = max(
                max_deviation,
                abs(counts[name] - n_blocks * weight / sum(weights.values())),
            )
    return max_deviation


def get_source_schedule(rows) -> list:
    blocks = sorted({(row.slot, row.source) for row in rows if row.in_mix})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    return [source for _, source in blocks]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_schedule_deviation_is_below_one_block_for_any_weights(weights):
    assignments = sorted(
        (slot, source)
        for source, slots in enumerate(earliest_deadline_first(weights))
        for slot in slots
    )
    assert [slot for slot, _ in assignments] == list(range(sum(weights)))
    assert (
        max_schedule_deviation(
            2 * [source for _, source in assignments], dict(enumerate(weights))
        )
        < 1
    )


def test_to_integer_weights():
    assert to_integer_weights([0.1, 0.2, 0.4, 0]) == [1, 2, 4, 0]
    sqrt2_weight, unit_weight = to_integer_weights([2**0.5, 1])
    assert sqrt2_weight / unit_weight == 2**0.5
    assert to_integer_weights([1 / 3, 1 / 6, 0.5]) == [2, 1, 3] and to_integer_weights(
        [1, 1e-12]
    ) == [10**12, 1]
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            to_integer_weights(weights)


def test_mix_matches_slot_by_slot_simulation(spark):
    # Sorting by deadline alone, without release times, would let the first source run two blocks ahead.
    weights = {"hot": 5, "a": 1, "b": 1, "c": 1, "d": 1, "e": 1}
    docs = spark.range(1500).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', chr(97 + id % 5)) AS source"
    )
    mixed = mix_sources(docs, weights, block_size=2)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition", get_executed_plan(mixed)
    )

    rows = mixed.collect()
    block_counts = Counter()
    expected = []
    while True:
        released = [
            name
            for name, weight in weights.items()
            if block_counts[name] * 10 // weight <= len(expected)
        ]
        source = min(
            released,
            key=lambda name: (-(-(block_counts[name] + 1) * 10 // weights[name]), name),
        )
        if 2 * block_counts[source] >= (500 if source == "hot" else 200):
            break
        block_counts[source] += 1
        expected.append(source)
    assert (
        len(rows) == 1500
        and get_source_schedule(rows) == expected
        and max_schedule_deviation(expected, weights) < 1
    )
    assert len({(row.slot, row.block_offset) for row in rows}) == 1500
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert sorted(
        mix_sources(docs.repartition(5), weights, block_size=2).collect()
    ) == sorted(rows)


def test_size_col_applies_weights_to_token_counts(spark):
    docs = spark.range(2000).selectExpr(
        "id doc_id", "IF(id < 400, 'long', 'short') source", "IF(id < 400, 90, 10) n"
    )
    mixed = mix_sources(docs, {"long": 1, "short": 1}, block_size=200, size_col="n")
    tokens = dict(mixed.where("in_mix").groupBy("source").sum("n").collect())
    assert tokens["short"] == 16_000 and abs(tokens["long"] - 16_000) <= 200 + 90


def test_balanced_weights_fully_retain_small_sources(spark):
    sizes = {"big": 7000, "mid": 2000, "small": 990, "tiny": 5, None: 5}
    docs = create_df(
        spark, [(source,) for source in Counter(sizes).elements()], "source string"
    )
    weights = dict(
        compute_balanced_weights(docs, 0.4).select("source", "weight").collect()
    )
    assert weights == pytest.approx(
        {"big": 0.375, "mid": 0.375, "small": 0.2475, "tiny": 0.00125, None: 0.00125}
    )


def test_retains_long_tail_and_downsamples_hot_source(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 10000, 'hot', string(id % 2000)) AS source"
    )
    source_counts = Counter(
        row.source for row in corpus_pipeline.mix_evenly(spark, docs, "").collect()
    )
    assert 4000 <= source_counts.pop("hot") <= 4004 and source_counts == {
        str(source): 10 for source in range(2000)
    }


def test_sources_get_distinct_blocks_across_schedule_segments(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUNS_PER_STRETCH", 100)
    monkeypatch.setattr(mixing, "TURNS_PER_RUN", 2)
    sizes = {"hot": 900, None: 7} | {f"site{i}": 1 + i % 23 for i in range(80)}
    docs = create_df(
        spark, list(enumerate(Counter(sizes).elements())), "doc_id long, source string"
    )
    rows = mix_sources(docs, compute_balanced_weights(docs)).collect()
    assert (
        len({(row.slot, row.block_offset) for row in rows})
        == len(rows)
        == sum(sizes.values())
    )
    assert all(
        row.release <= row.slot < row.deadline and (row.in_mix or row.source == "hot")
        for row in rows
    )
    assert (
        max_schedule_deviation(
            get_source_schedule(rows), {row.source: row.weight for row in rows}
        )
        < 1
    )


def test_low_weight_source_gets_its_target_share(spark):
    weights = {"a": 2**0.5, "b": 1, "rare": 0.0002}
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "IF(id < 3, 'rare', IF(id < 30000, 'a', 'b')) AS source"
    )
    rows = mix_sources(docs, weights, block_size=1).collect()
    assert [row.in_mix for row in rows if row.source == "rare"] == [True] * 3
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert max_schedule_deviation(get_source_schedule(rows), weights) < 1


def test_fully_retains_rare_sources_in_large_corpus(spark):
    source_expr = "CASE WHEN id < 70 THEN NULL WHEN id < 220 THEN 'rare' ELSE string(id % 20) END AS source"
    mixed = corpus_pipeline.mix_evenly(
        spark, spark.range(1_000_000).selectExpr("id AS doc_id", source_expr), ""
    )
    assert dict(mixed.where("doc_id < 220").groupBy("source").count().collect()) == {
        None: 70,
        "rare": 150,
    }


def test_nulls_duplicates_unweighted_sources_and_column_name_collisions(spark):
    rows = [
        (None, "a", None),
        (1, "a", -4),
        (1, "a", -4),
        (2, None, 1),
        (3, "other", 1),
        (4, "off", 1),
    ]
    docs = create_df(spark, rows, "doc_id long, source string, weight int").withColumn(
        "slot", lit("x" * 100_000)
    )
    mixed = mix_sources(
        docs, {"a": 1, None: 1, "off": 0}, block_size=1, size_col="weight"
    ).collect()
    assert sorted((row.slot, row.in_mix) for row in mixed if row.source == "a") == [
        (0, True),
        (2, True),
        (4, True),
    ]
    assert sorted(row.slot for row in mixed if row.source in (None, "other")) == [1, 3]
    assert [(row.slot, row.in_mix) for row in mixed if row.source == "off"] == [
        (None, False)
    ]
    assert (
        mix_sources(docs.limit(0), compute_balanced_weights(docs.limit(0))).collect()
        == []
    )


def test_query_returns_each_document_once_and_respects_weights(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.01")).collect()
    assert len(rows) == len({row.doc_id for row in rows}) == 1000
    assert (
        max_schedule_deviation(
            get_source_schedule(rows), {row.source: row.weight for row in rows}
        )
        < 1
    )
