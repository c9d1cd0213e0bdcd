from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, read_sample_rows
from tests.support import create_df, sample_dir
from tillhouse.llm.runtime import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs) -> dict[str, list]:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sample_dir("sf0.01")))
        outputs[name] = docs.collect()
    return outputs


@pytest.fixture(scope="module")
def finished(spark):
    return corpus_pipeline.run(spark, sample_dir("sf0.01")).collect()


@pytest.fixture(scope="module")
def clean_texts(finished):
    return sorted(row.text for row in finished if 1500 < len(row.text) < 4000)[:100]


def test_pipeline_preserves_and_shards_most_documents(finished):
    input_rows = {tuple(row.values()) for row in read_sample_rows("documents")}
    assert 550 < len(finished) < 850 and all(
        tuple(row[:5]) in input_rows for row in finished
    )
    assert len({row.text for row in finished}) == len(finished) and {
        row.shard for row in finished
    } == set(range(40))


def test_each_stage_removes_only_its_target_rows(spark, clean_texts):
    texts = dict(enumerate(clean_texts[:99]))
    texts |= {100: texts[0].replace(" ", "### "), 101: "spam " * 300}
    texts |= {200: texts[1], 201: apply_random_edits(texts[2], 0, 1)}
    texts |= {
        300: f"{clean_texts[99][:1000]} {read_sample_rows('benchmark')[0]['text']}"
    }
    rows = [
        (key, text, "en", "small" if key < 40 else "hot", len(text))
        for key, text in texts.items()
    ]
    outputs = run_stages(spark, create_df(spark, rows, SCHEMA))
    ids_by_stage = [
        set(texts),
        *({row.doc_id for row in rows} for rows in outputs.values()),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{100, 101}, {200, 201}, {300}]
    source_counts = Counter(row.source for row in outputs["source_mix"])
    assert (
        ids_by_stage[4] == ids_by_stage[5]
        and source_counts["small"] == 40
        and 40 <= source_counts["hot"] <= 44
    )


def test_stages_preserve_edge_case_values_and_colliding_columns(spark, clean_texts):
    rows = [
        (key, text, None, None, None)
        for key, text in enumerate([*EDGE_CASE_TEXTS, *clean_texts[:5]])
    ]
    rows += [
        (None, clean_texts[5], "en", "a", 1),
        *3 * [(50, clean_texts[6], "en", "a", 1)],
    ]
    colliding_names = (
        "document",
        "kept",
        "score",
        "rank",
        "n_words",
        "contaminated",
        "in_mix",
        "slot",
    )
    extra_columns = {name: lit(name) for name in colliding_names}
    docs = create_df(spark, rows, SCHEMA).withColumns(extra_columns)
    outputs = run_stages(spark, docs)
    input_rows = set(docs.collect())
    assert all(
        set(outputs[name]) <= input_rows for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert not {0, 1, 2} & {row.doc_id for row in outputs["quality"]}
    assert [row.doc_id for row in outputs["near_duplicates"] if row.source] == [50]
    assert len(outputs["sharding"]) == len(outputs["source_mix"]) > 0

    blank_docs = docs.filter("doc_id < 3")
    assert [
        stage(spark, blank_docs, sample_dir("sf0.01")).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 3, 3, 3]


def test_empty_input(spark):
    assert not any(run_stages(spark, create_df(spark, [], SCHEMA)).values())
