import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, nullif

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, sample_dir
from tillhouse.llm import quality, queries


@pytest.fixture(scope="module")
def scores(spark):
    return index_by_id(queries.quality_scores(spark, sample_dir("sf0.01")))


@pytest.fixture(scope="module")
def ranker(spark):
    return queries.train_quality_ranker(spark, sample_dir("sf0.01"))


def score_documents(docs, ranker, reject_share=None):
    ranked = quality.with_strength(docs, ranker)
    return quality.with_quality_score(
        ranked, quality.compute_quantile_threshold(ranked, ranker, reject_share)
    )


def test_held_out_accuracy(scores):
    held_out = [row for row in read_sample_rows("labels") if scores[row["doc_id"]][0]]
    assert (
        len(held_out) > 50
        and np.mean([scores[row["doc_id"]][2] == row["quality"] for row in held_out])
        >= 0.98
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores.values()
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, scores, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.withColumn(
        "quality", expr(f"IF({queries.IS_HELD_OUT}, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert index_by_id(queries.quality_scores(spark, str(tmp_path))) == scores


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((50_000, 3))
    first_won = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    winner_minus_loser = np.where(first_won[:, None], differences, -differences)
    assert quality.fit_bradley_terry(winner_minus_loser) == pytest.approx(
        true_weights, abs=0.06
    )


def test_preference_ranker_rejects_requested_fraction(spark):
    docs = documents(
        spark, [generate_text(noise, 400) + " ###" * 4 * noise for noise in range(100)]
    )
    pairs = [(key, key + gap) for gap in (3, 10) for key in range(100 - gap)] + [
        (None, 1),
        (5, 999),
    ]
    ranker = quality.fit_to_preferences(
        docs, create_df(spark, pairs, "winner long, loser long")
    )
    rejected_ids = [
        row.doc_id
        for row in score_documents(docs, ranker, reject_share=0.3)
        .filter("NOT kept")
        .collect()
    ]
    assert len(rejected_ids) == 30 and min(rejected_ids) >= 65


def test_features_include_end_of_long_text():
    clean_text = generate_text(1, 50_000)
    clean_features, noisy_features = quality.extract_text_features(
        pa.array([clean_text, clean_text + " ###"])
    )
    assert (clean_features != noisy_features).any() and (
        quality.extract_text_features(pa.array([None, "a a", clean_text]))[2]
        == clean_features
    ).all()


def test_edge_case_texts_and_column_name_collisions(spark, ranker):
    docs = documents(spark, 2 * EDGE_CASE_TEXTS).withColumns(
        {"score": lit("old"), "doc_id": nullif("doc_id", lit(3))}
    )
    rows = score_documents(docs, ranker).collect()
    assert (
        len(rows)
        == 2 * len(EDGE_CASE_TEXTS)
        == 2 * len({(row.text, row.score) for row in rows})
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {(row.score, row.kept) for row in rows if not (row.text or "").strip()} == {
        (0, False)
    }


def test_high_quality_corpus_is_fully_retained(spark, ranker):
    docs, labels = (
        queries.read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    assert (
        score_documents(docs.join(labels.filter("quality = 1"), "doc_id"), ranker)
        .filter("NOT kept")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1), (2, None), (None, 0), (77, 0)]],
    ids=["none", "one kind"],
)
def test_keeps_all_documents_without_preference_pairs(spark, labels):
    docs = documents(spark, [generate_text(seed, 30) for seed in range(3)])
    ranker = quality.fit_to_labels(
        docs, create_df(spark, labels, "doc_id long, quality int")
    )
    assert [
        (row.score, row.kept) for row in score_documents(docs, ranker).collect()
    ] == 3 * [(0.7, True)]
    assert score_documents(docs.limit(0), ranker).collect() == []
