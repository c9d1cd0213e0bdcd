import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import index_by_id, brute_force_components, read_sample_rows
from tests.support import assert_same_rows, create_df, sample_dir
from tillhouse.llm import linking, queries
from tillhouse.llm.embeddings import (
    find_embedding_components,
    fit_quantiser,
    fit_rotation,
    measure_recall,
)

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbours(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    "dimensions, offset", [(64, 0), (96, 1)], ids=["centred", "lopsided"]
)
def test_finds_pairs_just_above_threshold_and_none_below(spark, dimensions, offset):
    rng = np.random.default_rng(1)
    bases = unit(rng.standard_normal((1000, dimensions)) + offset)
    vectors = np.vstack(
        [
            bases,
            neighbours(bases[:700], 0.9501, rng),
            3 * neighbours(bases[700:], 0.9499, rng),
        ]
    )
    embeddings = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    components = find_embedding_components(embeddings, sample_size=800).cache()
    actual = np.array([row.n_links for row in components.orderBy("vec_id").collect()])
    expected = (unit(vectors) @ unit(vectors).T >= 0.95).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert (
        measure_recall(embeddings, components, query_every=5, queries_at_once=150)
        == actual[::5].sum() / expected[::5].sum()
    )


def test_tiling_hot_cluster_does_not_drop_or_duplicate_links(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_MEMBERS", 32)
    rng = np.random.default_rng(2)
    background = unit(rng.standard_normal((200, 64)))
    cluster = neighbours(np.tile(background[0], (150, 1)), 0.997, rng)
    vectors = dict(
        enumerate(
            rng.permutation(
                np.vstack([background, cluster, cluster[:20], background[5:9]])
            )
        )
    )
    result = find_embedding_components(
        create_df(
            spark, [(key, vector.tolist()) for key, vector in vectors.items()], SCHEMA
        )
    )
    expected = brute_force_components(vectors, lambda left, right: left @ right >= 0.95)
    assert index_by_id(result) == {
        key: (n_links, root, key == root) for key, (n_links, root) in expected.items()
    }


def test_dense_cluster_has_exact_link_counts_and_skips_core_comparisons(
    spark, tile_rows
):
    rng = np.random.default_rng(4)
    centres = np.tile(unit(rng.standard_normal((1, 64))), (400, 1))
    core = neighbours(centres, 0.9995, rng)
    border = neighbours(centres[:8], 0.951, rng)
    vectors = dict(enumerate(rng.permutation(np.vstack([core, core[:10], border]))))
    embeddings = create_df(
        spark, [(key, vector.tolist()) for key, vector in vectors.items()], SCHEMA
    )
    result = find_embedding_components(embeddings, recall=0.99999).drop("kept")
    assert index_by_id(result) == brute_force_components(
        vectors, lambda left, right: left @ right >= 0.95
    )
    assert tile_rows[0] < 25 * len(vectors)


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [-inf, 1.0, 1.0],
    ]
    rows = list(enumerate(2 * invalid)) + [
        (None, [1.0, 2.0, 3.0]),
        (20, [1.0, 2.0, 3.0]),
        (20, [1.0, 2.0, 3.0]),
    ]
    rows += [
        (21, [1e300, 2e300, 3e300]),
        (22, [1.0, 2.0, 3.0, 0.0]),
        (23, [1e-300, 2e-300, 3e-300, 0.0]),
        (24, [1.0]),
    ]
    expected = [(key, 0, key, True) for key in (*range(12), None, 24)] + 2 * [
        (20, 2, 20, True)
    ]
    expected += [(21, 2, 20, False), (22, 1, 22, True), (23, 1, 22, False)]
    assert_same_rows(
        find_embedding_components(
            create_df(spark, rows, SCHEMA).withColumn("vector", lit(1))
        ),
        expected,
    )


def test_empty_input(spark):
    assert find_embedding_components(create_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark):
    vectors = {
        row["vec_id"]: unit(np.array([row["embedding"]]))[0]
        for row in read_sample_rows("embeddings")
    }
    result = queries.embedding_duplicates(spark, sample_dir("sf0.01")).drop("kept")
    assert index_by_id(result) == brute_force_components(
        vectors, lambda left, right: left @ right >= 0.95
    )


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    vectors = unit(rng.standard_normal((3000, 32)) * np.linspace(2, 0.2, 32) + 0.3)
    centred = vectors - vectors.mean(axis=0)
    initial, learned = (
        centred @ fit_rotation(centred, np.random.default_rng(0), steps)
        for steps in (0, 20)
    )
    assert (
        np.square(np.sign(learned) - learned).sum()
        < np.square(np.sign(initial) - initial).sum()
    )
    sample = pa.array(vectors.tolist())
    assert (
        np.abs(
            fit_quantiser(sample, 3000, 0.95, 0.98).bits(sample).mean(axis=0) - 0.5
        ).max()
        < 0.05
    )
