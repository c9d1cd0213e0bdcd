"""Near-duplicate vector detection using iterative quantisation, multi-index hashing and exact reranking.

Rotations learned as in Gong and Lazebnik, "Iterative Quantization" (CVPR 2011), turn each centred vector into a long,
balanced binary code. The code is split into substrings, one key per hash table (Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", CVPR 2012). Vectors that collide in any table and lie within a
Hamming radius are reranked by exact cosine similarity, so false negatives are possible but false positives are not.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array, to_matrix
from tillhouse.llm.linking import link_items, propagate_links_to_duplicates
from tillhouse.llm.ordering import bounded_sample
from tillhouse.llm.runtime import ship_library, stored
from tillhouse.storage.scratch import releasing_scratch

# Each hash table has 2 ** EXTRA_KEY_BITS buckets per vector, so random collisions stay rare as the table grows.
EXTRA_KEY_BITS = 6
# Centring balances the bits but widens the angles between neighbours. A centroid of this norm at most doubles them.
MAX_CENTROID_NORM = 0.5
ROTATION_STEPS = 20
ENCODE_BATCH_SIZE = 2048
# Margin required to infer a link without comparing the pair. It is far larger than the rounding error of a cosine.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``n_tables`` substrings of ``key_bits`` bits, using concatenated rotation matrices."""

    centre: np.ndarray
    rotations: np.ndarray
    n_tables: int
    key_bits: int
    radius: int

    def bits(self, vectors: pa.Array) -> np.ndarray:
        return (
            _to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.rotations > 0

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's key per hash table, and its first 64 bits as a ``signature`` for the Hamming filter."""
        bits = self.bits(vectors)
        substrings = bits[:, : self.n_tables * self.key_bits].reshape(-1, self.key_bits)
        keys = to_list_array(
            np.full(len(bits), self.n_tables),
            substrings @ (1 << np.arange(self.key_bits)),
        )
        signatures = np.packbits(bits[:, :64], axis=1).view(np.int64).ravel()
        return pa.StructArray.from_arrays(
            [keys, pa.array(signatures)], ["keys", "signature"]
        )


def fit_rotation(
    centred: np.ndarray, rng: np.random.Generator, steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Fit an ITQ rotation by alternately updating the binary codes and the rotation to minimise quantisation error."""
    rotation, _ = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))
    for _ in range(
        steps if len(centred) > centred.shape[1] else 0
    ):  # Underdetermined with fewer vectors.
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    return rotation


def fit_quantiser(
    sample: pa.Array, n_vectors: int, min_cosine: float, recall: float
) -> Quantiser:
    """Fit a quantiser with enough hash tables to reach the target ``recall`` for pairs at exactly ``min_cosine``."""
    dimensions = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    unit_vectors = _to_unit_vectors(sample, dimensions)
    centroid = unit_vectors.mean(axis=0)
    centroid /= max(np.linalg.norm(centroid) / MAX_CENTROID_NORM, 1)
    centred = unit_vectors - centroid

    # A bit differs between two vectors with probability angle / pi, where the angle is measured from the centroid.
    half_chord = math.sqrt((1 - min_cosine) / 2)
    flip_probs = (
        2
        / np.pi
        * np.arcsin(
            half_chord
            / np.maximum(np.linalg.norm(centred, axis=1), 1 - MAX_CENTROID_NORM)
        )
    )
    key_bits = max(min(n_vectors.bit_length() + EXTRA_KEY_BITS, 3 * dimensions // 5), 1)
    table_miss_probs, n_tables = 1 - (1 - np.minimum(flip_probs, 0.5)) ** key_bits, 1
    while np.mean(table_miss_probs**n_tables) > 1 - recall:
        n_tables += 1
    independent_bits = min(dimensions, 64)
    max_flip_prob = flip_probs.max()
    radius = math.ceil(
        64
        * (
            max_flip_prob
            + 5 * math.sqrt(max_flip_prob * (1 - max_flip_prob) / independent_bits)
        )
    )

    rng = np.random.default_rng(0)
    rotations = [
        fit_rotation(centred, rng)
        for _ in range(math.ceil(max(n_tables * key_bits, 64) / dimensions))
    ]
    return Quantiser(centroid, np.hstack(rotations), n_tables, key_bits, radius)


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.98,
    sample_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Two vectors are linked if the index finds the pair and their double-precision cosine similarity is at least
    ``min_cosine``. ``recall`` is the target for pairs at exactly that threshold; closer pairs have higher recall. The
    rotations are fitted on at most ``sample_size`` distinct vectors, and every vector is indexed.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links, and vectors of different
    dimensions are never linked. A row with a null id is kept, with a null ``component_id``. Repeated rows count as
    exact duplicates, and distinct vectors that share an id have their links merged. Other columns are ignored.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be from 0.5 to 1, and recall between 0 and 1")
    spark = embeddings.sparkSession
    ship_library(spark)
    fingerprinted_df = _fingerprint_vectors(embeddings, id_col, vector_col)
    distinct_vectors = fingerprinted_df.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "vector"
    )
    distinct_vectors = stored(
        distinct_vectors.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    sample = (
        bounded_sample(distinct_vectors, ["fingerprint"], sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    quantiser = fit_quantiser(
        sample if len(sample) else pa.array([[1.0]]),
        distinct_vectors.count(),
        min_cosine,
        recall,
    )

    @arrow_udf("keys array<long>, signature long")
    def encode(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), ENCODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                quantiser.encode(vectors.slice(start, ENCODE_BATCH_SIZE))
                for start in starts
            ]
        )

    encoded_df = distinct_vectors.withColumns(
        {"code": encode("vector"), "size": size("vector"), "probes": lit(True)}
    )
    postings = encoded_df.select(
        "id", "size", "probes", posexplode("code.keys").alias("table", "key")
    )
    items = encoded_df.select("id", "copies", "vector", "code.signature")
    is_similar = partial(_rerank, radius=quantiser.radius, min_cosine=min_cosine)
    is_near_centroid = partial(_is_near_centroid, min_cosine=min_cosine)
    with releasing_scratch(spark, keep_last=True):
        links = stored(
            link_items(
                items, postings, ["key", "table", "size"], is_similar, is_near_centroid
            )
        )
    linked = propagate_links_to_duplicates(fingerprinted_df, distinct_vectors, links)
    return linked.select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        expr("id <=> component_id AS kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    components: DataFrame,
    min_cosine: float = 0.95,
    query_every: int = 100,
    queries_at_once: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the link recall of ``components`` against a brute-force search, or 1 if there are no true links.

    The queries are the vectors whose id is divisible by ``query_every``. They are compared with all vectors in
    batches of about ``queries_at_once``.
    """
    ship_library(embeddings.sparkSession)
    vectors = (
        _fingerprint_vectors(embeddings, id_col, vector_col)
        .filter("fingerprint IS NOT NULL")
        .select("id", "vector")
    )
    queries = stored(vectors.filter(col("id") % query_every == 0))
    n_batches = math.ceil(queries.count() / queries_at_once)
    true_links = 0
    for batch_id in range(n_batches):
        batch = queries.filter(
            pmod(xxhash64("id"), lit(n_batches)) == batch_id
        ).toArrow()
        counts = vectors.mapInArrow(
            partial(_count_true_links, queries=batch, min_cosine=min_cosine),
            "links long",
        )
        true_links += counts.agg(F.sum("links")).first()[0]
    found_links = (
        components.filter(col(id_col) % query_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else 1.0


def _count_true_links(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, min_cosine: float
):
    for batch in batches:
        is_linked = (
            _pairwise_cosine_similarity(queries["vector"], batch["vector"])
            >= min_cosine
        )
        is_linked &= np.not_equal.outer(
            queries["id"].to_numpy(), batch["id"].to_numpy()
        )
        yield pa.record_batch({"links": [is_linked.sum()]})


def _fingerprint_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return ``id``, ``vector``, and a 128-bit ``fingerprint`` that is null for a null id or an invalid vector."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    hashes = "named_struct('high', xxhash64(1, vector), 'low', xxhash64(2, vector))"
    return embeddings.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    ).selectExpr(
        "*",
        f"IF(id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0), {hashes}, NULL) AS fingerprint",
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and matrix. Rows are scaled by powers of two so squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    groups = {}
    for length in set(lengths.tolist()):
        rows = np.flatnonzero(lengths == length)
        matrix = to_matrix(vectors.take(rows), length)
        groups[length] = rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    return groups


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Resize to ``dimensions`` and L2-normalise. Shorter vectors are zero-padded; longer ones are wrapped and summed."""
    resized = np.empty((len(vectors), dimensions))
    for length, (rows, matrix) in _group_by_dimension(vectors).items():
        padded = np.pad(matrix, [(0, 0), (0, -length % dimensions)])
        resized[rows] = padded.reshape(len(rows), -1, dimensions).sum(axis=1)
    return resized / np.maximum(
        np.linalg.norm(resized, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _pairwise_cosine_similarity(
    left: pa.Array | pa.ChunkedArray, right: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the cosine similarity matrix of ``left`` and ``right``, with 0 for pairs whose dimensions differ."""
    cosines = np.zeros((len(left), len(right)))
    left_groups = _group_by_dimension(left)
    right_groups = _group_by_dimension(right)
    for length in left_groups.keys() & right_groups.keys():
        (rows, left_matrix), (columns, right_matrix) = (
            left_groups[length],
            right_groups[length],
        )
        norms = np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
        cosines[np.ix_(rows, columns)] = left_matrix @ right_matrix.T / norms
    return cosines


def _rerank(
    left: pa.Table, right: pa.Table, radius: int, min_cosine: float
) -> np.ndarray:
    differing_bits = np.bitwise_xor.outer(
        left["signature"].to_numpy(), right["signature"].to_numpy()
    )
    is_candidate = np.bitwise_count(differing_bits.view(np.uint64)) <= radius
    is_candidate &= np.not_equal.outer(left["id"].to_numpy(), right["id"].to_numpy())
    return (
        is_candidate
        & (_pairwise_cosine_similarity(left["vector"], right["vector"]) >= min_cosine)
        if is_candidate.any()
        else is_candidate
    )


def _is_near_centroid(
    sample: pa.Table, items: pa.Table, min_cosine: float
) -> np.ndarray:
    """Return a mask of the vectors within half the threshold angle of the sample's centroid."""
    dimensions = pc.max(pc.list_value_length(sample["vector"])).as_py()
    centroid = _to_unit_vectors(sample["vector"].combine_chunks(), dimensions).mean(
        axis=0
    )
    if (
        np.linalg.norm(centroid) < MAX_CENTROID_NORM
    ):  # The sample is too dispersed to have a meaningful direction.
        return np.zeros(len(items), bool)
    return (
        _pairwise_cosine_similarity(items["vector"], pa.array([centroid]))[:, 0]
        >= math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    )
