"""Text quality classifier based on Bradley-Terry pairwise ranking.

Each text has a *strength* that is linear in its features, and text A is preferred to text B with probability
``sigmoid(strength_a - strength_b)``. The weights minimise the logistic loss on the feature differences of known
preference pairs. Strengths are only relative, so the rejection threshold is set at a quantile of the corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
)

from tillhouse.llm.arrays import (
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    iter_batch_slices,
)
from tillhouse.llm.ordering import bounded_sample
from tillhouse.llm.runtime import ship_library
from tillhouse.llm.words import Words, shingle_sets

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`|~",
    b"\"'()-/[]{}",
    b" \t",
    b"\r\n",
    bytes(range(0xC0, 0x100)),
)
N_FEATURES = 2 * (len(BYTE_CLASSES) + 7)
PAIRS_PER_LABEL = 8
RIDGE_PENALTY = 1e-5
# Added to each feature's scale before the ridge penalty applies, so near-constant features don't get huge weights.
MIN_FEATURE_STD = 0.05
# Bin width of the strength histogram. Features are in [0, 1], so the weights bound the number of bins.
BIN_WIDTH = 1 / 1024
QUANTILE_STEPS = 1000

_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in BYTE_CLASSES] for byte in range(256)], np.float64
)
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


@dataclass(frozen=True)
class QualityRanker:
    """Fitted weights and, when trained on labels, the strengths of the positive and negative examples."""

    weights: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def strength(self, text: Column) -> Column:
        """Return the strength of the full text, or null if it has no words."""
        weights = self.weights

        @arrow_udf("double")
        def text_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                (extract_text_features(texts) * weights).sum(axis=1), from_pandas=True
            )

        return text_strength(text.cast("string"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] for each full text. Texts without words get a row of NaN."""
    ratios = np.vstack(
        [
            _compute_ratio_features(texts[batch_slice])
            for batch_slice in iter_batch_slices(texts)
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios)])


def fit_to_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids, skipping pairs with missing text."""
    pairs = bounded_sample(
        preferences.select("winner", "loser").dropna(), ["winner", "loser"], max_pairs
    )
    sampled_ids = pairs.select(explode(array("winner", "loser")).alias("id")).distinct()
    examples, features = _collect_training_examples(
        documents, sampled_ids, id_col, text_col
    )
    id_to_row = {doc_id: row for row, doc_id in enumerate(examples["id"].to_pylist())}
    row_pairs = [
        (id_to_row[winner], id_to_row[loser])
        for winner, loser in pairs.collect()
        if {winner, loser} <= id_to_row.keys()
    ]
    winners, losers = np.array(row_pairs, int).reshape(-1, 2).T
    return QualityRanker(
        fit_bradley_terry(features[winners] - features[losers]),
        good=np.empty(0),
        bad=np.empty(0),
    )


def fit_to_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityRanker:
    """Fit a ranker on at most ``max_labels`` hash-sampled documents, treating label 1 as preferred to label 0.

    Other label values and labels without a text are ignored. If either class is missing, all texts get equal strength.
    """
    sampled_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        sampled_labels.where("label IN (0, 1)"), ["id", "label"], max_labels
    )
    examples, features = _collect_training_examples(
        documents, sampled_labels, id_col, text_col
    )
    is_positive = examples["label"].to_numpy() == 1
    positives = features[is_positive]
    negatives = features[~is_positive]
    n_pairs = (
        PAIRS_PER_LABEL * len(features) if len(positives) and len(negatives) else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        group[rng.permutation(n_pairs) % max(len(group), 1)]
        for group in (positives, negatives)
    )
    weights = fit_bradley_terry(winners - losers)
    return QualityRanker(weights, positives @ weights, negatives @ weights)


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights to winner-minus-loser feature differences, minimising mean logistic loss plus a ridge penalty."""
    weights = np.zeros(differences.shape[1])
    n_pairs = max(len(differences), 1)
    scale = np.sqrt(np.square(differences).sum(axis=0) / n_pairs) + MIN_FEATURE_STD
    differences = differences / scale

    def loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ w)).sum() / n_pairs
            + RIDGE_PENALTY / 2 * w @ w
        )

    for _ in range(100):
        residuals = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = RIDGE_PENALTY * weights - residuals @ differences / n_pairs
        hessian = (
            differences.T * (residuals * (1 - residuals))
        ) @ differences / n_pairs + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights / scale


def with_strength(
    documents: DataFrame, ranker: QualityRanker, text_col: str = "text"
) -> DataFrame:
    """Add a ``strength`` column, which is null for null or blank text. Does not shuffle."""
    ship_library(documents.sparkSession)
    return documents.withColumn("strength", ranker.strength(col(text_col)))


def compute_quantile_threshold(
    ranked: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> float:
    """Return the strength at the ``reject_share`` quantile, ignoring texts without words.

    If ``reject_share`` is None, use the quantile (in steps of 0.0005) that best separates the ranker's positive and
    negative examples. Texts of equal strength are never split, so ties can make the rejected fraction approximate.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    histogram = ranked.groupBy(floor(col("strength") / BIN_WIDTH)).count().collect()
    bins, counts = np.array(
        sorted(row for row in histogram if row[0] is not None) or [(0, 1)]
    ).T
    levels = np.linspace(0, 1, QUANTILE_STEPS + 1)
    edges = np.append(bins, bins[-1] + 1) * BIN_WIDTH
    quantiles = edges[
        np.searchsorted(np.cumsum(counts), levels * counts.sum(), side="right")
    ]
    if reject_share is not None:
        return float(np.interp(reject_share, levels, quantiles))
    thresholds = np.unique(
        np.interp(np.linspace(0, 1, 2 * QUANTILE_STEPS + 1), levels, quantiles)
    )
    return float(
        min(
            thresholds,
            key=lambda t: np.logaddexp(
                0, np.append(t - ranker.good, ranker.bad - t)
            ).sum(),
        )
    )


def with_quality_score(
    ranked: DataFrame, strength_threshold: float, score_threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``kept`` flag for rows that score at least ``score_threshold``.

    The score increases with strength and equals ``score_threshold`` at ``strength_threshold``. Null or blank text
    scores 0. Duplicate rows and identical texts get the same score. Existing columns with these names are overwritten.
    """
    odds_against = exp(lit(strength_threshold) - col("strength"))
    score = coalesce(
        score_threshold / (score_threshold + (1 - score_threshold) * odds_against),
        lit(0.0),
    )
    return ranked.withColumn("score", score).withColumn(
        "kept", col("score") >= score_threshold
    )


def _collect_training_examples(
    documents: DataFrame, sample: DataFrame, id_col: str, text_col: str
) -> tuple[pa.Table, np.ndarray]:
    """Collect the ``sample`` rows whose text has words, and their features. The caller must bound the sample size."""
    ship_library(documents.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.full(len(texts), N_FEATURES), extract_text_features(texts).ravel()
        )

    texts = documents.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    with_features = texts.join(broadcast(sample), "id").withColumn(
        "features", extract_features("text")
    )
    examples = (
        with_features.groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    examples = examples.sort_by([(name, "ascending") for name in sample.columns])
    feature_matrix = to_matrix(examples["features"], N_FEATURES)
    has_words = ~np.isnan(feature_matrix[:, 0])
    return examples.filter(has_words), feature_matrix[has_words]


def _compute_ratio_features(texts: pa.Array) -> np.ndarray:
    """Compute byte-class, word-type and repetition ratios, plus a normalised word count."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    words = Words(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    word_masks = (
        words.sizes <= 3,
        words.sizes > 12,
        _IS_PUNCTUATION[words.initials()],
        repeats_previous,
    )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        n_distinct = np.array(
            [len(shingles) for shingles in shingle_sets(hashes, words.offsets, n)]
        )
        return 1 - n_distinct / np.maximum(n_words - n + 1, 1)

    ratios = np.column_stack(
        [
            byte_counts
            @ _BYTE_CLASS_MASK
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            *(
                np.diff(sizes_to_offsets(mask)[words.offsets]) / n_words
                for mask in word_masks
            ),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
            n_words / (n_words + 100),
        ]
    )
    return np.where(words.counts[:, None] > 0, ratios, np.nan)
