"""Train a classifier on candidate PII spans and use it to annotate a corpus."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.ordering import bounded_sample
from tillhouse.llm.pii import boosting
from tillhouse.llm.pii.candidates import KINDS, generate_candidates, features
from tillhouse.llm.runtime import spare_name, stored
from tillhouse.llm.spans import sort_spans
from tillhouse.operators.joins import lookup

# One in this many labelled texts is held out from training and used for calibration.
CALIBRATION_FOLD = 4


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_detector(
    labelled: DataFrame, precision: float = 0.97, max_examples: int = 100_000
) -> PiiDetector:
    """Fit a detector on ``text`` and ground-truth ``spans``, using at most ``max_examples`` texts and candidates.

    A candidate is a positive example if its kind and offsets match a ground-truth span; null spans are treated as
    empty. Each kind's threshold is the lowest that reaches ``precision`` on the held-out texts. With no training
    examples, the detector returns only ``certain`` spans.
    """
    keyed = labelled.select(xxhash64("text").alias("key"), "text", "spans")
    texts = stored(bounded_sample(keyed, ["key"], max_examples).repartition("key"))
    true_spans = texts.select("key", inline("spans")).select(
        "key", "kind", "start", "end", lit(1).alias("is_right")
    )
    candidates = (
        generate_candidates(texts)
        .filter("NOT certain")
        .join(true_spans.distinct(), ["key", "kind", "start", "end"], "left")
    )
    sample = (
        candidates.orderBy("key", "generator", "start")
        .limit(max_examples)
        .select(
            pmod("key", lit(CALIBRATION_FOLD)),
            array_position(lit(list(KINDS)), col("kind")) - 1,
            coalesce("is_right", lit(0)),
            *features().values(),
        )
    )
    data = np.array(sample.collect(), np.int64).reshape(-1, len(sample.columns))
    held_out, kinds, labels, feature_matrix = (
        data[:, 0] == 0,
        data[:, 1],
        data[:, 2] == 1,
        data[:, 3:],
    )

    trees = boosting.fit_trees(feature_matrix[~held_out], labels[~held_out])
    margins, kinds, labels = (
        boosting.predict_margins(trees, feature_matrix[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = boosting.fit_platt_scaling(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: boosting.find_precision_threshold(
            probabilities[kinds == kind_id], labels[kinds == kind_id], precision
        )
        for kind_id, kind in enumerate(KINDS)
        if labels[kinds == kind_id].any()
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def with_pii_spans(
    documents: DataFrame,
    detector: PiiDetector,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column of spans sorted by position, each either ``certain`` or with a ``probability``.

    Well-formed email and IPv4 addresses, Luhn-valid card numbers and international phone numbers are certain and
    always included. Any other candidate is included if it meets its kind's threshold and is not contained in another
    selected span. Null or empty text yields no spans. Rows with null or duplicate ids each get the spans of their own
    text. An existing ``personal_data`` column is overwritten.
    """
    text = col(text_col).cast("string")
    join_key = struct(xxhash64(id_col), xxhash64(text))
    key_col = spare_name("key")
    spans_col = spare_name("spans")
    spans_by_key = _select_spans(
        _score_candidates(
            generate_candidates(
                documents.select(join_key.alias("key"), text.alias("text"))
            ),
            detector,
        )
    )
    joined = lookup(
        documents.withColumn(key_col, join_key),
        spans_by_key.toDF(key_col, spans_col),
        key_col,
    )
    return joined.withColumn("personal_data", coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def _score_candidates(candidates: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each candidate with its calibrated ``probability`` and a ``passes`` flag."""
    feature_columns = features()
    margin = expr(boosting.build_margin_sql(detector.trees, list(feature_columns)))
    probability = when(
        ~col("certain"), 1 / (1 + exp(-(detector.slope * margin + detector.intercept)))
    )
    thresholds = (
        when(col("kind") == kind, threshold)
        for kind, threshold in detector.thresholds.items()
    )
    return (
        candidates.withColumns(feature_columns)
        .select(
            "key",
            "generator",
            "kind",
            "start",
            "end",
            "certain",
            probability.alias("probability"),
        )
        .withColumn(
            "passes",
            col("certain") | (col("probability") >= coalesce(*thresholds, lit(np.inf))),
        )
    )


def _select_spans(scored: DataFrame) -> DataFrame:
    """Collect each key's certain candidates, plus passing candidates not contained in another passing candidate."""
    sort_order = "start", desc("end"), desc("certain"), desc("probability"), "generator"
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = coalesce(
        F.max(when(col("passes"), col("end"))).over(preceding_window), lit(0)
    )
    span = expr(
        "IF(certain OR passes AND end > reach, struct(kind, start, end, certain, probability), NULL)"
    )
    return (
        scored.withColumn("reach", max_preceding_end)
        .groupBy("key")
        .agg(sort_spans(collect_list(span), KINDS))
    )
