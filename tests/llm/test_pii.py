"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.pii import boosting
from tillhouse.llm.pii.detector import fit_detector, with_pii_spans
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.runtime import stored
from tillhouse.llm.spans import redact_spans


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_documents(docs, detector):
    return with_pii_spans(docs, detector).select(
        "doc_id", redact_spans(col("text"), col("personal_data"))
    )


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 10, (2000, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 2)
    trees = boosting.fit_trees(features[:1500], labels[:1500], n_trees=10)
    margins = boosting.predict_margins(trees, features[1500:])
    assert ((margins > 0) == labels[1500:]).all()
    sql_margins = create_df(
        spark, features[1500:].tolist(), "a int, b int, c int"
    ).selectExpr(boosting.build_margin_sql(trees, "abc"))
    assert [row[0] for row in sql_margins.collect()] == pytest.approx(margins.tolist())


def test_calibration_and_thresholds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 50_000)
    probs = boosting.sigmoid(0.5 * margins - 1)
    labels = rng.random(50_000) < probs
    assert boosting.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.04
    )
    assert labels[
        probs >= boosting.find_precision_threshold(probs, labels, 0.9)
    ].mean() == pytest.approx(0.905, abs=0.005)


def test_redacts_based_on_format_and_context(spark, detector):
    cases = {
        "😀 Call me at 415-555-0134 today.": "😀 Call me at [PHONE] today.",
        "Her phone: 4155550134": "Her phone: [PHONE]",
        "Write to jo.ann [at] example [dot] org or jo@example.org": "Write to [EMAIL] or [EMAIL]",
        "SSN 078-05-1120, host 2001:db8::8a2e:370:7334": "SSN [SSN], host [IP]",
        "Visa 4111 1111 1111 1111 09/27": "Visa [CARD] 09/27",
        "Pay to DE89 3704 0044 0532 0130 00 now": "Pay to [IBAN] now",
        "+1 (415) 555-0134\N{BYTE ORDER MARK} at 10.0.0.1": "[PHONE]\N{BYTE ORDER MARK} at [IP]",
    }
    non_pii_texts = [
        "Your order 4155550134 shipped on 2024-05-17 at 10:45:33.",
        "It is 149 597 870 km away.",
        "ISBN 978-3-161-48410-1",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert_same_rows(
        redact_documents(documents(spark, cases), detector), enumerate(cases.values())
    )


def test_held_out_precision_and_recall(spark, detector):
    annotated = with_pii_spans(
        stored(
            generate_synthetic_examples(spark, 1600, seed=1).withColumn(
                "doc_id", lit(0)
            )
        ),
        detector,
    )
    assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(annotated))
    true_pos = false_neg = false_pos = 0
    for row in annotated.collect():
        expected, predicted = set(map(tuple, row.spans)), {
            tuple(span[:3]): span.certain for span in row.personal_data
        }
        true_pos = true_pos + len(expected & predicted.keys())
        false_neg = false_neg + len(expected - predicted.keys())
        false_pos += sum(
            not certain and span not in expected for span, certain in predicted.items()
        )
    assert (
        true_pos / (true_pos + false_neg) >= 0.93
        and true_pos / (true_pos + false_pos) >= 0.96
    )


def test_edge_case_texts_long_texts_and_duplicate_ids(spark, detector):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
    ]
    rows = (
        [(None, text, text) for text in unchanged]
        + 2 * [(1, "a@b.c", "[EMAIL]")]
        + [(1, " a@b.c", " [EMAIL]")]
    )
    rows += [
        (2, "a@b" + ".c" * 100_000, "[EMAIL]"),
        (3, "é a@b.c " * 5000, "é [EMAIL] " * 5000),
    ]
    docs = create_df(
        spark, rows, "doc_id long, text string, personal_data string"
    ).withColumn("key", lit(1))
    assert_same_rows(
        redact_documents(docs, detector), [(key, expected) for key, _, expected in rows]
    )
    assert redact_documents(docs.limit(0), detector).collect() == []


def test_untrained_detector_redacts_only_rule_based_spans(spark):
    untrained_detector = fit_detector(generate_synthetic_examples(spark, 0))
    docs = documents(spark, ["Phone: 415-555-0134, a@b.c"])
    assert redact_documents(docs, untrained_detector).collect() == [
        (0, "Phone: 415-555-0134, [EMAIL]")
    ]


def test_query_returns_all_rule_based_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "4111",
        "1111",
        "0",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b",
        ".c",
        "+1",
        *"@..--  ()_%x\n😀",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
    ]
    texts += [
        "".join(rng.choices("0123456789" * 3 + " -+", k=rng.randint(10, 24)))
        for _ in range(1000)
    ]
    n_adversarial = len(texts)
    texts += [row["text"] for row in read_sample_rows("documents")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = index_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    for key, text in enumerate(texts):
        spans = find_reference_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[key][:5] == (
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        ), text
        assert [
            span for span in result[key][5].split(",") if span in formatted_spans
        ] == formatted_spans
        assert key < n_adversarial or spans or not result[key][5]
