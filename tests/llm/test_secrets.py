"""All credentials in this module are synthetic test data."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, read_sample_rows
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.secrets.automata import infer_automaton
from tillhouse.llm.secrets.examples import NON_SECRET_FAMILY, generate_seed_examples
from tillhouse.llm.secrets.scan import fit_formats, label_by_rules, with_secrets
from tillhouse.llm.spans import redact_spans

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return fit_formats()


def test_automaton_keeps_fixed_prefix_and_loops_on_random_suffix():
    rng = random.Random(0)
    shapes = Counter(
        "G_" + "".join(rng.choices("0a", [3, 1], k=int(rng.expovariate(0.05))))
        for _ in range(2000)
    )
    automaton = infer_automaton(shapes)
    assert (
        len(automaton.moves) == 3
        and automaton.moves[2]["0"][0] == automaton.moves[2]["a"][0] == 2
    )
    assert math.exp(automaton.moves[2]["0"][1]) == pytest.approx(
        0.75 * math.exp(-0.05), abs=0.01
    )
    assert all(
        sum(math.exp(log_prob) for _, log_prob in edges.values()) == pytest.approx(1)
        for edges in automaton.moves
    )


def test_held_out_accuracy(model):
    for family, values in generate_seed_examples(seed=1).items():
        flagged_rate = sum(model.score(value)[1] >= 7 for value in values) / len(values)
        assert (
            flagged_rate <= 0.01
            if family.startswith(NON_SECRET_FAMILY)
            else flagged_rate >= 0.8
        ), (family, flagged_rate)


@pytest.mark.parametrize(
    "value",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS",
        "//www.example.com/2024/05/some-long-title.html",
        "/usr/local/lib/python3.11/site-packages",
        "org.example.sql.execution.HashAggregateExec",
        "MAX_PARTITION_BYTES_DEFAULT",
        "123e4567-e89b-12d3-a456-426614174000",
        "3.14159265358979323846264338",
    ],
)
def test_non_secret_strings_are_not_flagged(model, value):
    assert model.score(value)[1] < 7


def test_learns_new_format_from_labels(spark, model):
    rng = random.Random(0)
    groups = [
        "".join(rng.choices("MNPQRSTVWX", k=3)) + f"_{rng.randrange(10)}"
        for _ in range(100)
    ]
    values = ["-".join(rng.sample(groups, 4)) for _ in range(201)]
    rows = [("licence", value) for value in values[1:]] + [
        ("licence", None),
        (None, values[0]),
        ("licence", "é" * 30),
    ]
    family, log_odds = fit_formats(
        create_df(spark, rows, "family string, value string")
    ).score(values[0])
    assert family == "licence" and log_odds >= 7 > model.score(values[0])[1]


def test_learns_short_keys_from_rule_labels_and_detects_them_without_keyword(spark):
    rng = random.Random(0)
    keys = ["".join(rng.choices(ascii_letters + digits, k=16)) for _ in range(400)]
    docs = documents(
        spark,
        [f"use {key} today" for key in keys[:100]]
        + [f"token={key}" for key in keys[100:]],
    )
    rows = (
        with_secrets(docs, fit_formats(label_by_rules(docs)))
        .filter("doc_id < 100")
        .collect()
    )
    span_counts = Counter(
        (span.kind, span.start, span.end) for row in rows for span in row.secrets
    )
    assert set(span_counts) == {("format", 4, 20)} and span_counts.total() >= 80


def test_detects_min_length_credentials_without_false_positives(spark):
    rng = random.Random(0)
    codes = [
        "{}{}_{}+{}".format(*rng.choices("MNPQRSTVWX", k=2), *rng.choices(digits, k=2))
        for _ in range(201)
    ]
    model = fit_formats(
        create_df(
            spark, [("code", code) for code in codes[1:]], "family string, value string"
        )
    )
    clean_texts = [
        row["text"]
        for row in read_sample_rows("documents")
        if not find_reference_spans(row["text"])
    ]
    rows = with_secrets(
        documents(spark, [f"enter {codes[0]}.", *clean_texts]), model
    ).collect()
    assert [
        (row.doc_id, span.family, *span[1:3]) for row in rows for span in row.secrets
    ] == [(0, "code", 6, 12)]


def test_format_matches_supplement_rule_matches_and_can_be_redacted(spark, model):
    token = generate_seed_examples(seed=2)["repository_token"][0]
    text = f"😀 use {token}. Or password = 'hunter22', {'3fa9' * 8}"
    docs = documents(spark, [text, None]).withColumn("secrets", lit(1))
    redacted_df = with_secrets(docs.union(docs), model).select(
        redact_spans(col("text"), col("secrets"))
    )
    assert [row[0] for row in redacted_df.collect()] == 2 * [
        "😀 use [FORMAT]. Or [ASSIGN]', [HEX]",
        None,
    ]
    assert label_by_rules(docs).collect() == [
        (NON_SECRET_FAMILY, token),
        ("assign", "hunter22"),
        ("hex", "3fa9" * 8),
    ]


def test_secret_spans_query_preserves_all_rule_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "ſecret",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123abcd0123", *"\"' =:\n😀x"]
    texts = [*EDGE_CASE_TEXTS, "token=token = abcdefgh", "f" * 200_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    clean_texts = [
        row["text"]
        for row in read_sample_rows("documents")
        if not find_reference_spans(row["text"])
    ]
    documents(spark, texts + clean_texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = index_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = find_reference_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[doc_id][:4] == (
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in result[doc_id][4].split(",")
            if span and not span.startswith("format")
        ] == formatted_spans
    assert not any(result[doc_id][4] for doc_id in range(len(texts), len(result)))


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert with_secrets(empty_df, fit_formats(label_by_rules(empty_df))).collect() == []
