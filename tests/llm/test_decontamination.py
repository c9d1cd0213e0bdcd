import random
import re
from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, sample_dir
from tillhouse.llm import queries
from tillhouse.llm.decontamination import BenchmarkMatcher, with_contamination
from tillhouse.llm.words import Words

BENCHMARK_SCHEMA = "item_id long, text string"


def make_brute_force_matcher(items: list[tuple], window: int = 13):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))

    def match_text(text):
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        return (
            len(words),
            sorted(hits),
            sorted(map(str, matched_ids - {None})),
            20 * len(hits) >= max(len(words), 1),
        )

    return match_text


@pytest.mark.parametrize(
    "bytes_at_once", [1 << 20, 300], ids=["one portion", "several portions"]
)
def test_hits_match_brute_force(spark, bytes_at_once):
    long_text = generate_text(1, 40)
    ngram = generate_text(2, 13)
    items = [(10, long_text), (9, f"{long_text} again"), (9, long_text), (2, ngram)]
    items += [(3, "Ünï, çödé!"), (4, "one"), (5, "?!"), (6, None)]
    items += [(None, "no id at all"), (7, "ab " * 15)]
    first_half = " ".join(ngram.split()[:6])
    second_half = " ".join(ngram.split()[6:])
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper().replace(" ", "_-\n"),
        long_text[30:-30],
        first_half,
        second_half,
    ]
    texts += ["ünï çödé", "No id, at all"]
    texts += [
        f"{ngram} {generate_text(3, 247)}",
        f"{generate_text(3, 248)} {ngram}",
        f"{ngram} one {long_text}",
    ]
    docs = documents(spark, texts).withColumns(
        {"n_words": lit("old"), "doc_id": lit(None)}
    )
    flagged = with_contamination(
        docs.union(docs),
        create_df(spark, items, BENCHMARK_SCHEMA),
        bytes_at_once=bytes_at_once,
    )
    match_text = make_brute_force_matcher(items)
    expected = 2 * [(text, *match_text(text)) for text in texts]
    assert_same_rows(
        flagged.select("text", "n_words", "hit_words", "item_ids", "contaminated"),
        expected,
    )
    assert [match_text(text)[3] for text in texts[-3:-1]] == [True, False]


@pytest.mark.parametrize("seed", range(20))
def test_window_shifts_never_skip_a_match(seed):
    rng = random.Random(seed)
    window = rng.randint(1, 9)
    letters = "abcdefgh"[: rng.randint(2, 8)]
    items = [
        (str(key), " ".join(rng.choices(letters, k=rng.randint(1, 12))))
        for key in range(4)
    ]
    texts = [
        " ".join(
            rng.choices([*letters * 30, *dict(items).values()], k=rng.randint(0, 400))
        )
        for _ in range(10)
    ]
    matches = (
        BenchmarkMatcher(*map(pa.array, zip(*items)), window)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert [tuple(row.values()) for row in matches] == [
        make_brute_force_matcher(items, window)(text)[:3] for text in texts
    ]


def test_search_skips_most_words_of_clean_text():
    matcher = BenchmarkMatcher(pa.array(["1"]), pa.array([generate_text(1, 500)]), 13)
    with patch.object(
        Words, "hashes", autospec=True, side_effect=Words.hashes
    ) as hashes_spy:
        matcher.search(pa.array([generate_text(2, 20_000)]))
    assert sum(len(call.args[1]) for call in hashes_spy.call_args_list) < 20_000 / 3


def test_empty_tables(spark):
    docs = documents(spark, ["some words"])
    items = create_df(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    assert with_contamination(docs, items.limit(0)).collect() == [
        (0, "some words", 2, [], [], False)
    ]
    assert with_contamination(docs.limit(0), items).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark):
    flagged = with_contamination(
        documents(spark, ["a"]), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    )
    plan = get_executed_plan(flagged.filter("NOT contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_brute_force(spark):
    match_text = make_brute_force_matcher(
        [tuple(row.values()) for row in read_sample_rows("benchmark")]
    )
    expected = {}
    for row in read_sample_rows("documents"):
        n_words, hits, item_ids, contaminated = match_text(row["text"])
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected[row["doc_id"]] = (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            contaminated,
        )
    assert (
        index_by_id(queries.benchmark_contamination(spark, sample_dir("sf0.01")))
        == expected
    )
    assert any(row[-1] for row in expected.values())
