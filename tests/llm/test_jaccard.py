import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, sample_dir
from tillhouse.llm import linking, queries
from tillhouse.llm.jaccard import choose_size_boundary, find_jaccard_components


def brute_force_jaccard(texts: dict, width: int = 5, min_percent: int = 75) -> dict:
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    def is_linked(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {key: extract_shingles(text) for key, text in texts.items()}
    components = brute_force_components(shingle_sets, is_linked)
    return {
        key: (len(shingle_sets[key]), root, n_links)
        for key, (n_links, root) in components.items()
    }


def generate_near_duplicate_texts() -> list:
    """Generate duplicates, a dense cluster, a long chain, boilerplate, templates and pairs around the threshold."""
    rng = random.Random(0)
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "ONE",
        "one two",
        "two one",
        "a b c d e",
        "A\tb\nc\vd\fe\r",
        "É",
        "é",
    ]
    texts += [
        apply_random_edits(generate_text(3, 120), seed, seed % 5) for seed in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 330, 6)]
    texts += [f"{boilerplate} {generate_text(100 + seed, seed)}" for seed in range(40)]
    texts += [
        " ".join(generate_text(4, 200).split()[:length])
        for length in (7, 8, 10, 12, 78, 79, 104, 137, 138)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 40))) for _ in range(80)]
    texts += [
        f"{generate_text(5, 50)} page{seed % 15} {generate_text(6 + seed % 2, 4)}"
        for seed in range(40)
    ]
    texts += [
        generate_text(8, 44),
        *(
            f"{generate_text(8 + seed % 2, 44)} {generate_text(200 + seed, 10)}"
            for seed in range(12)
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "boundary", [None, 0, 256], ids=["by cost", "all large", "all small"]
)
def test_links_match_brute_force_for_each_size_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(linking, "PART_MEMBERS", 16)
    texts = generate_near_duplicate_texts()
    assert index_by_id(
        find_jaccard_components(documents(spark, texts), boundary=boundary)
    ) == brute_force_jaccard(dict(enumerate(texts)))


def test_dense_cluster_has_exact_link_counts_and_skips_core_comparisons(
    spark, tile_rows
):
    core = [apply_random_edits(generate_text(1, 300), seed, 3) for seed in range(400)]
    border = [
        apply_random_edits(generate_text(1, 300), 1000 + n_edits, n_edits)
        for n_edits in range(4, 13)
    ]
    texts = [*border[::2], *core, *core[:10], *border[1::2]]
    assert index_by_id(
        find_jaccard_components(documents(spark, texts))
    ) == brute_force_jaccard(dict(enumerate(texts)))
    assert tile_rows[0] < 5 * len(texts)


def test_threshold_reachable_with_single_shared_shingle(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(60)]
    components = find_jaccard_components(
        documents(spark, texts), width=2, min_percent=45, boundary=256
    )
    assert index_by_id(components) == brute_force_jaccard(dict(enumerate(texts)), 2, 45)


def test_query_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert index_by_id(
        queries.jaccard_join(spark, sample_dir("sf0.01"))
    ) == brute_force_jaccard(texts)


def test_size_boundary_increases_with_scan_cost(spark):
    def compute_boundary(list_length):
        set_stats = spark.range(2, 400).selectExpr(
            "id AS prefix_length", f"id * {list_length} AS scan_cost"
        )
        return choose_size_boundary(set_stats)

    assert [compute_boundary(length) for length in (2, 200, 2000, 100_000)] == [
        0,
        4,
        40,
        256,
    ]


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (-3, f"{text} more"),
        (7, other_text),
        (7, "short"),
        (8, None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit("x") for name in ("id", "size")}
    )
    expected = [
        (None, 96, None, 0),
        *2 * [(5, 96, -3, 2)],
        (-3, 97, -3, 2),
        (7, 96, 7, 0),
        (7, 1, 7, 0),
        (8, 0, 8, 0),
    ]
    assert_same_rows(find_jaccard_components(docs), expected)


def test_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []
