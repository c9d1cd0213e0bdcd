"""Small test corpora and reference implementations. All texts here are synthetic."""

import random
import string
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, sample_dir

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG_TEXTS = ["x" * 300_000, "ab " * 100_000]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 日本語 😀 ΟΔΟΣ",
    "nul\0byte \x1c\x85\xa0 here",
    *LONG_TEXTS,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def index_by_id(df: DataFrame) -> dict:
    """Map each row's first column, which must be unique, to a tuple of its remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def read_sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir('sf0.01')}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(
    items: dict, is_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each id's degree and the minimum id in its connected component."""
    neighbours = {key: [] for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].append(right)
            neighbours[right].append(left)
    roots = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key] = root
                stack += neighbours[key]
    return {key: (len(neighbours[key]), roots[key]) for key in items}
