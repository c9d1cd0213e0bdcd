"""Finding benchmark passages in documents, by Wu-Manber multi-pattern search over words.

The method is that of Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The last few words of the
window under inspection, a *block*, tell how far the window can jump without passing a match. Where it cannot jump, the
block's hash selects the patterns that end in it, and comparing the words themselves confirms an occurrence.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_list_array,
    concat_ranges,
    iter_batch_slices,
    sorted_distinct,
)
from tillhouse.llm.runtime import ship_library, spare_name, stored
from tillhouse.llm.words import Words
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
BLOCK_WORDS = 3
# A text is cut into stretches of this many window positions, which are all searched in step.
STRETCH = 128


@dataclass(frozen=True)
class PatternTables:
    """The tables for all different patterns of one length. Each length has its own, so short ones slow no others."""

    length: int
    shifts: np.ndarray
    keys: (
        np.ndarray
    )  # Sorted: the hash of a pattern's last block, and within that bucket the hash of its other words.
    word_ids: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, words: Words, word_ids: np.ndarray, firsts: np.ndarray, length: int
    ) -> "PatternTables":
        """Tables for the patterns that start at the benchmark's words ``firsts``."""
        block = min(BLOCK_WORDS, length)
        shifts = np.full(
            1 << max(len(words).bit_length() + 4, 20),
            min(length - block + 1, 255),
            np.uint8,
        )
        for place in range(
            length - block + 1
        ):  # Later places overwrite earlier ones with smaller shifts.
            shifts[words.phrase_hashes(firsts + place, block) % len(shifts)] = min(
                length - block - place, 255
            )

        keys = _bucket_keys(words, firsts, length)
        order = np.argsort(keys, kind="stable")
        spelled = word_ids[firsts[order, None] + np.arange(length)]
        is_new = np.append(True, (spelled[1:] != spelled[:-1]).any(axis=1))
        item_offsets = np.append(np.flatnonzero(is_new), len(firsts))
        return cls(
            length,
            shifts,
            keys[order][is_new],
            spelled[is_new],
            item_offsets,
            words.text_of(firsts[order]),
        )

    def occurrences(
        self, words: Words, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the pattern of every occurrence."""
        firsts = self._stops(words)
        keys = _bucket_keys(words, firsts, self.length)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, side="right")
        firsts = np.repeat(firsts, high - low)
        patterns = concat_ranges(low, high - low)
        for place in range(self.length):
            same = pc.equal(
                words.spellings(firsts + place),
                vocabulary.take(self.word_ids[patterns, place]),
            )
            firsts = firsts[np.asarray(same)]
            patterns = patterns[np.asarray(same)]
        return firsts, patterns

    def _stops(self, words: Words) -> np.ndarray:
        """The windows that the shift table cannot rule out. Words that are jumped over are never hashed."""
        block = min(BLOCK_WORDS, self.length)
        n_windows = np.maximum(words.counts - self.length + 1, 0)
        n_stretches = -(-n_windows // STRETCH)
        at = np.repeat(words.offsets[:-1], n_stretches) + STRETCH * concat_ranges(
            np.zeros_like(n_stretches), n_stretches
        )
        ends = np.minimum(
            at + STRETCH, np.repeat(words.offsets[:-1] + n_windows, n_stretches)
        )
        stops = [at[:0]]
        while len(at):
            shifts = self.shifts[
                words.phrase_hashes(at + self.length - block, block) % len(self.shifts)
            ]
            stops.append(at[shifts == 0])
            at = at + np.maximum(shifts, 1)
            at, ends = at[at < ends], ends[at < ends]
        return np.concatenate(stops)


class BenchmarkMatcher:
    """Searches texts for every window of some benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = Words(texts, SEPARATORS)
        spelled = words.spellings(np.arange(len(words))).dictionary_encode()
        self._vocabulary = spelled.dictionary
        self._item_ids = item_ids
        self._tables = []
        lengths = np.minimum(words.counts, window)
        for length in sorted_distinct(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            firsts = concat_ranges(
                words.offsets[items], words.counts[items] - length + 1
            )
            self._tables.append(
                PatternTables.build(words, spelled.indices.to_numpy(), firsts, length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """For each text: ``n_words``, the positions of its ``hit_words``, and the ``item_ids`` that hit it."""
        words = Words(texts, SEPARATORS)
        n_items = max(len(self._item_ids), 1)
        is_hit = np.zeros(len(words), bool)
        texts_and_items = [np.empty(0, np.int64)]
        for tables in self._tables:
            firsts, patterns = tables.occurrences(words, self._vocabulary)
            for place in range(tables.length):
                is_hit[firsts + place] = True
            n_patterns = len(tables.keys)
            text, pattern = np.divmod(
                sorted_distinct(words.text_of(firsts) * n_patterns + patterns),
                n_patterns,
            )
            owners = tables.item_offsets[pattern + 1] - tables.item_offsets[pattern]
            items = tables.items[concat_ranges(tables.item_offsets[pattern], owners)]
            texts_and_items.append(np.repeat(text, owners) * n_items + items)

        hits = np.flatnonzero(is_hit)
        hit_text = words.text_of(hits)
        item_text, items = np.divmod(
            sorted_distinct(np.concatenate(texts_and_items)), n_items
        )
        fields = {
            "n_words": pa.array(words.counts),
            "hit_words": to_list_array(
                np.bincount(hit_text, minlength=len(texts)),
                hits - words.offsets[hit_text],
            ),
            "item_ids": to_list_array(
                np.bincount(item_text, minlength=len(texts)), self._item_ids.take(items)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    bytes_at_once: int = 4 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Every row with ``n_words``, ``hit_words`` (positions from 0), ``item_ids`` (sorted strings) and ``contaminated``.

    Words are runs of anything but ASCII spaces, controls and punctuation, with A to Z lower-cased. The patterns are
    all runs of ``window`` words in the ``benchmark`` of ``item_id`` and ``text``; a shorter item is one pattern. A word
    inside any occurrence is hit. A document is contaminated if it has hits on ``min_hit_percent`` of its words.

    The benchmark is broadcast in portions of about ``bytes_at_once``, each costing a pass over the documents. Null
    and blank texts have no words. An item without an id hits words but is not listed, and a repeated one is listed
    once. Repeated documents each get their row. Input columns with the new names are replaced.
    """
    if window < 1:
        raise ValueError("window must be positive")
    ship_library(documents.sparkSession)
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    n_portions = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / bytes_at_once
    )
    portion_of_item = pmod(xxhash64("item_id", "text"), lit(n_portions))
    first, *others = (
        items.filter(portion_of_item == portion).distinct()
        for portion in range(n_portions)
    )

    text, found, more, digest = col(text_col).cast("string"), *map(
        spare_name, ("found", "more", "digest")
    )
    searched = documents.withColumn(found, _search_benchmark_chunk(text, first, window))
    hit_words = col(f"{found}.hit_words")
    item_ids = col(f"{found}.item_ids")
    if others:
        hits = _find_hits_by_text(
            documents.select(text.alias("text")), others, window
        ).toDF(digest, more)
        searched = lookup(searched.withColumn(digest, sha2(text, 256)), hits, digest)
        hit_words = sort_array(
            array_union(hit_words, coalesce(f"{more}.hit_words", array()))
        )
        item_ids = concat(item_ids, coalesce(f"{more}.item_ids", array()))
    n_words = col(f"{found}.n_words")
    n_hit = size(hit_words).cast("long")
    results = {
        "n_words": n_words,
        "hit_words": hit_words,
        "item_ids": sort_array(array_distinct(array_compact(item_ids))),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    }
    return searched.withColumns(results).drop(found, more, digest)


def _bucket_keys(words: Words, firsts: np.ndarray, length: int) -> np.ndarray:
    head = length - min(BLOCK_WORDS, length)
    return (
        words.phrase_hashes(firsts + head, length - head) << 32
        | words.phrase_hashes(firsts, head) >> 32
    )


def _search_benchmark_chunk(text: Column, portion: DataFrame, window: int) -> Column:
    item_ids, texts = (
        column.combine_chunks()
        for column in portion.filter("text != ''").toArrow().columns
    )
    matcher = portion.sparkSession.sparkContext.broadcast(
        BenchmarkMatcher(item_ids, texts, window)
    )

    @arrow_udf("n_words long, hit_words array<long>, item_ids array<string>")
    def search(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher.value.search(batch[part])
                for part in iter_batch_slices(batch, 2 << 20)
            ]
        )

    # Otherwise a filter on the outcome would be given a search of its own.
    return search.asNondeterministic()(text)


def _find_hits_by_text(
    texts: DataFrame, portions: list[DataFrame], window: int
) -> DataFrame:
    """The digest of each text that any of the portions hits, and a struct of all their hits."""
    passes = (
        texts.select(
            sha2("text", 256), _search_benchmark_chunk(col("text"), portion, window)
        )
        for portion in portions
    )
    hits = union_all(
        stored(each.toDF("digest", "found").filter("size(found.hit_words) > 0"))
        for each in passes
    )
    merged = (
        flatten(collect_set(f"found.{field}")).alias(field)
        for field in ("hit_words", "item_ids")
    )
    return hits.groupBy("digest").agg(struct(*merged))
