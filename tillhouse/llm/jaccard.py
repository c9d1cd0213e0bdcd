"""Exact Jaccard similarity self-join on word shingles, using the size-aware heavy-light algorithm.

With shingles in a global order, two similar sets share at least two shingles in their prefixes. That overlap join
follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018):

* a *small* set enumerates every two-element subset of its prefix and joins other small sets on those subsets;
* a *large* set has too many subsets, so it scans the inverted list of each shingle in its prefix instead;
* the size boundary between the two is chosen to minimize the total estimated cost.

Shingles are compared by 64-bit hashes. Inverted lists, candidates and matches are never truncated.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array, iter_batch_slices
from tillhouse.llm.linking import (
    link_items,
    count_pairwise_overlaps,
    propagate_links_to_duplicates,
)
from tillhouse.llm.runtime import ship_library, stored
from tillhouse.llm.words import Words, shingle_sets
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import releasing_scratch

SUBSET_SIZE = 2
# Relative cost: a subset is a row that is shuffled twice, while an inverted list step is one cell of a matrix product.
STEPS_PER_SUBSET = 100
# Sets with longer prefixes are always treated as large, which keeps the subsets per set under 33,000.
MAX_SMALL_PREFIX_LENGTH = 256
# The prefilter extends the minimum safe prefix by the required overlap divided by this value. The margin
# filters out documents that share only a line or a passage.
PREFILTER_MARGIN = 12


def find_jaccard_components(
    documents: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    boundary: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct ``width``-word n-grams, split on ASCII whitespace with A to Z lowercased; a
    shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least ``min_percent``
    percent. ``component_id`` is the minimum id in the connected component. ``boundary`` overrides the maximum prefix
    length of a small set, which affects performance but never the result.

    A null or blank text has an empty set and no links. A row with a null id has no links and a null component.
    Repeated rows are treated as exact duplicates. If one id has different texts, each row keeps its own size and
    exact duplicates, and one of the texts determines the id's other links. Other columns are ignored.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    ship_library(documents.sparkSession)
    texts = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("string").alias("text")
    )
    summaries = stored(
        _shingle_texts(texts, width, kept_length=lambda size: 0).drop("shingles")
    )
    unique_docs = summaries.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "size"
    )
    unique_docs = stored(
        unique_docs.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    prefixes = _shingle_texts(
        texts, width, partial(_prefilter_prefix_length, min_percent=min_percent)
    )
    with releasing_scratch(documents.sparkSession, keep_last=True):
        candidates = stored(_prefilter_candidates(unique_docs, prefixes, min_percent))
        sets = stored(
            _sort_shingles_by_frequency(
                candidates,
                _build_full_shingle_sets(texts, candidates, width),
                min_percent,
            )
        )
        links = stored(_link_sets(sets, boundary, min_percent))
    return propagate_links_to_duplicates(summaries, unique_docs, links).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the prefix length cutoff that maximizes the savings of subset enumeration over inverted list scans."""
    length = col("prefix_length")
    saving_expr = F.sum(col("scan_cost") - STEPS_PER_SUBSET * length * (length - 1) / 2)
    savings = np.zeros(MAX_SMALL_PREFIX_LENGTH + 1)
    for prefix_length, saving in (
        sets.filter(length <= MAX_SMALL_PREFIX_LENGTH)
        .groupBy(length)
        .agg(saving_expr)
        .collect()
    ):
        savings[prefix_length] = saving
    return int(np.cumsum(savings).argmax())


def _required_overlap(size: Column, min_percent: int) -> Column:
    """Return the minimum overlap needed for a match, which is also the minimum size of a matching set."""
    return ceil(size * min_percent / 100)


def _prefilter_prefix_length(size: int, min_percent: int) -> int:
    min_overlap = -(-size * min_percent // 100)
    return size - min_overlap + -(-min_overlap // PREFILTER_MARGIN)


def _shingle_texts(
    texts: DataFrame, width: int, kept_length=lambda size: size
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``fingerprint`` and leading ``shingles`` in hash order."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            words = Words(chunk["text"])
            sets = shingle_sets(words.hashes(), words.offsets, width)
            prefixes = [shingles[: kept_length(len(shingles))] for shingles in sets]
            is_unlinkable = (words.counts == 0) | chunk["id"].is_null().to_numpy(
                zero_copy_only=False
            )
            fingerprints = [
                blake2b(shingles, digest_size=16).digest() for shingles in sets
            ]
            yield (
                chunk.drop_columns("text")
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "fingerprint",
                    pa.array(fingerprints, pa.binary(), mask=is_unlinkable),
                )
                .append_column(
                    "shingles",
                    to_list_array(
                        list(map(len, prefixes)),
                        np.concatenate(prefixes).view(np.int64),
                    ),
                )
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        shingle_batches,
        f"{passthrough_ddl}, size long, fingerprint binary, shingles array<long>",
    )


def _prefilter_candidates(
    unique_docs: DataFrame, prefixes: DataFrame, min_percent: int
) -> DataFrame:
    """Return the deduplicated documents that could have a match, using under a third of their shingles.

    In hash order, the prefixes of two similar sets overlap by at least the smaller set's margin. Counting the
    shingles unique to one set takes two aggregations and no join, so frequent shingles add no extra cost.
    """
    valid_prefixes = prefixes.filter("fingerprint IS NOT NULL").selectExpr(
        "id", "xxhash64(fingerprint) AS owner", "shingles"
    )
    shingle_stats = valid_prefixes.withColumn("shingle", explode("shingles")).groupBy(
        "shingle"
    )
    shingle_stats = shingle_stats.agg(
        F.min("id").alias("id"), expr("min(owner) = max(owner) AS is_alone")
    )
    unshared_counts = (
        shingle_stats.filter("is_alone").groupBy("id").agg(count("*").alias("unshared"))
    )
    min_overlap = _required_overlap(col("size"), min_percent)
    n_shared = (
        col("size")
        - min_overlap
        + ceil(min_overlap / PREFILTER_MARGIN)
        - coalesce("unshared", lit(0))
    )
    min_margin = ceil(_required_overlap(min_overlap, min_percent) / PREFILTER_MARGIN)
    candidates = unique_docs.join(unshared_counts, "id", "left").filter(
        n_shared >= min_margin
    )
    return (
        candidates.groupBy("id")
        .agg(expr("min(struct(fingerprint, size, copies)) AS own"))
        .select("id", "own.*")
    )


def _build_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return each candidate's full ``shingles``, one row per id even if the id is duplicated in the input."""
    # The ids are unique and small, so use a shuffle hash join to avoid sorting the texts.
    candidate_texts = texts.join(
        candidates.selectExpr("id", "fingerprint AS wanted").hint("shuffle_hash"), "id"
    ).distinct()
    return stored(
        _shingle_texts(candidate_texts, width)
        .filter("fingerprint = wanted")
        .select("id", "shingles")
    )


def _sort_shingles_by_frequency(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Sort each set's shared shingles by ascending document frequency to keep boilerplate out of the prefixes.

    Shingles unique to one set would sort first and match nothing, so dropping them only shortens the prefix.
    ``scan_cost`` estimates the total length of the prefix's inverted lists.
    """
    exploded = sets.select("id", explode("shingles").alias("shingle"))
    frequencies = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Each join task holds few shingles of any one set, so partial aggregation before the shuffle would only add bytes.
    ranked = (
        lookup(exploded, frequencies, "shingle", "inner")
        .repartition("id")
        .groupBy("id")
    )
    ranked = ranked.agg(
        sort_array(collect_list(struct("holders", "shingle"))).alias("ranked")
    )
    overlap_slack = F.size("shingles") - _required_overlap(col("size"), min_percent)
    return (
        ranked.join(candidates.select("id", "copies", "size"), "id")
        .withColumn("shingles", array_distinct("ranked.shingle"))
        .filter(overlap_slack >= 0)
        .withColumn(
            "prefix_length",
            least(overlap_slack + SUBSET_SIZE, F.size("shingles")).cast("int"),
        )
        .withColumn(
            "scan_cost",
            expr(
                "aggregate(slice(ranked.holders, 1, prefix_length), 0L, (sum, n) -> sum + n)"
            ),
        )
        .drop("ranked")
    )


def _link_sets(sets: DataFrame, boundary: int | None, min_percent: int) -> DataFrame:
    """Return each set's ``component_id`` and its ``n_links`` to documents with a different set.

    Pages generated from one template differ only in shingles unique to each page. When such pages meet the threshold,
    the join cannot distinguish them from exact duplicates, so only one representative per group is joined.
    """
    n_shared = F.size("shingles").cast("long")
    can_deduplicate = 100 * n_shared >= min_percent * (2 * col("size") - n_shared)
    hashes = (
        xxhash64(lit(seed), "size", "shingles", when(~can_deduplicate, col("id")))
        for seed in (1, 2)
    )
    fingerprints = sets.select("id", "copies", struct(*hashes).alias("fingerprint"))
    representatives = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.sum("copies").alias("copies")
        )
    )
    sets = stored(sets.drop("copies").join(representatives.drop("fingerprint"), "id"))

    postings = _build_postings(
        sets, choose_size_boundary(sets) if boundary is None else boundary, min_percent
    )
    items = sets.select("id", "copies", "size", "shingles")
    is_similar, is_central = (
        partial(comparison, min_percent=min_percent)
        for comparison in (_meets_jaccard_threshold, _is_near_centroid)
    )
    links = link_items(items, postings, ["key"], is_similar, is_central)
    return propagate_links_to_duplicates(
        fingerprints, representatives, links
    ).selectExpr("id", "n_links - copies + 1 AS n_links", "component_id")


def _build_postings(sets: DataFrame, boundary: int, min_percent: int) -> DataFrame:
    """Index every set by its prefix shingles. Only large sets probe those keys; small sets probe by subset hash."""
    is_small = (col("prefix_length") <= boundary) & (
        _required_overlap(col("size"), min_percent) >= SUBSET_SIZE
    )
    subsets_sql = "flatten(transform(prefix, (last, at) -> transform(slice(prefix, 1, at), one -> xxhash64(one, last))))"
    return (
        sets.withColumns(
            {"small": is_small, "prefix": F.slice("shingles", 1, col("prefix_length"))}
        )
        .selectExpr(
            "*",
            f"posexplode(IF(small, concat(prefix, {subsets_sql}), prefix)) AS (position, key)",
        )
        .selectExpr(
            "key", "id", "size", "NOT small OR position >= prefix_length AS probes"
        )
    )


def _meets_jaccard_threshold(
    left: pa.Table, right: pa.Table, min_percent: int
) -> np.ndarray:
    overlaps = count_pairwise_overlaps(left["shingles"], right["shingles"])
    return 100 * overlaps >= min_percent * (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - overlaps
    )


def _is_near_centroid(sample: pa.Table, sets: pa.Table, min_percent: int) -> np.ndarray:
    """Flag the sets within half the allowed distance of the centroid (the shingles in a majority of the sample).

    For any two sets, the intersection is at least the centroid minus the shingles either is missing, and the union is
    at most the centroid plus their extra shingles.
    """
    shingles, frequencies = np.unique(
        pc.list_flatten(sample["shingles"]).to_numpy(), return_counts=True
    )
    centroid = shingles[2 * frequencies > len(sample)]
    overlaps = count_pairwise_overlaps(
        sets["shingles"], pa.chunked_array([to_list_array([len(centroid)], centroid)])
    )[:, 0]
    n_missing = len(centroid) - overlaps
    n_extra = sets["size"].to_numpy() - overlaps
    return 2 * (100 * n_missing + min_percent * n_extra) <= (100 - min_percent) * len(
        centroid
    )
