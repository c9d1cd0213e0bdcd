"""Compute link counts and connected components from an inverted index without materializing pairs.

Near-duplicates co-occur in many inverted lists. Lists with the same minimum member are therefore merged into one
*block*, so an item is shuffled to a few blocks rather than to each of its lists. A large block is split into
partitions, and each pair of partitions forms a *tile* that one task compares exactly. A tile returns one row per linked
member, regardless of its number of links.

The tile count is quadratic in block size, so an oversized block is first searched for a *clique*: members so close to
one centroid that every pair must be linked. Those links are counted arithmetically, and tiles compare only the
remaining pairs. Cliques affect performance, never which pairs are similar.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sorted_distinct
from tillhouse.llm.runtime import stored
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import lookup

# Target members per block partition. A partition holds fewer if their total element count exceeds PART_NUMBERS.
PART_MEMBERS = 512
PART_NUMBERS = 1 << 20
# If the target exceeds the average number of members per task, it is reduced to that average, down to this minimum.
FEWEST_PART_MEMBERS = 64
# A block with more partitions than this is oversized. Its centroid is estimated from about CENTRE_SAMPLE members.
CROWDED_PARTS = 4
CENTRE_SAMPLE = 24
# Number of inverted lists per matrix multiplication when counting overlaps.
LISTS_AT_ONCE = 4096

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

_LINKS = "id long, root long, n_links long"


def link_items(
    items: DataFrame,
    postings: DataFrame,
    keys: Sequence[str],
    is_similar: Comparison,
    is_central: Comparison,
) -> DataFrame:
    """Compare items that share an inverted list. Return ``id``, ``n_links`` and ``component_id`` for linked items.

    ``items`` has a unique ``id``, the number of ``copies`` it represents, and the columns the comparisons read.
    ``is_similar`` takes two tables of items and returns a boolean matrix of linked pairs. ``is_central`` takes a sample
    and a table of items, and flags those so close to the sample's centroid that any two flagged items must be linked.
    Each row of ``postings`` adds an ``id`` with ``size`` elements to the inverted list identified by ``keys``. A list
    is used only if ``probes`` is true for at least one of its postings.
    """
    members = _get_block_members(postings, keys)
    cliques = _find_cliques(items, members, is_central)
    members = members.join(cliques.selectExpr("id", "root AS clique"), "id", "left")
    tiles = _tiles(items, members).groupBy("block", "low_part", "high_part")
    links = stored(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, is_similar), _LINKS)
    ).unionByName(cliques)
    roots = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return degrees.join(roots, "id", "left").select(
        "id", "n_links", coalesce("root", "id").alias("component_id")
    )


def propagate_links_to_duplicates(
    rows: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each row the ``n_links`` and ``component_id`` of the representative with the same ``fingerprint``.

    Duplicates also count as linked to each other. A row with a null fingerprint forms a singleton component.
    """
    links_by_fingerprint = representatives.join(links, "id", "left").select(
        "fingerprint",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    return lookup(
        rows, links_by_fingerprint.filter("n_links > 0"), "fingerprint"
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )


def count_pairwise_overlaps(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and the sets in ``right``.

    Each element present on both sides has an inverted list, stored as a column of a binary incidence matrix. One
    matrix product scans thousands of these lists for all sets at once.
    """
    sides = [
        (pc.list_parent_indices(sets).to_numpy(), pc.list_flatten(sets).to_numpy())
        for sets in (left, right)
    ]
    shared_elements = np.intersect1d(
        *(sorted_distinct(elements) for _, elements in sides), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_elements), LISTS_AT_ONCE):
        batch = shared_elements[start : start + LISTS_AT_ONCE]
        counts += (
            _build_incidence_matrix(batch, len(left), *sides[0])
            @ _build_incidence_matrix(batch, len(right), *sides[1]).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(
    vocabulary: np.ndarray, n_sets: int, set_indices: np.ndarray, elements: np.ndarray
) -> np.ndarray:
    in_range = np.flatnonzero(
        (elements >= vocabulary[0]) & (elements <= vocabulary[-1])
    )
    columns = np.searchsorted(vocabulary, elements[in_range])
    is_match = vocabulary[columns] == elements[in_range]
    matrix = np.zeros((n_sets, len(vocabulary)), np.float32)
    matrix[set_indices[in_range][is_match], columns[is_match]] = 1
    return matrix


def _get_block_members(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``block`` and member ``id``, with the ``load`` that the member adds to a partition."""
    inverted_lists = postings.groupBy(*keys).agg(
        expr("min(IF(probes, id, NULL)) AS block"), count("*").alias("members")
    )
    blocks = inverted_lists.filter("members > 1 AND block IS NOT NULL").drop("members")
    members = stored(
        lookup(postings, blocks, keys, "inner").select("block", "id", "size").distinct()
    )
    members_per_task = members.count() // int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_size = min(max(members_per_task, FEWEST_PART_MEMBERS), PART_MEMBERS)
    return members.select(
        "block",
        "id",
        greatest("size", lit(PART_NUMBERS // partition_size)).alias("load"),
    )


def _num_partitions_for_load(load: Column) -> Column:
    return ceil(load / PART_NUMBERS)


def _find_cliques(
    items: DataFrame, members: DataFrame, is_central: Comparison
) -> DataFrame:
    """Return each clique member with the clique's minimum id as ``root`` and its ``n_links`` within the clique.

    An item is tested only in the largest of its oversized blocks, so cliques are disjoint.
    """
    blocks = members.groupBy("block").agg(F.sum("load").alias("block_load"))
    oversized = lookup(
        members,
        blocks.filter(_num_partitions_for_load(col("block_load")) > CROWDED_PARTS),
        "block",
        "inner",
    )
    largest_block = expr("max(struct(block_load, block, load)) AS largest")
    assignments = stored(
        oversized.groupBy("id")
        .agg(largest_block)
        .select("id", "largest.block", "largest.load")
    )
    if assignments.isEmpty():
        return create_empty_df(items.sparkSession, StructType.fromDDL(_LINKS))

    def flag_central_items(rows: pa.Table) -> pa.Table:
        sample = rows.filter(rows["in_sample"]).sort_by("id")
        flagged = rows.select(["id", "block", "copies"]).append_column(
            "is_central", pa.array(is_central(sample, rows))
        )
        return flagged.filter(rows["is_own"])

    partitions = items.join(_partition_with_shared_sample(assignments), "id").groupBy(
        "block", "part"
    )
    flagged = partitions.applyInArrow(
        flag_central_items, "id long, block long, copies long, is_central boolean"
    ).groupBy("id", "block")
    # An id shared by several items is ambiguous, so it falls back to tile comparison.
    flagged = flagged.agg(
        F.sum("copies").alias("copies"),
        expr("bool_and(is_central) AND count(*) = 1 AS is_central"),
    )
    clique_members = stored(flagged.filter("is_central"))
    totals = clique_members.groupBy("block").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    cliques = lookup(clique_members, totals, "block").selectExpr(
        "id", "root", "total - copies AS n_links"
    )
    return stored(cliques.filter("n_links > 0"))


def _partition_with_shared_sample(members: DataFrame) -> DataFrame:
    """Hash-partition each block and replicate one sample to every partition, so all compute the same centroid."""
    blocks = members.groupBy("block").agg(
        _num_partitions_for_load(F.sum("load")).alias("parts"),
        count("*").alias("n_members"),
        F.min("id").alias("least_id"),
    )
    assignment_cols = {
        "own_part": expr("pmod(xxhash64(id), parts)"),
        "in_sample": expr(
            f"id = least_id OR pmod(xxhash64(block, id), n_members) < {CENTRE_SAMPLE}"
        ),
    }
    return (
        lookup(members, blocks, "block")
        .withColumns(assignment_cols)
        .withColumn(
            "part",
            expr("explode(IF(in_sample, sequence(0, parts - 1), array(own_part)))"),
        )
        .selectExpr("id", "block", "part", "in_sample", "part = own_part AS is_own")
    )


def _assign_block_partitions(members: DataFrame) -> DataFrame:
    """Return each item's ``places``: per block, its ``part`` and the number of leading partitions to compare it with.

    A block's *core* is its largest clique, and its *rim* is the remaining members. Rim partitions are numbered first
    and compared with all partitions. Core partitions are compared only with rim partitions, so a block with no rim
    needs no tiles.
    """
    loads = members.groupBy("block", "clique").agg(F.sum("load").alias("load"))
    largest_clique = expr(
        "max(struct(IF(clique IS NULL, 0, load) AS load, clique)) AS core"
    )
    blocks = (
        loads.groupBy("block")
        .agg(largest_clique, F.sum("load").alias("block_load"))
        .select(
            "block",
            col("core.clique").alias("core"),
            _num_partitions_for_load(col("core.load")).alias("core_parts"),
            _num_partitions_for_load(col("block_load") - col("core.load")).alias(
                "rim_parts"
            ),
        )
    )
    core_sql = "struct(block, rim_parts + pmod(xxhash64(id), core_parts) AS part, rim_parts AS meets)"
    rim_sql = "struct(block, pmod(xxhash64(id), rim_parts) AS part, rim_parts + core_parts AS meets)"
    grouped_members = lookup(
        members, blocks.filter("rim_parts > 0"), "block", "inner"
    ).groupBy("id", "clique")
    return grouped_members.agg(
        expr(
            f"sort_array(collect_list(IF(clique = core, {core_sql}, {rim_sql}))) AS places"
        )
    )


def _tiles(items: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each item to each of its tiles, along with the ``earlier`` blocks it also belongs to."""
    return (
        items.join(_assign_block_partitions(members), "id")
        .select("*", posexplode("places").alias("n_earlier", "place"))
        .selectExpr(
            *items.columns,
            "coalesce(clique, id) AS clique",
            "place.block",
            "slice(places.block, 1, n_earlier) AS earlier",
            "place.part",
            "explode(sequence(0, place.meets - 1)) AS other_part",
        )
        .withColumns(
            {
                "low_part": least("part", "other_part"),
                "high_part": greatest("part", "other_part"),
            }
        )
    )


def _compare_tile(tile: pa.Table, is_similar: Comparison) -> pa.Table:
    """Return each linked member's link count outside its clique and the minimum id of its component in this tile."""
    tile = tile.sort_by("part")
    ids, copies, partitions, cliques = (
        tile[name].to_numpy() for name in ("id", "copies", "part", "clique")
    )
    split = int(np.searchsorted(partitions, tile["high_part"][0].as_py()))
    is_diagonal = tile["low_part"][0] == tile["high_part"][0]
    left = tile if is_diagonal else tile[:split]
    right = tile[split:]
    adjacency = (
        is_similar(left, right) if len(left) and len(right) else np.zeros((0, 0), bool)
    )
    if is_diagonal:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        adjacency &= np.not_equal.outer(cliques[: len(left)], cliques[split:])
        # Two items may share several blocks. Count their link only in the first.
        adjacency &= count_pairwise_overlaps(left["earlier"], right["earlier"]) == 0
    left_idx, right_idx = np.nonzero(adjacency)
    src = np.concatenate([left_idx, right_idx + split])
    dst = np.concatenate([right_idx + split, left_idx])
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    has_links = n_links > 0
    return pa.table(
        {
            "id": ids[has_links],
            "root": _find_component_roots(ids, src, dst)[has_links],
            "n_links": n_links[has_links],
        }
    )


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component, using tree hooking and pointer jumping."""
    sorted_ids = np.sort(ids)
    ranks = np.searchsorted(sorted_ids, ids)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return sorted_ids[roots[ranks]]
