"""Exact co-occurrence counts for frequent item pairs, using prefix filtering.

Generating all pairs in a basket is quadratic in its size, and nearly all pairs in a huge basket occur nowhere else.
With baskets ordered by size, if a pair occurs in ``t`` baskets, the smallest is not among the ``t - 1`` largest
baskets of either item. Each item can therefore be excluded from its largest baskets, and every frequent pair still
becomes a candidate (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006). The
excluded baskets are then checked for the candidate pairs only, which makes the counts exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    size,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

# Up to this basket size, generating all pairs is cheaper than prefix filtering and verification.
SMALL_BASKET_THRESHOLD = 16
# A larger basket's remaining items are hashed into blocks of about this size, and a task pairs two blocks.
ITEMS_PER_BLOCK = 500


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    small_basket: int = SMALL_BASKET_THRESHOLD,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` holds distinct (``basket``, ``item``) rows. It is scanned repeatedly, so it should be materialized.
    The result counts the baskets with both items (``shared``) and with each (``baskets_a``, ``baskets_b``).
    """
    sized_baskets = materialize(
        lookup(
            basket_items,
            basket_items.groupBy("basket").agg(count("*").alias("size")),
            "basket",
        )
    )
    large_baskets = sized_baskets.filter(col("size") > small_basket)
    frequent_items = materialize(
        _find_frequent_items(basket_items, large_baskets, min_baskets)
    )

    prefix_rows = lookup(sized_baskets, frequent_items, "item", "inner").filter(
        "NOT array_contains(withheld, basket)"
    )
    candidates = _count_cooccurrences(prefix_rows, block_items)
    for side in "ab":
        item_stats = frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        candidates = lookup(candidates, item_stats, f"item_{side}", "inner")
    candidates = candidates.filter(
        col("shared") + size(array_union("withheld_a", "withheld_b")) >= min_baskets
    )

    # A basket excluded for one item counts if it contains the other. The null-basket row holds the prefix count.
    probes = candidates.selectExpr(
        "*",
        """inline(concat(
            array(named_struct('basket', NULL, 'item', NULL)),
            transform(withheld_a, basket -> named_struct('basket', basket, 'item', item_b)),
            transform(array_except(withheld_b, withheld_a), basket -> named_struct('basket', basket, 'item', item_a))
        ))""",
    )
    return (
        lookup(
            probes,
            large_baskets.selectExpr("basket", "item", "1 AS found"),
            ["basket", "item"],
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(expr("sum(IF(basket IS NULL, shared, found)) AS shared"))
        .filter(col("shared") >= min_baskets)
    )


def _find_frequent_items(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the items in at least ``min_baskets`` baskets, each with the large baskets excluded from its prefix."""
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    excluded_baskets = (
        large_baskets.withColumn("position", row_number().over(size_window))
        .filter(col("position") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("withheld"))
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    return frequent_items.join(excluded_baskets, "item", "left").withColumn(
        "withheld", coalesce("withheld", array())
    )


def _count_cooccurrences(prefix_rows: DataFrame, block_items: int) -> DataFrame:
    """Count the baskets shared by each item pair in ``prefix_rows``, using a blocked self-join."""
    num_blocks = f"ceil(size / {block_items})"
    replicated_df = prefix_rows.selectExpr(
        "basket",
        "item",
        f"pmod(xxhash64(item), {num_blocks}) AS own",
        f"explode(sequence(0, {num_blocks} - 1)) AS other",
    )
    left = replicated_df.toDF("basket", "item_a", "block_a", "block_b")
    right = replicated_df.toDF("basket", "item_b", "block_b", "block_a")
    pairs = left.join(right, ["basket", "block_a", "block_b"]).filter("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("shared"))
