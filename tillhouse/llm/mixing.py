"""Mix sources to target weights with Pfair scheduling, using only built-in functions on the executors.

Each source is shuffled and split into blocks. Block ``k`` of a source with weight ``w`` is released at slot
``floor(k / w)`` and must be scheduled before slot ``ceil((k + 1) / w)``. Scheduling released blocks earliest deadline
first meets all deadlines, so after any number of slots each source is less than one block from its target share
(Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation", 1996).

With integer weights the schedule is periodic. Sources of equal weight form a *tier* and take round-robin *turns* in
name order, so one period depends only on the tiers, and ``n`` slots have at most ``sqrt(2 * n)`` tiers. The period is
computed sequentially, only as far as there are blocks, and stored in batches. Rows are joined to it to get their slots.
"""

import heapq
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.ordering import (
    search_sorted_right,
    long_array_literal,
    with_exclusive_prefix_sum,
)
from tillhouse.llm.runtime import spare_name, stored

# Weights by source name. The None key covers all unlisted sources and the null source as one group.
Weights = Mapping[str | None, float]

# These two limits bound memory usage and do not affect the schedule.
RUNS_PER_STRETCH = 200_000
TURNS_PER_RUN = 1000

_WIDE = "decimal(38, 0)"


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert weights to slots per period: the smallest integers with exactly the same proportions."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    fractions = [_as_fraction(weight) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    slots = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*slots)
    return [count // divisor for count in slots]


def earliest_deadline_first(slots: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, given each source's slot count."""
    assigned_slots = [[] for _ in slots]
    for source, _, slot, _ in _iter_schedule_runs(slots, [1] * len(slots), slots):
        assigned_slots[source].append(slot)
    return assigned_slots


def compute_balanced_weights(
    documents: DataFrame,
    fraction: float = 0.8,
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Compute the most uniform weights that cover ``fraction`` of the corpus without repeating a document.

    Returns one row per ``source``, including null, with its total size (``supply``), the amount to use (``quota``) and
    that quota's share of the mix (``weight``). Small sources are used in full, and large ones split the rest equally.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    source_sizes = stored(
        _sum_size_by_source(documents, col(source_col).cast("string"), size_col)
    )
    size_counts = sorted(source_sizes.groupBy("supply").count().collect())
    budget = _as_fraction(fraction) * sum(size * count for size, count in size_counts)
    n_unallocated, quota_cap = sum(count for _, count in size_counts), 0
    for size, count in size_counts:
        quota_cap = math.ceil(budget / n_unallocated)
        if size >= quota_cap:
            break
        budget = budget - size * count
        n_unallocated = n_unallocated - count
    total_quota = sum(min(size, quota_cap) * count for size, count in size_counts)
    quota = least("supply", lit(quota_cap))
    return source_sizes.withColumns(
        {"quota": quota, "weight": quota / max(total_quota, 1)}
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Assign every row a position in the mix. Sort by ``slot`` and then ``block_offset`` for the training order.

    ``weights`` is a mapping by source name, or a DataFrame with one ``quota`` per ``source``, as returned by
    ``compute_balanced_weights``. Quotas are rounded up to whole blocks, so a fully used source also includes its final
    partial block.

    The other added columns are the effective ``weight``, the row's ``block`` within its source, that block's
    ``release`` and ``deadline``, and ``in_mix``. The mix ends at the first slot whose source is exhausted; later rows
    still get slots between their release and deadline, with ``in_mix`` false. A source with zero or no weight has null
    slots and is excluded from the mix. Deadline ties go to the source with the lower weight.

    A block is ``block_size`` rows, or that many units of ``size_col``, such as a token count. A row belongs to the
    block in which it starts, and a null or non-positive size counts as 1. Rows with null or duplicate ids get adjacent
    positions. Input columns named like the added ones are overwritten. A skewed source is spread over many tasks.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    spark = documents.sparkSession
    source_name = col(source_col).cast("string")
    if isinstance(weights, DataFrame):
        slot_counts = weights.select(
            col("source").cast("string"),
            _count_blocks(col("quota"), block_size).alias("owed"),
        )
    else:
        integer_weights = list(map(str, to_integer_weights(list(weights.values()))))
        slot_counts = spark.createDataFrame(
            pa.table(
                {
                    "source": pa.array(list(weights), pa.string()),
                    "owed": integer_weights,
                }
            )
        )
        source_name = when(
            source_name.isin([source for source in weights if source is not None]),
            source_name,
        )
    sources, schedule, period = _build_schedule(
        _sum_size_by_source(documents, source_name, size_col), slot_counts, block_size
    )

    key_col, row_size_col, hash_col, offset_col, info_col, turn_col = map(
        spare_name, ("source", "size", "shuffled", "before", "own", "turn")
    )
    sources, schedule = sources.select(struct("*").alias(info_col)), schedule.select(
        struct("*").alias(turn_col)
    )
    source_info = col(info_col)
    turn_info = col(turn_col)
    slots_per_period = nullif(source_info["owed"], lit(0))
    period_length = lit(str(period)).cast(_WIDE)

    def with_slot(blocks: DataFrame, block: Column) -> DataFrame:
        turn_in_period = (
            coalesce((block % slots_per_period).cast("long"), block)
            * source_info["members"]
            + source_info["member"]
        )
        joined = blocks.join(
            schedule,
            (turn_info["tier"] == source_info["tier"])
            & (turn_info["turn"] == turn_in_period),
            "left",
        )
        return joined.withColumn(
            "slot",
            (_integer_divide(block, slots_per_period) * period_length).cast("long")
            + turn_info["slot"],
        ).drop(turn_col)

    end_slot = (
        with_slot(sources, source_info["blocks"]).agg(F.min("slot")).first()[0] or 0
    )
    offset_in_source = col(offset_col) - source_info["supply_before"]
    block = _integer_divide(offset_in_source, lit(block_size))
    schedule_cols = {
        "weight": source_info["owed"].cast("double") / float(period or 1),
        "block": block,
        "block_offset": offset_in_source % block_size,
        "release": _integer_divide(block * period_length, slots_per_period),
        "deadline": _integer_divide(
            (block + 1) * period_length + slots_per_period - 1, slots_per_period
        ),
    }
    keyed = documents.withColumns(
        {
            key_col: source_name,
            row_size_col: _size(size_col),
            hash_col: xxhash64(lit(seed), id_col),
        }
    )
    ordered = with_exclusive_prefix_sum(
        keyed, offset_col, [key_col, hash_col, id_col, row_size_col], col(row_size_col)
    )
    scheduled = with_slot(
        ordered.join(
            sources, source_info["source"].eqNullSafe(col(key_col))
        ).withColumns(schedule_cols),
        block,
    )
    in_mix = coalesce(col("slot") < end_slot, lit(False))
    return scheduled.withColumn("in_mix", in_mix).drop(
        key_col, row_size_col, hash_col, offset_col, info_col
    )


def _build_schedule(
    source_sizes: DataFrame, slot_counts: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sources with ``tier`` and ``member`` indices, each tier's ``slot`` per ``turn``, and the period."""
    combined = source_sizes.unionByName(
        slot_counts.withColumn("owed", col("owed").cast(_WIDE)),
        allowMissingColumns=True,
    )
    merged = combined.groupBy("source").agg(
        expr("ifnull(max(supply), 0) supply"), expr("ifnull(max(owed), 0) owed")
    )
    sources = stored(
        merged.withColumns(
            {
                "blocks": _count_blocks(col("supply"), block_size),
                "last": isnull("source"),
            }
        )
    )
    tiers = sorted(sources.groupBy("owed").agg(F.count("*"), F.max("blocks")).collect())
    slots, members, blocks = (
        [int(tier[column]) for tier in tiers] for column in range(3)
    )
    period = sum(n_slots * count for n_slots, count in zip(slots, members))
    if any(
        n_slots and (max_blocks + 2) * period >= min(n_slots * 2**63, 10**38)
        for n_slots, max_blocks in zip(slots, blocks)
    ):
        raise ValueError(
            "weights must not be negative, or so far apart that their slots cannot be numbered"
        )

    numbered = stored(
        with_exclusive_prefix_sum(sources, "number", ["owed", "last", "source"], lit(1))
    )
    tier_boundaries = from_json(lit(json.dumps(slots)), f"array<{_WIDE}>")
    tiered = numbered.withColumn(
        "tier", search_sorted_right(tier_boundaries, len(slots), col("owed")) - 1
    )
    tier_cols = {
        "members": get(long_array_literal(members), "tier"),
        "member": col("number")
        - get(long_array_literal(accumulate(members, initial=0)), "tier"),
    }
    sources = stored(
        with_exclusive_prefix_sum(
            tiered.withColumns(tier_cols), "supply_before", ["source"], col("supply")
        )
    )
    # Schedule one block past each source's last to find the slot where the source is exhausted.
    runs = _iter_schedule_runs(
        slots,
        members,
        [min(n_slots, max_blocks + 1) for n_slots, max_blocks in zip(slots, blocks)],
    )
    return sources, _explode_runs(source_sizes.sparkSession, runs), period


def _iter_schedule_runs(
    slots: Sequence[int], members: Sequence[int], blocks: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the earliest-deadline-first schedule as runs of (tier, first turn, first slot, length).

    Tier ``i`` has ``members[i]`` sources, each with ``slots[i]`` slots per period and ``blocks[i]`` blocks to schedule.
    A run covers consecutive turns of one tier in consecutive slots.
    """
    period = sum(n_slots * count for n_slots, count in zip(slots, members))
    waiting = [(0, tier) for tier, count in enumerate(blocks) if count]
    ready = []
    slot, turns = 0, [0] * len(slots)
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, tier = heapq.heappop(waiting)
            heapq.heappush(
                ready,
                (-(-(turns[tier] // members[tier] + 1) * period // slots[tier]), tier),
            )
        _, tier = ready[0]
        block, member = divmod(turns[tier], members[tier])
        length = min(
            members[tier] - member,
            waiting[0][0] - slot if waiting else math.inf,
            TURNS_PER_RUN,
        )
        yield tier, turns[tier], slot, length
        slot, turns[tier] = slot + length, turns[tier] + length
        if member + length == members[tier]:
            heapq.heappop(ready)
            if block + 1 < blocks[tier]:
                heapq.heappush(waiting, ((block + 1) * period // slots[tier], tier))


def _explode_runs(
    spark: SparkSession, runs: Iterator[tuple[int, int, int, int]]
) -> DataFrame:
    columns = ["tier", "turn", "slot", "length"]
    batch_dfs = [
        spark.range(0).select(*(col("id").alias(column) for column in columns))
    ]
    while batch := list(islice(runs, RUNS_PER_STRETCH)):
        batch_dfs.append(
            stored(
                spark.createDataFrame(
                    pa.table(list(map(pa.array, zip(*batch))), columns)
                )
            )
        )
    exploded = reduce(DataFrame.union, batch_dfs).withColumn(
        "step", expr("explode(sequence(0, length - 1))")
    )
    return stored(
        exploded.selectExpr("tier", "turn + step AS turn", "slot + step AS slot")
    )


def _sum_size_by_source(
    documents: DataFrame, source: Column, size_col: str | None
) -> DataFrame:
    return documents.groupBy(source.alias("source")).agg(
        F.sum(_size(size_col)).alias("supply")
    )


def _as_fraction(number: float) -> Fraction:
    """Convert a float to a simple fraction such as 1/3 if it round-trips, otherwise to its decimal value."""
    decimal_value = Fraction(str(number))
    simplified = decimal_value.limit_denominator()
    return simplified if float(simplified) == number else decimal_value


def _size(size_col: str | None) -> Column:
    return greatest(col(size_col).cast("long"), lit(1)) if size_col else lit(1)


def _count_blocks(amount: Column, block_size: int) -> Column:
    return _integer_divide(ceil(amount) + block_size - 1, lit(block_size))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
