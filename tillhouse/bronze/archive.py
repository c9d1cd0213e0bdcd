"""Archive old bronze rows to a cheaper storage tier.

The tiers are partitions of one table, under ``data/tier=hot`` and ``data/tier=archive``, so that each can have its own
storage policy. Every row belongs to exactly one tier, and tiering is transparent to readers and merges.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, trunc

from tillhouse.bronze.tables import Bronze
from tillhouse.operators.frames import union_labelled
from tillhouse.rules import HOT_TIER_DAYS

TIERS = ("hot", "archive")


def archive_old_rows(
    bronze: Bronze, as_of: date, hot_tier_days: int = HOT_TIER_DAYS
) -> None:
    """Atomically move rows loaded more than ``hot_tier_days`` before ``as_of`` to the archive tier, unchanged.

    The first archival also partitions the hot tier by load month. Later runs touch only months with rows to archive.
    """
    table = bronze.table
    cutoff = as_of - timedelta(days=hot_tier_days)
    should_archive = f"_loaded_at < TIMESTAMP_NTZ '{cutoff}'"
    candidate_partitions = {
        name for name in table.partitions if _may_hold_hot_rows_before(name, cutoff)
    }
    if table.read_partitions(candidate_partitions).filter(should_archive).isEmpty():
        return
    partition_exprs = {
        "tier": f"IF({should_archive}, 'archive', 'hot')",
        "load_month": f"IF({should_archive}, 'earlier', string(trunc(to_date(_loaded_at), 'month')))",
    }
    table.subdivide(
        candidate_partitions, partition_exprs | table.partition_by | partition_exprs
    )


def read_tier(bronze: Bronze, tier: str) -> DataFrame:
    """Read the rows in one tier. All rows are hot until the first archival."""
    return bronze.table.read(
        where=f"'{tier}' = "
        + ("tier" if "tier" in bronze.table.partition_by else "'hot'")
    )


def build_tier_report(tables: list[Bronze]) -> DataFrame:
    """Report row counts and first and last load times by bronze table, tier and load month."""

    def read_load_times(bronze: Bronze) -> DataFrame:
        return union_labelled(
            "tier",
            {tier: read_tier(bronze, tier).select("_loaded_at") for tier in TIERS},
        )

    load_times = union_labelled(
        "table_name",
        {bronze.entity.bronze: read_load_times(bronze) for bronze in tables},
    )
    return load_times.groupBy(
        "table_name", "tier", trunc(to_date("_loaded_at"), "month").alias("load_month")
    ).agg(
        count("*").alias("row_count"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def _may_hold_hot_rows_before(partition: str, cutoff: date) -> bool:
    partition_values = dict(
        segment.split("=") for segment in partition.split("/") if segment
    )
    return (
        partition_values.get("tier") != "archive"
        and partition_values.get("load_month", "") < cutoff.isoformat()
    )
