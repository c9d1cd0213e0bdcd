"""Audit change feeds before they are merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, to_date

from tillhouse.entities import ENTITIES, EntityReader
from tillhouse.functions.dates import is_late_arrival, timestamp_ntz_literal
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.operators.latest import has_non_null_key
from tillhouse.operators.ordered import greatest_before
from tillhouse.rules import DEFAULT_SETTINGS, Settings


def merge_outcomes(read_bronze: EntityReader, read_feed: EntityReader) -> DataFrame:
    """Dry-run the merge into bronze and return one row per feed with row counts by outcome."""
    return union_labelled(
        "feed_name",
        {
            entity.feed: _count_merge_outcomes(
                read_bronze(entity), read_feed(entity), entity.keys
            )
            for entity in ENTITIES
        },
    )


def _count_merge_outcomes(
    bronze_df: DataFrame, feed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    source_df = feed_df.groupBy(*keys).agg(
        count("*").alias("copies"), F.max("_updated_at").alias("offered_at")
    )
    target_df = (
        semi_join(bronze_df, source_df.select(*keys))
        .groupBy(*keys)
        .agg(F.max("_updated_at").alias("stored_at"))
    )
    return (
        source_df.join(target_df, list(keys), "left")
        .withColumn("keyed", has_non_null_key(keys))
        .selectExpr(
            "coalesce(sum(copies), 0) AS feed_rows",
            "coalesce(sum(copies) FILTER (WHERE NOT keyed), 0) AS null_key_rows",
            "coalesce(sum(copies - 1) FILTER (WHERE keyed), 0) AS superseded_rows",
            "count_if(keyed AND stored_at IS NULL) AS inserts",
            "count_if(offered_at > stored_at) AS updates",
            "count_if(offered_at = stored_at) AS replays",
            "count_if(offered_at < stored_at) AS stale",
        )
    )


def late_arrivals(
    order_feed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows per load date that arrived late, arrived out of order, or are at or before the checkpoint.

    The checkpoint is the ``_updated_at`` high-water mark a daily incremental extract would have at the start of that
    day. ``backfill_from`` is the earliest order date among the rows the extract would miss.
    """
    changes_df = order_feed.select(
        "order_id",
        "order_date",
        "_loaded_at",
        "_updated_at",
        to_date("_loaded_at").alias("load_date"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    checkpoint = greatest(
        F.max(F.max("_updated_at")).over(prior_days_window),
        timestamp_ntz_literal(settings.first_checkpoint),
    )
    checkpoints_df = changes_df.groupBy("load_date").agg(checkpoint.alias("checkpoint"))
    prior_max_df = greatest_before(
        changes_df.filter("order_id IS NOT NULL"),
        "order_id",
        "_loaded_at",
        "_updated_at",
    )
    return (
        lookup(
            lookup(changes_df, prior_max_df, ["order_id", "_loaded_at"]),
            checkpoints_df,
            "load_date",
        )
        .groupBy("load_date")
        .agg(
            expr("count(*) AS row_count"),
            count_if(is_late_arrival()).alias("late_rows"),
            expr("count_if(greatest_before > _updated_at) AS overtaken_rows"),
            expr("max(checkpoint) AS checkpoint"),
            expr("count_if(_updated_at <= checkpoint) AS missed_rows"),
            expr(
                "min(order_date) FILTER (WHERE _updated_at <= checkpoint) AS backfill_from"
            ),
        )
    )
