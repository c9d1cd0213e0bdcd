"""Test that streaming output is independent of batch boundaries and restarts, and that expired state is evicted."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    order,
    stopping_at_commit,
)
from tillhouse.bronze.sql import BRONZE_CUSTOMERS_UPSERT
from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.session import run_in_parallel
from tillhouse.streaming import orders, queries, sql
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import append_once, drain, read_feed
from tillhouse.streaming.summaries import (
    CUSTOMER_SPEND,
    DAILY_REVENUE,
    maintain_summaries,
)

JANUARY = [datetime(2026, 1, 1) + timedelta(days=days) for days in range(31)]


class StreamHarness:
    """A file-source stream and the input directory that tests write change records to."""

    def __init__(self, spark, folder, entity=ORDERS):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = entity.feed_schema
        self.stream = read_feed(spark, entity, self.folder)

    def deliver(self, *rows) -> None:
        create_df(self.spark, list(rows), self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "inbox")


def count_evicted_state_rows(runs) -> list[int]:
    """Return the number of state rows evicted by each stateful operator across all runs."""
    batches = [
        progress.stateOperators
        for run in runs
        for progress in run.recentProgress
        if progress.stateOperators
    ]
    return [
        sum(state.numRowsRemoved for state in operator) for operator in zip(*batches)
    ]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_streaming_customer_upsert_matches_batch_merge(spark, request, data):
    folder = request.getfixturevalue(data).folder
    streamed_df = queries.stream_customer_upsert(spark, folder)
    attributes_sql = (
        f"SELECT * EXCLUDE (_loaded_at, _operation) FROM ({BRONZE_CUSTOMERS_UPSERT})"
    )
    assert_matches_sql(
        streamed_df.drop("_loaded_at", "_operation"), attributes_sql, folder
    )
    existing_df = spark.read.parquet(f"{folder}/bronze_customers.parquet")
    existing_sql = f"FROM ({BRONZE_CUSTOMERS_UPSERT}) SEMI JOIN bronze_customers USING (customer_id)"
    assert_matches_sql(
        streamed_df.join(existing_df, "customer_id", "semi"), existing_sql, folder
    )
    assert streamed_df.filter("_loaded_at IS NULL OR _operation IS NULL").isEmpty()


@pytest.mark.parametrize(
    "job, entities, table, expected",
    [
        (orders.deduplicate_changes, [ORDERS], "changes", sql.STREAM_ORDER_DEDUP),
        (
            orders.pair_orders_with_lines,
            [ORDERS, ORDER_ITEMS],
            "placed_lines",
            sql.STREAM_ORDER_LINE_JOIN,
        ),
    ],
    ids=["dedup", "join"],
)
def test_stateful_jobs_match_sql_and_evict_state_across_batches(
    odd, warehouse, job, entities, table, expected
):
    runs = replay(
        {entity: odd.feed(entity) for entity in entities},
        partial(job, warehouse),
        deliveries=9,
        stateful=True,
    )
    stored_df = getattr(orders.OrderTables(warehouse), table).read()
    assert_matches_sql(stored_df.drop("_loaded_at"), expected, odd.folder)
    assert min(count_evicted_state_rows(runs)) > 0


def test_monitor_is_stateless_and_matches_sql_across_batches(odd, warehouse):
    runs = replay(
        {ORDERS: odd.feed(ORDERS)},
        partial(orders.monitor_feed, warehouse),
        deliveries=9,
    )
    assert_matches_sql(
        orders.OrderTables(warehouse).monitor.read(),
        sql.STREAM_FEED_MONITOR,
        odd.folder,
    )
    assert count_evicted_state_rows(runs) == []


def test_out_of_order_records_are_not_lost(spark, warehouse, inbox, tmp_path):
    lines_inbox = StreamHarness(spark, tmp_path / "lines", ORDER_ITEMS)
    tables = orders.OrderTables(warehouse)
    jobs = [
        job(warehouse, inbox.stream)
        for job in (orders.deduplicate_changes, orders.monitor_feed)
    ]
    jobs.append(
        orders.pair_orders_with_lines(warehouse, inbox.stream, lines_inbox.stream)
    )
    for day in (10, 11, 7):
        inbox.deliver(order(day, JANUARY[day]))
        lines_inbox.deliver((day, 1, 7, 1, None, None, JANUARY[day], JANUARY[day]))
        run_in_parallel(spark, drain, jobs)
    for table in (tables.changes, tables.placed_lines):
        assert_same_rows(table.read().select("order_id"), [(10,), (11,)])
    for table in (tables.diverted, tables.straggling_orders, tables.straggling_lines):
        assert_same_rows(table.read().select("order_id"), [(7,)])
    assert_same_rows(tables.monitor.read().select("row_count"), 3 * 4 * [(1,)])


def test_monitor_counts_batch_once_after_post_commit_failure(warehouse, inbox):
    inbox.deliver(order(1, JANUARY[5]))
    job = orders.monitor_feed(warehouse, inbox.stream)
    with stopping_at_commit("order_feed_monitor", committed=True):
        drain(job)
    drain(job)
    assert_same_rows(
        orders.OrderTables(warehouse).monitor.read().select("row_count"), 4 * [(1,)]
    )


def test_failure_between_sinks_causes_no_data_loss_or_duplicates(warehouse, inbox):
    on_time_row = order(1, JANUARY[5])
    late_row = order(2, JANUARY[0], JANUARY[5])
    null_key_row = order(None, JANUARY[5])
    inbox.deliver(on_time_row, on_time_row, late_row, null_key_row)
    job = orders.deduplicate_changes(warehouse, inbox.stream)
    with stopping_at_commit("diverted_order_changes"):
        drain(job)
    inbox.deliver(order(1, JANUARY[5], JANUARY[6]))
    drain(orders.deduplicate_changes(warehouse, inbox.stream))
    tables = orders.OrderTables(warehouse)
    assert_same_rows(tables.changes.read(), [on_time_row])
    assert_same_rows(tables.diverted.read(), [late_row, null_key_row])


def test_dedup_state_is_recovered_after_post_commit_failure(warehouse, inbox):
    inbox.deliver(order(1, JANUARY[5]), order(2, JANUARY[9], JANUARY[5]))
    job = orders.deduplicate_changes(warehouse, inbox.stream)
    with stopping_at_commit("postdated_order_changes", committed=True):
        drain(job)
    inbox.deliver(order(1, JANUARY[5], JANUARY[6]), order(3, JANUARY[6]))
    drain(job)
    assert_same_rows(
        orders.OrderTables(warehouse).changes.read().select("order_id"),
        [(1,), (2,), (3,)],
    )


def test_join_state_is_recovered_after_post_commit_failure(
    spark, warehouse, inbox, tmp_path
):
    lines_inbox = StreamHarness(spark, tmp_path / "lines", ORDER_ITEMS)
    job = orders.pair_orders_with_lines(warehouse, inbox.stream, lines_inbox.stream)
    inbox.deliver(order(1, JANUARY[5]))
    lines_inbox.deliver((1, 1, 7, 1, None, None, JANUARY[5], JANUARY[5]))
    with stopping_at_commit("placed_order_lines", committed=True):
        drain(job)
    lines_inbox.deliver((1, 2, 7, 1, None, None, JANUARY[6], JANUARY[6]))
    drain(job)
    assert_same_rows(
        orders.OrderTables(warehouse).placed_lines.read().select("item_sequence"),
        [(1,), (2,)],
    )


def test_join_distributes_hot_order_and_rejects_salting_changes(
    spark, warehouse, inbox, tmp_path
):
    lines_inbox = StreamHarness(spark, tmp_path / "lines", ORDER_ITEMS)
    build_job = partial(
        orders.pair_orders_with_lines, warehouse, inbox.stream, lines_inbox.stream
    )
    keys = [*((1, item_sequence) for item_sequence in range(2000)), (2, 1), (2, 2)]
    inbox.deliver(order(1, JANUARY[5]), order(2, JANUARY[5]))
    drain(build_job(groups=1, hot_orders=[1]))
    for changed_options in ({"groups": 2, "hot_orders": [1]}, {"groups": 1}):
        with pytest.raises(ValueError, match="was started with"):
            build_job(**changed_options)
    lines_inbox.deliver(
        *((*key, 7, 1, None, None, JANUARY[5], JANUARY[5]) for key in keys)
    )
    drain(build_job(groups=1, hot_orders=[1]))
    joined_df = orders.OrderTables(warehouse).placed_lines.read()
    assert_same_rows(joined_df.select("order_id", "item_sequence"), keys)
    assert (
        joined_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < len(keys) / 5
    )


def test_future_dated_change_is_tracked_until_duplicates_would_be_late(
    warehouse, inbox
):
    job = orders.deduplicate_changes(warehouse, inbox.stream)
    tables = orders.OrderTables(warehouse)
    for row in (
        order(1, JANUARY[25], JANUARY[0]),
        order(2, JANUARY[10]),
        order(1, JANUARY[25], JANUARY[20]),
    ):
        inbox.deliver(row)
        drain(job)
    assert_same_rows(tables.changes.read().select("order_id"), [(1,), (2,)])
    assert tables.postdated.read().count() == 1
    inbox.deliver(order(3, JANUARY[30]))
    drain(job)
    assert tables.postdated.read().isEmpty()


def test_summaries_retract_old_versions_once_and_refresh_customer_status(
    warehouse, inbox
):
    jan_1, jan_2, jan_3 = (day.date() for day in JANUARY[:3])
    inbox.deliver(
        order(1, JANUARY[3], order_amount=99, order_date=jan_2),
        order(2, JANUARY[3], order_date=jan_1),
        order(3, JANUARY[3], order_date=jan_1, customer_id=2),
        order(4, JANUARY[3], order_date=jan_1, customer_id=4),
    )
    drain(maintain_summaries(warehouse, inbox.stream, run_time=JANUARY[3]))
    inbox.deliver(
        order(1, JANUARY[4], status="RETURNED"),
        order(2, JANUARY[0], JANUARY[4], order_amount=5),
        order(3, JANUARY[4], order_date=jan_3, customer_id=3),
    )
    next_month = datetime.combine(date(2026, 2, 1), datetime.min.time())
    with stopping_at_commit("live_daily_revenue"):
        drain(maintain_summaries(warehouse, inbox.stream, run_time=next_month))
    drain(maintain_summaries(warehouse, inbox.stream, run_time=next_month))

    assert_same_rows(
        DAILY_REVENUE.table(warehouse).read(), [(jan_1, 2, 20), (jan_3, 1, 10)]
    )
    expected = [
        (1, 1, 10, 10, jan_1, "At Risk"),
        (3, 1, 10, 10, jan_3, "Active"),
        (4, 1, 10, 10, jan_1, "At Risk"),
    ]
    assert_same_rows(CUSTOMER_SPEND.table(warehouse).read(), expected)


def test_sink_detects_lost_checkpoint(spark, warehouse):
    table = warehouse.table("silver", "sink")
    for batch_id in (4, 4):
        append_once(table, spark.range(1), batch_id)
    assert table.read().count() == 1
    with pytest.raises(RuntimeError, match="restarted at batch 0"):
        append_once(table, spark.range(1), 0)
