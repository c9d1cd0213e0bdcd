"""Test that incremental builds match a full refresh, minimize writes and recover from a failure at any stage."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    corrupted,
    create_df,
    order,
    stopping_at_commit,
)
from tillhouse.bronze.archive import archive_old_rows
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import LAST_RUN, NEXT_RUN
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.handover import (
    get_last_batch_id,
    read_revisions_since,
    list_unused_revision_dirs,
)
from tillhouse.models import sql as model_sql
from tillhouse.models.history import Snapshot
from tillhouse.plans.backfill import backfill_orders
from tillhouse.plans.build import build_models, refresh_model
from tillhouse.plans.catalog import MODELS, resolve_upstream_tables
from tillhouse.plans.high_water import stage_customers_from_watermark
from tillhouse.plans.nightly import NightlyJob
from tillhouse.plans.refresh import RUN_AUDIT_COLUMNS
from tillhouse.plans.sql import UPDATED_MODEL_CTES
from tillhouse.plans.verification import verify_warehouse
from tillhouse.sources.landing import Capture, get_checkpoint, landing_table
from tillhouse.storage.schema_guard import SchemaChangeError

EVENING = NEXT_RUN - timedelta(hours=6)


def get_last_batch_ids(warehouse) -> dict[str, int]:
    return {
        name: get_last_batch_id(model.table(warehouse))
        for name, model in MODELS.items()
    }


def assert_models_match_full_refresh(warehouse, dataset) -> None:
    for name, model in MODELS.items():
        stored_df = model.table(warehouse).read().drop(*RUN_AUDIT_COLUMNS)
        expected_sql = (
            f"{UPDATED_MODEL_CTES} SELECT {', '.join(stored_df.columns)} FROM {name}"
        )
        assert_matches_sql(stored_df, expected_sql, dataset.folder)


@pytest.fixture
def clean_feeds(spark):
    """Return synthetic feeds that pass all quality checks: two customers with three orders each, a month apart."""
    timestamps = EVENING, EVENING
    rows = {
        CUSTOMERS: [
            (key, "Ann", "Lee", f"ann{key}@shop.test", None, "US", *timestamps)
            for key in (1, 2)
        ],
        ORDERS: [
            order(
                n, EVENING, customer_id=1 + n // 3, order_date=date(2025, 10 + n % 3, 1)
            )
            for n in range(6)
        ],
        ORDER_ITEMS: [
            (n, 1, 7, 1, Decimal(10), Decimal(10), *timestamps) for n in range(6)
        ],
        PRODUCTS: [(7, "Tea", "Food", "Dry", Decimal(10), *timestamps)],
    }
    return {
        entity: create_df(spark, rows[entity], entity.feed_schema)
        for entity in ENTITIES
    }


def test_nightly_run_matches_full_refresh_after_failure_at_each_stage(odd, warehouse):
    for entity in ENTITIES:
        Bronze(warehouse, entity).import_history(odd.bronze(entity))
    build_models(warehouse, LAST_RUN)
    feeds = {entity: odd.feed(entity) for entity in ENTITIES}
    failure_points = [
        "order_feed",
        "bronze_orders",
        "stg_orders",
        "int_customer_orders_summary",
        "dim_products",
        "fct_orders",
    ]
    for table in failure_points:
        with stopping_at_commit(table):
            NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME).run(NEXT_RUN)
    job = NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME)
    assert not job.run(NEXT_RUN)

    assert_models_match_full_refresh(warehouse, odd)
    assert_same_rows(
        landing_table(warehouse, ORDERS).read().drop("run_no"), feeds[ORDERS]
    )
    assert_same_rows(
        warehouse.run_log().filter("job = 'nightly'").select("status"),
        [("failed",)] * (len(failure_points) + 1),
    )
    batch_ids_before_rerun = get_last_batch_ids(warehouse)
    job.run(NEXT_RUN, last_stage="marts")
    assert get_last_batch_ids(warehouse) == batch_ids_before_rerun


@pytest.mark.usefixtures("narrow_key_ranges")
def test_partitioned_models_process_multiple_pending_merges_in_one_run(odd, warehouse):
    for entity in ENTITIES:
        Bronze(warehouse, entity).import_history(odd.bronze(entity))
    build_models(warehouse, LAST_RUN)
    for day, last_stage in (
        ("2026-01-10", "bronze"),
        ("2026-01-20", "staging"),
        ("2026-02-01", "marts"),
    ):
        feeds = {
            entity: odd.feed(entity).filter(f"to_date(_loaded_at) <= '{day}'")
            for entity in ENTITIES
        }
        NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME).run(
            NEXT_RUN, last_stage
        )
    assert_models_match_full_refresh(warehouse, odd)


def test_initial_run_on_clean_data_creates_tables_and_logs_success(
    warehouse, clean_feeds
):
    assert NightlyJob(warehouse, clean_feeds, snapshots=True).run(NEXT_RUN)
    jobs = [
        "nightly",
        "source_tests",
        "silver_tests",
        "fact_tests",
        "dimension_tests",
        "order_gates",
        "freshness",
    ]
    assert_same_rows(
        warehouse.run_log().select("job", "status"),
        [(job, "succeeded") for job in jobs],
    )
    assert MODELS["fct_orders"].table(warehouse).read().count() == 6
    assert Snapshot(warehouse, CUSTOMERS).read().filter("is_current").count() == 2


def test_backfill_rewrites_only_later_orders_of_same_customer(
    spark, warehouse, clean_feeds
):
    NightlyJob(warehouse, clean_feeds).run(NEXT_RUN, last_stage="bronze")
    build_models(warehouse, NEXT_RUN, names=resolve_upstream_tables("fct_orders"))
    fact_table = MODELS["fct_orders"].table(warehouse)
    event_time = datetime(2025, 11, 15)
    late_orders = [
        order(9, event_time, NEXT_RUN, order_date=event_time.date()),
        order(10, event_time, NEXT_RUN, order_date=None),
    ]
    for expected in ([(2, 4, 40), (9, 3, 30)], []):
        batch_id = get_last_batch_id(fact_table)
        backfill_orders(
            warehouse,
            create_df(spark, late_orders, ORDERS.feed_schema),
            date(2025, 11, 1),
            event_time.date(),
            NEXT_RUN,
        )
        changes_df = read_revisions_since(fact_table, batch_id, fact_table.keys).select(
            "new.*"
        )
        assert_same_rows(
            changes_df.select(
                "order_id", "customer_order_sequence", "customer_cumulative_spend"
            ),
            expected,
        )
    assert get_checkpoint(landing_table(warehouse, ORDERS)) == EVENING


def test_builds_only_selected_layer(odd, warehouse):
    for entity in ENTITIES:
        Bronze(warehouse, entity).attach(odd.path(entity.bronze))
    build_models(warehouse, LAST_RUN, layers=["staging"])
    assert {
        name for name, batch_id in get_last_batch_ids(warehouse).items() if batch_id
    } == {n for n in MODELS if "stg_" in n}


def test_summary_updates_recency_and_status_without_input_changes(
    warehouse, clean_feeds
):
    NightlyJob(warehouse, clean_feeds).run(NEXT_RUN, last_stage="staging")
    summary_model = MODELS["int_customer_orders_summary"]
    for day, expected in (
        (date(2026, 3, 1), (90, "At Risk")),
        (date(2026, 3, 2), (91, "Inactive")),
    ):
        summary_df = refresh_model(
            warehouse, summary_model, datetime.combine(day, NEXT_RUN.time())
        ).read()
        assert_same_rows(
            summary_df.select("days_since_last_order", "customer_status"),
            [expected] * 2,
        )


def test_schema_change_requires_full_refresh_and_rebuilds_downstream(odd):
    warehouse = odd.warehouse_with("dim_products")
    staging_model = MODELS["stg_products"]
    evolved_model = replace(
        staging_model,
        function=lambda *inputs: staging_model.function(*inputs).withColumn(
            "brand", lit("own")
        ),
    )
    Bronze(warehouse, PRODUCTS).merge_latest(odd.feed(PRODUCTS))
    with pytest.raises(SchemaChangeError, match="brand"):
        refresh_model(warehouse, evolved_model, NEXT_RUN)
    assert (
        "brand"
        in refresh_model(
            warehouse, evolved_model, NEXT_RUN, full_refresh=True
        ).schema.names
    )
    dimension_df = refresh_model(warehouse, MODELS["dim_products"], NEXT_RUN).read()
    assert_matches_sql(
        dimension_df, f"{UPDATED_MODEL_CTES} SELECT * FROM dim_products", odd.folder
    )


def test_row_level_refresh_does_not_scan_source_table(odd, warehouse):
    bronze = Bronze(warehouse, CUSTOMERS).import_history(odd.bronze(CUSTOMERS))
    staging_model = MODELS["stg_customers"]
    table = refresh_model(warehouse, staging_model, LAST_RUN)
    bronze.merge_latest(odd.feed(CUSTOMERS))
    with corrupted(Path(bronze.table.path).glob("data/**/*.parquet")):
        refresh_model(warehouse, staging_model, NEXT_RUN)
    expected_sql = (
        f"{UPDATED_MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_customers"
    )
    assert_matches_sql(table.read().drop("built_at"), expected_sql, odd.folder)


def test_deleting_unused_dirs_is_safe_for_archive_and_stale_model(odd, warehouse):
    bronze = Bronze(warehouse, PRODUCTS).import_history(odd.bronze(PRODUCTS))
    staging_model = MODELS["stg_products"]
    for as_of in (date(2025, 1, 1), date(2026, 3, 1)):
        archive_old_rows(bronze, as_of)
    refresh_model(warehouse, staging_model, LAST_RUN)
    for day, last_stage in (
        ("2026-01-05", "bronze"),
        ("2026-01-15", "bronze"),
        ("2026-02-01", "landing"),
    ):
        feeds = {PRODUCTS: odd.feed(PRODUCTS).filter(f"to_date(_loaded_at) <= '{day}'")}
        NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME).run(
            NEXT_RUN, last_stage
        )
    unused_dirs = [
        path
        for table in warehouse.tables()
        for path in (*table.unused_folders(), *list_unused_revision_dirs(table))
    ]
    assert unused_dirs
    for path in unused_dirs:
        shutil.rmtree(path)
    NightlyJob(warehouse, {}, capture=Capture.ARRIVAL_TIME).run(NEXT_RUN, "bronze")
    expected_sql = f"{UPDATED_MODEL_CTES} SELECT * EXCLUDE (built_at) FROM stg_products"
    assert_matches_sql(
        refresh_model(warehouse, staging_model, NEXT_RUN).read().drop("built_at"),
        expected_sql,
        odd.folder,
    )


def test_files_attached_after_build_propagate_to_models(odd):
    warehouse = odd.warehouse_with("stg_products")
    Bronze(warehouse, PRODUCTS).attach(odd.path("product_feed"))
    staged_df = refresh_model(warehouse, MODELS["stg_products"], NEXT_RUN).read()
    assert_matches_sql(
        staged_df, f"{UPDATED_MODEL_CTES} SELECT * FROM stg_products", odd.folder
    )


def test_watermark_advances_only_on_commit_and_is_ignored_by_full_refresh(
    odd, warehouse
):
    table = MODELS["stg_customers"].table(warehouse)
    watermark = stage_customers_from_watermark(
        table, odd.bronze(CUSTOMERS), LAST_RUN
    ).progress["mark"]
    with stopping_at_commit("stg_customers"):
        stage_customers_from_watermark(table, odd.feed(CUSTOMERS), NEXT_RUN)
    assert table.progress["mark"] == watermark
    assert (
        stage_customers_from_watermark(table, odd.feed(CUSTOMERS), NEXT_RUN).progress[
            "mark"
        ]
        > watermark
    )
    stage_customers_from_watermark(
        table, odd.bronze_and_feed(CUSTOMERS), NEXT_RUN, full_refresh=True
    )
    assert_matches_sql(
        table.read(), f"{UPDATED_MODEL_CTES} SELECT * FROM stg_customers", odd.folder
    )


def test_snapshot_is_idempotent_and_handles_out_of_order_versions(odd, warehouse):
    snapshot = (
        Snapshot(warehouse, CUSTOMERS)
        .apply(odd.feed(CUSTOMERS))
        .apply(odd.bronze(CUSTOMERS))
    )
    dirs_before_replay = snapshot.table.folders
    assert snapshot.apply(odd.feed(CUSTOMERS)).table.folders == dirs_before_replay
    assert_matches_sql(
        snapshot.read().drop("ended_by_deletion"),
        model_sql.SNAPSHOT_CUSTOMERS,
        odd.folder,
    )


@pytest.mark.usefixtures("narrow_key_ranges")
def test_new_order_does_not_scan_older_order_or_line_partitions(
    spark, warehouse, clean_feeds
):
    model_names = resolve_upstream_tables("fct_orders", "fct_order_items")

    def add_order(order_id: int, **overrides) -> None:
        line_item = order_id, 1, 7, 1, None, None, NEXT_RUN, NEXT_RUN
        for entity, row in (
            (ORDERS, order(order_id, NEXT_RUN, **overrides)),
            (ORDER_ITEMS, line_item),
        ):
            Bronze(warehouse, entity).merge_latest(
                create_df(spark, [row], entity.feed_schema)
            )
        build_models(warehouse, NEXT_RUN, names=model_names)

    NightlyJob(warehouse, clean_feeds).run(NEXT_RUN, last_stage="bronze")
    add_order(50, customer_id=2)
    table_globs = "*_order_items", "bronze_orders", "stg_orders"
    with corrupted(
        file
        for pattern in table_globs
        for file in Path(warehouse.root).glob(f"*/{pattern}/data/**/*.parquet")
    ):
        add_order(100, order_date=date(2025, 10, 2))
    fact_df = MODELS["fct_orders"].table(warehouse).read().filter("customer_id = 1")
    expected = [(0, 1, ["Tea"]), (100, 2, ["Tea"]), (1, 3, ["Tea"]), (2, 4, ["Tea"])]
    assert_same_rows(
        fact_df.select("order_id", "customer_order_sequence", "product_names"), expected
    )
    assert MODELS["fct_order_items"].table(warehouse).read().count() == 8


def test_stale_dimension_preserves_fact_rows_and_fails_quality_gate(
    spark, warehouse, clean_feeds
):
    single_customer_feeds = clean_feeds | {
        CUSTOMERS: clean_feeds[CUSTOMERS].filter("customer_id = 1")
    }
    NightlyJob(warehouse, single_customer_feeds).run(NEXT_RUN, last_stage="marts")
    Bronze(warehouse, CUSTOMERS).merge_latest(clean_feeds[CUSTOMERS])
    build_models(
        warehouse, NEXT_RUN, names=["stg_customers", "stg_orders", "fct_orders"]
    )
    assert MODELS["fct_orders"].table(warehouse).read().count() == 6
    assert not verify_warehouse(warehouse, NEXT_RUN, {})
    orphans_df = warehouse.table("failures", "orphaned_orders").read()
    assert_same_rows(
        orphans_df.select("order_id", "email"), [(3, None), (4, None), (5, None)]
    )


def test_delete_propagates_to_models_and_snapshot_despite_late_update(
    spark, warehouse, clean_feeds
):
    timestamps = [NEXT_RUN + timedelta(hours=offset) for offset in range(5)]
    feed_df = clean_feeds[CUSTOMERS].withColumn("_operation", lit("INSERT"))

    def apply_and_get_buyer_ids(*changes: tuple) -> list[int]:
        rows = [
            (2, "Ann", "Lee", "ann2@shop.test", None, "US", *change)
            for change in changes
        ]
        feeds = clean_feeds | {
            CUSTOMERS: feed_df.union(create_df(spark, rows, feed_df.schema))
        }
        NightlyJob(warehouse, feeds, capture=Capture.ARRIVAL_TIME, snapshots=True).run(
            NEXT_RUN, last_stage="staging"
        )
        return sorted(
            {
                row.customer_id
                for row in MODELS["stg_orders"].table(warehouse).read().collect()
            }
        )

    assert apply_and_get_buyer_ids() == [1, 2]
    assert apply_and_get_buyer_ids((timestamps[1], timestamps[1], "DELETE")) == [1]
    assert apply_and_get_buyer_ids((timestamps[2], timestamps[0], "UPDATE")) == [1]
    assert apply_and_get_buyer_ids(
        (timestamps[3], timestamps[3], "INSERT"),
        (timestamps[3], timestamps[3], "DELETE"),
    ) == [1, 2]
    versions_df = Snapshot(warehouse, CUSTOMERS).read().filter("customer_id = 2")
    periods_df = versions_df.select("valid_from", "valid_to", "ended_by_deletion")
    assert_same_rows(
        periods_df,
        [
            (EVENING, timestamps[0], False),
            (timestamps[0], timestamps[1], True),
            (timestamps[3], None, False),
        ],
    )
