"""Test that merges and archiving keep each record exactly once, regardless of batch order or where a job fails."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    corrupted,
    create_df,
    order,
    stopping_at_commit,
)
from tillhouse.bronze import sql
from tillhouse.bronze.archive import archive_old_rows, read_tier
from tillhouse.bronze.tables import Bronze
from tillhouse.dataset import AS_OF, LAST_RUN, NEXT_RUN
from tillhouse.entities import CUSTOMERS, ORDERS, build_schema
from tillhouse.handover import read_revisions_since
from tillhouse.operators.latest import latest_rows
from tillhouse.storage.schema_guard import SchemaChangeError
from tillhouse.storage.warehouse import Warehouse


def test_insert_applies_defaults_partitions_by_load_date_and_skips_existing_keys(
    spark, warehouse
):
    def create_customers(*rows):
        return create_df(
            spark,
            [(*row, None, None, None, None) for row in rows],
            build_schema(**CUSTOMERS.columns),
        )

    bronze = (
        Bronze(warehouse, CUSTOMERS)
        .create()
        .insert(create_customers((1, "Ann")), LAST_RUN)
    )
    bronze.create().insert(
        create_customers((1, "Other"), (2, "Bo"), (None, "Nobody")), NEXT_RUN
    )
    actual_df = bronze.table.read().select(
        "customer_id", "first_name", "_loaded_at", "_updated_at", "_operation"
    )
    assert_same_rows(
        actual_df,
        [
            (1, "Ann", LAST_RUN, LAST_RUN, "INSERT"),
            (2, "Bo", NEXT_RUN, NEXT_RUN, "INSERT"),
        ],
    )
    partitions = {
        path.name for path in Path(bronze.table.path).glob("data/load_date=*")
    }
    assert partitions == {"load_date=2026-01-01", "load_date=2026-02-01"}


def test_merge_newer_is_atomic_and_idempotent(odd, warehouse):
    bronze = Bronze(warehouse, ORDERS).import_history(odd.bronze(ORDERS))
    with stopping_at_commit("bronze_orders"):
        bronze.merge_newer(odd.feed(ORDERS))
    assert_same_rows(bronze.current(), odd.latest(ORDERS))
    folders = bronze.merge_newer(odd.feed(ORDERS)).table.folders
    assert bronze.merge_newer(odd.feed(ORDERS)).table.folders == folders
    assert_matches_sql(bronze.current(), sql.BRONZE_ORDERS_UPSERT, odd.folder)


def test_reimporting_history_preserves_merged_changes(odd, warehouse):
    bronze = (
        Bronze(warehouse, ORDERS)
        .import_history(odd.bronze(ORDERS))
        .merge_latest(odd.feed(ORDERS))
    )
    bronze.import_history(odd.bronze(ORDERS))
    assert_same_rows(
        bronze.current(), latest_rows(odd.bronze_and_feed(ORDERS), ORDERS.keys)
    )


def test_merge_latest_is_independent_of_batching(odd, warehouse):
    bronze = Bronze(warehouse, ORDERS).create(by_load_date=False)
    versions = odd.bronze_and_feed(ORDERS)
    for batch in (2, 0, 1, 0):
        bronze.merge_latest(
            versions.filter(pmod(F.hash(*versions.columns), lit(3)) == batch)
        )
    assert_same_rows(bronze.current(), latest_rows(versions, ORDERS.keys))


def test_attached_and_imported_tables_have_same_revisions(odd, warehouse, tmp_path):
    imported = Bronze(warehouse, ORDERS).import_history(odd.bronze(ORDERS))
    attached = Bronze(
        Warehouse(warehouse.spark, str(tmp_path / "attached")), ORDERS
    ).attach(odd.path("bronze_orders"))
    for bronze in (imported, attached):
        bronze.merge_latest(
            odd.feed(ORDERS).filter("day(_loaded_at) < 12")
        ).merge_latest(odd.feed(ORDERS))
    assert_same_rows(
        *(
            read_revisions_since(bronze.table, 1, ORDERS.keys)
            for bronze in (attached, imported)
        )
    )


def test_attribute_lookup_ignores_superseded_versions(spark, warehouse, tmp_path):
    versions = [
        order(1, LAST_RUN, customer_id=7),
        order(1, NEXT_RUN, customer_id=8),
        order(2, LAST_RUN, customer_id=7),
    ]
    create_df(spark, versions, ORDERS.feed_schema).write.parquet(str(tmp_path / "raw"))
    bronze = Bronze(warehouse, ORDERS).attach(str(tmp_path / "raw"))
    assert_same_rows(
        bronze.current(within=create_df(spark, [(7,)], "customer_id long")),
        versions[2:],
    )


def test_schema_mismatch_is_rejected_before_write(odd, warehouse):
    bronze = Bronze(warehouse, ORDERS).create()
    with pytest.raises(
        SchemaChangeError, match=r"new \['state'\], missing \['status'\]"
    ):
        bronze.merge_newer(odd.feed(ORDERS).withColumnRenamed("status", "state"))
    assert not (Path(bronze.table.path) / "data").exists()


@pytest.mark.parametrize("rerun_date", [date(2025, 6, 1), AS_OF, date(2026, 3, 1)])
def test_interrupted_archive_recovers_on_rerun(odd, warehouse, rerun_date):
    bronze = Bronze(warehouse, ORDERS).attach(odd.path("bronze_orders"))
    with stopping_at_commit("bronze/bronze_orders"):
        archive_old_rows(bronze, AS_OF)
    assert_same_rows(bronze.table.read(), odd.bronze(ORDERS))

    archive_old_rows(bronze, rerun_date)
    assert_same_rows(bronze.table.read(), odd.bronze(ORDERS))
    is_past_retention = f"datediff('{rerun_date}', _loaded_at) > 90"
    assert_same_rows(
        read_tier(bronze, "archive"), odd.bronze(ORDERS).filter(is_past_retention)
    )
    folders = bronze.table.folders
    archive_old_rows(bronze, rerun_date)
    assert bronze.table.folders == folders


def test_incremental_archive_reads_only_eligible_month_partitions(odd, warehouse):
    bronze = Bronze(warehouse, ORDERS).import_history(odd.bronze(ORDERS))
    archive_old_rows(bronze, AS_OF)
    pruned_folders = [
        folder for folder in bronze.table.folders if "load_month=2025-10" not in folder
    ]
    with corrupted(
        file for folder in pruned_folders for file in Path(folder).glob("*.parquet")
    ):
        archive_old_rows(bronze, date(2026, 1, 20))
    assert_same_rows(
        read_tier(bronze, "hot"),
        odd.latest(ORDERS).filter("_loaded_at >= '2025-10-22'"),
    )
    assert_same_rows(bronze.current(), odd.latest(ORDERS))


@pytest.mark.usefixtures("narrow_key_ranges")
def test_stale_replay_does_not_overwrite_archived_row(spark, warehouse):
    existing_ts = datetime(2025, 1, 2)
    stale_ts = datetime(2025, 1, 1)
    existing_rows = [order(1, existing_ts), order(2, existing_ts)]
    bronze = Bronze(warehouse, ORDERS).import_history(
        create_df(spark, existing_rows, ORDERS.feed_schema)
    )
    archive_old_rows(bronze, AS_OF)
    changes = [
        order(1, stale_ts, NEXT_RUN, status="CANCELLED"),
        order(2, NEXT_RUN, status="SHIPPED"),
    ]
    bronze.merge_newer(create_df(spark, changes, ORDERS.feed_schema))
    assert_same_rows(bronze.current(), [existing_rows[0], changes[1]])
    assert_same_rows(read_tier(bronze, "archive"), existing_rows[:1])
