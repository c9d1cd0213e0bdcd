"""Test data quality check and gate results, stored failure rows, and profiling error bounds."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import assert_same_rows, connect_duckdb, create_df, order
from tillhouse.dataset import AS_OF, LAST_RUN
from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.operators.sketches import column_profile, hot_keys
from tillhouse.quality import queries
from tillhouse.quality.anomalies import detect_volume_anomalies
from tillhouse.quality.gates import check_freshness, gate_orders
from tillhouse.quality.runner import run_suite, store_failures
from tillhouse.quality.suites import SUITES

# Synthetic customer record that passes all quality checks.
CUSTOMER = (1, "Ann", "Lee", "ann@shop.test", None, "US", LAST_RUN, LAST_RUN, "INSERT")


def make_bronze_reader(spark, orders):
    customers_df = create_df(spark, [CUSTOMER], CUSTOMERS.bronze_schema)
    return {
        "bronze_customers": customers_df,
        "bronze_orders": create_df(spark, orders, ORDERS.bronze_schema),
    }.get


@pytest.mark.parametrize(
    "undated, status, passed", [(10, "warn", True), (11, "error", False)]
)
def test_suite_fails_only_above_error_threshold(
    spark, warehouse, undated, status, passed
):
    orders = [
        order(n, LAST_RUN, order_amount=0, order_date=None if n < undated else AS_OF)
        for n in range(1000)
    ]
    outcome = run_suite(
        warehouse, "source", make_bronze_reader(spark, orders), LAST_RUN
    )
    failed_checks_df = outcome.results.filter("failures > 0").select(
        "column_name", "failures", "status"
    )
    assert_same_rows(
        failed_checks_df,
        [("order_date", undated, status), ("order_amount", 1000, "warn")],
    )
    assert outcome.passed == passed
    assert warehouse.run_log().first().status == ("succeeded" if passed else "failed")


def test_rerun_clears_stored_failures_for_passing_checks(spark, warehouse):
    checks = SUITES["source"]["bronze_orders"]
    invalid_orders = [
        order(1, LAST_RUN, status="LOST"),
        order(1, LAST_RUN, customer_id=2),
    ]
    failures_table = store_failures(
        warehouse,
        "bronze_orders",
        checks,
        make_bronze_reader(spark, invalid_orders),
        AS_OF,
    )
    partition_values = {
        path.name.partition("=")[2]
        for path in Path(failures_table.path).glob("data/check_name=*")
    }
    assert partition_values == {
        "accepted_values_status",
        "relationships_customer_id",
        "unique_order_id",
    }
    assert failures_table.read(where="check_name = 'unique_order_id'").count() == 2
    store_failures(
        warehouse,
        "bronze_orders",
        checks,
        make_bronze_reader(spark, [order(1, LAST_RUN)]),
        AS_OF,
    )
    assert failures_table.read().isEmpty()


def test_only_gold_layer_gates_are_blocking(spark, warehouse):
    valid_df, invalid_df = (
        create_df(spark, [order(1, LAST_RUN, order_amount=amount)], ORDERS.feed_schema)
        for amount in (1, -1)
    )
    customers_df = create_df(spark, [CUSTOMER], CUSTOMERS.bronze_schema)
    for raw_df, gold_df, should_pass in (
        (invalid_df, valid_df, True),
        (valid_df, invalid_df, False),
    ):
        fact_df = gold_df.withColumnRenamed("order_amount", "gross_order_amount")
        assert (
            gate_orders(warehouse, raw_df, fact_df, customers_df, LAST_RUN).passed
            == should_pass
        )


def test_table_becomes_stale_25_hours_after_last_load(spark, warehouse):
    loaded_at = LAST_RUN - timedelta(hours=25)
    tables = {"loaded": create_df(spark, [(loaded_at,)], "_loaded_at timestamp_ntz")}
    tables["empty"] = tables["loaded"].limit(0)
    assert check_freshness(
        warehouse, tables, LAST_RUN - timedelta(microseconds=1)
    ).passed
    outcome = check_freshness(warehouse, tables, LAST_RUN)
    assert (outcome.passed, outcome.results.collect()) == (
        False,
        [("loaded", loaded_at, 25)],
    )


@pytest.mark.parametrize(
    "last_count, anomaly", [(0, "low"), (4, "none"), (16, "none"), (17, "high")]
)
def test_daily_volume_is_anomalous_only_beyond_three_standard_deviations(
    spark, last_count, anomaly
):
    daily_counts = [*[13, 7] * 6, *[10] * 16, last_count]
    rows = [
        (date(2025, 12, 3) + timedelta(index),)
        for index, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    result_df = detect_volume_anomalies(
        create_df(spark, rows, "order_date date"), AS_OF
    ).filter("baseline_mean IS NOT NULL")
    assert result_df.collect() == [(date(2025, 12, 31), last_count, 10.0, 2.0, anomaly)]


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_column_profiles_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 35
    conn = connect_duckdb(data_dir)
    for table, column, row_count, null_count, estimate in profile:
        counts = conn.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(total, non_null_count, distinct_count)] = counts.fetchall()
        assert (row_count, null_count) == (total, total - non_null_count)
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_column_profile_is_accurate_beyond_sketch_capacity(spark):
    profile_df = column_profile(
        spark.range(1_000_000).selectExpr(
            "id", "'' AS blank", "string(NULL) AS missing"
        )
    )
    estimates = [row.distinct_estimate for row in profile_df.collect()]
    assert estimates == [pytest.approx(1_000_000, rel=0.05), 1, 0]


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_detects_hot_keys_in_bronze_tables(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    hot_key_rows = queries.approx_hot_keys(spark, data_dir).collect()
    for table, key in (
        ("bronze_orders", "customer_id"),
        ("bronze_order_items", "product_id"),
    ):
        counts = connect_duckdb(data_dir).sql(
            f"SELECT {key}, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"
        )
        assert_hot_keys(
            [row for row in hot_key_rows if row.key_name == key],
            dict(counts.fetchall()),
        )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 WHEN id % 999 = 2 THEN -3 "
        "WHEN id % 2100 = 4 THEN -4 ELSE id END AS key"
    )
    hot_key_rows = hot_keys(df, "key").collect()
    assert {row.key_value for row in hot_key_rows} == {-1, -2, -3}
    assert_hot_keys(
        hot_key_rows,
        dict(df.filter("key < 0").groupBy("key").count().collect()),
        total=400_000,
    )


def assert_hot_keys(hot_key_rows, exact_counts, total=None):
    total = total or sum(exact_counts.values())
    assert {row.key_value for row in hot_key_rows} >= {
        key for key, count in exact_counts.items() if count >= total / 1000
    }
    for row in hot_key_rows:
        assert row.total_rows == total
        assert exact_counts[row.key_value] >= total / 2000
        assert abs(row.rows_estimate - exact_counts[row.key_value]) <= total / 2000
