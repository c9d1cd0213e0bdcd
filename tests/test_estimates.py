"""Compare sketch-based approximate reports with exact results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import connect_duckdb
from tillhouse.analytics import queries
from tillhouse.analytics.customers import estimate_active_customers
from tillhouse.analytics.revenue import order_value_quantiles
from tillhouse.models.sql import MODEL_CTES

QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99)


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_active_customer_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    order_dates_sql = f"{MODEL_CTES} SELECT DISTINCT customer_id, order_date FROM stg_orders WHERE order_date IS NOT NULL"
    orders = connect_duckdb(data_dir).sql(order_dates_sql).fetchall()
    estimates = sorted(queries.approx_active_customers(spark, data_dir).collect())
    assert [row.as_of for row in estimates] == [
        date(2025, 1, 1) + timedelta(days) for days in range(365)
    ]
    for as_of, *window_estimates in estimates:
        for estimate, window_days in zip(window_estimates, (30, 90)):
            exact_count = len(
                {
                    customer_id
                    for customer_id, day in orders
                    if 0 <= (as_of - day).days <= window_days
                }
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_active_customer_estimates_are_accurate_beyond_sketch_capacity(spark):
    start_date = date(2025, 1, 1)
    column_exprs = (
        "id % 400000 AS customer_id",
        f"DATE '{start_date}' + int(id / 200000) AS order_date",
    )
    orders_df = spark.range(600_000).selectExpr(*column_exprs)
    estimates = sorted(
        estimate_active_customers(
            orders_df, start_date + timedelta(31), start_date + timedelta(33)
        ).collect()
    )
    assert [row.active_estimate for row in estimates] == pytest.approx(
        [400_000, 200_000, 0], rel=0.05
    )
    assert [row.engaged_estimate for row in estimates] == pytest.approx(
        [400_000] * 3, rel=0.05
    )


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    values_by_group = defaultdict(list)
    order_values_sql = f"{MODEL_CTES} SELECT customer_country, order_year, total_order_value FROM fct_orders"
    for country, year, value in (
        connect_duckdb(data_dir).sql(order_values_sql).fetchall()
    ):
        if year is not None and value is not None:
            values_by_group[country, year].append(value)
    estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for country, year, count, *quantiles in estimates:
        values = values_by_group[country, year]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(QUANTILE_PROBABILITIES, quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / count <= probability + 0.005
            )
            assert (
                sum(value <= quantile for value in values) / count
                >= probability - 0.005
            )


def test_quantiles_are_accurate_for_large_group(spark):
    group_exprs = (
        "'US' AS customer_country",
        "2025 AS order_year",
        "DATE '2025-01-01' AS order_date",
    )
    fact_df = spark.range(500_000).selectExpr(
        *group_exprs, "CAST(id * 7919 % 500000 AS decimal(12,2)) AS total_order_value"
    )
    quantiles = order_value_quantiles(fact_df).first()[3:]
    assert [float(value) / 500_000 for value in quantiles] == pytest.approx(
        QUANTILE_PROBABILITIES, abs=0.005
    )
