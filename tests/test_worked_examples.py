"""Test the main models and reports on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, create_df, order
from tillhouse.analytics.attribution import attribute_orders
from tillhouse.analytics.customers import compute_cohort_values
from tillhouse.analytics.revenue import compute_restatement
from tillhouse.dataset import AS_OF, LAST_RUN
from tillhouse.entities import ORDERS
from tillhouse.models.intermediate import customer_orders_summary
from tillhouse.models.marts import order_fact

OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)


@pytest.fixture
def orders(spark):
    """Return three orders for Ann (one in October, two on one December day), one for Bo and one for an unknown customer."""
    measures = {
        "order_amount": 100,
        "discount_amount": 25,
        "tax_amount": 6,
        "item_count": 3,
    }
    rows = [
        order(1, LAST_RUN, order_date=date(2025, 10, 5), **measures),
        order(
            3,
            LAST_RUN,
            order_date=date(2025, 12, 2),
            order_amount=20,
            shipping_cost=None,
            item_count=0,
        ),
        order(
            2,
            LAST_RUN,
            order_date=date(2025, 12, 2),
            order_amount=30,
            shipping_cost=5,
            status="COMPLETED",
        ),
        order(
            4,
            LAST_RUN,
            order_date=date(2025, 10, 3),
            order_amount=40,
            customer_id=2,
            item_count=None,
        ),
        order(5, LAST_RUN, order_date=None, order_amount=7, customer_id=9),
    ]
    return create_df(spark, rows, ORDERS.feed_schema)


@pytest.fixture
def customers(spark):
    rows = [
        (1, "Ann", "Lee", "ann@shop.test", "US"),
        (2, "Bo", "Oz", "bo@shop.test", "CA"),
        (3, "Cy", "Oz", "", "JP"),
    ]
    return create_df(
        spark,
        rows,
        "customer_id long, first_name string, last_name string, email string, country string",
    )


def test_order_fact(spark, orders, customers):
    lines_df = create_df(
        spark,
        [(1, 7), (1, 8), (1, 7), (1, 99), (2, 99), (77, 7)],
        "order_id long, product_id long",
    )
    product_rows = [(7, "Tea", "Food"), (8, "Bag", None)]
    products_df = create_df(
        spark, product_rows, "product_id long, product_name string, category string"
    )
    fact = (
        order_fact(orders, customers, lines_df, products_df, LAST_RUN)
        .orderBy("order_id")
        .toArrow()
        .to_pydict()
    )
    assert fact["first_name"] == ["Ann", "Ann", "Ann", "Bo", None]
    assert fact["order_day_of_week"] == [1, 3, 3, 6, None]
    assert fact["total_order_value"] == [81, 35, None, 40, 7]
    assert fact["avg_item_price"] == [Decimal("33.33"), 30, None, None, 7]
    assert fact["discount_rate"] == [Decimal("0.25"), 0, 0, 0, 0]
    assert fact["is_completed_flag"] == [0, 1, 0, 0, 0]
    assert fact["customer_order_sequence"] == [1, 2, 3, 1, 1]
    assert fact["customer_cumulative_spend"] == [100, 150, 150, 40, 7]
    assert fact["distinct_products"] == [2, 0, None, None, None]
    assert fact["product_names"] == [["Bag", "Tea", "Tea"], [], None, None, None]
    assert fact["product_categories"] == [["Food", "Food"], [], None, None, None]


def test_customer_summary(orders, customers):
    summary_df = customer_orders_summary(customers, orders, LAST_RUN)
    expected = [
        (1, 3, 2, 150, 50.0, 100, 20, 4, 4 / 3, datetime(2025, 12, 2), 30, "Active"),
        (2, 1, 1, 40, 40.0, 40, 40, 0, 0.0, datetime(2025, 10, 3), 90, "At Risk"),
        (3, 0, 0, 0, 0.0, 0, 0, 0, 0.0, LAST_RUN, None, "Inactive"),
    ]
    assert_same_rows(
        summary_df.drop(*customers.columns[1:], "metric_calculated_at"), expected
    )


def test_restatement(spark):
    schema = (
        "order_id long, order_date date, customer_country string, total_order_value int"
    )
    reported = [
        (1, OCTOBER, "US", 10),
        (2, OCTOBER, "US", 20),
        (3, OCTOBER, "US", 30),
        (4, OCTOBER, "US", None),
    ]
    restated = [(1, OCTOBER, "US", 12), (2, NOVEMBER, "US", 25), (3, AS_OF, "US", 30)]
    restated += [(4, OCTOBER, "US", 0), (5, OCTOBER, "US", 7)]
    result_df = compute_restatement(
        create_df(spark, reported, schema),
        create_df(spark, restated, schema),
        before=AS_OF,
    )
    assert_same_rows(
        result_df,
        [
            (OCTOBER, "US", 60, 7, 30, 0, 20, 2, 19, 4),
            (NOVEMBER, "US", 0, 0, 0, 25, 0, 0, 25, 1),
        ],
    )


def test_attribution(spark, orders):
    contacts = [
        *2 * [("autumn", 1, 3, datetime(2025, 9, 28, 0, 1))],
        ("autumn", 2, 4, datetime(2025, 9, 25, 23, 59)),
        ("autumn", 1, None, datetime(2025, 12, 1)),
        ("advent", 1, 2, datetime(2025, 12, 2, 23)),
        ("winter", 1, 1, datetime(2025, 12, 2, 23)),
    ]
    contacts_df = create_df(
        spark,
        contacts,
        "file_name string, customer_id long, amount int, created_at timestamp_ntz",
    )
    expected = [
        ("autumn", 3, 2, 7, 1, 100),
        ("advent", 1, 1, 2, 2, 50),
        ("winter", 1, 1, 1, 0, 0),
    ]
    assert_same_rows(attribute_orders(contacts_df, orders), expected)


def test_cohorts(orders):
    expected = [
        (OCTOBER, 0, 2, 2, 140, 1.0, 70.0),
        (OCTOBER, 1, 2, 0, 0, 0.0, 70.0),
        (OCTOBER, 2, 2, 1, 50, 0.5, 95.0),
    ]
    assert_same_rows(compute_cohort_values(orders, AS_OF), expected)
