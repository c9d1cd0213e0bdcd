"""Compare operators with brute-force Python results, using thresholds low enough to trigger skew handling."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import unix_micros

from tests.support import assert_same_rows, create_df
from tillhouse.functions.dates import from_instant, to_instant
from tillhouse.functions.money import average_item_price, discount_rate
from tillhouse.operators.changes import drift, compute_changeset
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import anti_join, lookup, semi_join, restrict_to_any
from tillhouse.operators.latest import latest_rows, get_latest_rows_with_counts
from tillhouse.operators.ordered import (
    join_as_of_day,
    busy_keys,
    greatest_before,
    with_running_totals,
    with_next,
    with_previous,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranks import medians

START = datetime(2025, 3, 9)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def chance():
    return random.Random(7)


def test_latest_rows_breaks_ties_by_earliest_load_then_greatest_value(spark):
    early, late = START, START + MINUTE
    rows = [
        (1, "older", 9, early, early),
        (1, "newer", 0, late, late),
        (2, "redelivered", 9, late, early),
        (2, "first", 0, early, early),
        (3, None, 9, early, early),
        (3, "", None, early, early),
        (3, "", -1, early, early),
        (None, "no key", 0, late, late),
    ]
    versions_df = create_df(
        spark,
        rows,
        "id long, name string, size int, _loaded_at timestamp_ntz, _updated_at timestamp_ntz",
    )
    assert_same_rows(latest_rows(versions_df, ["id"]), [rows[1], rows[3], rows[6]])
    assert_same_rows(
        latest_rows(versions_df, ["id"], ["name"]),
        [(1, "newer"), (2, "first"), (3, "")],
    )
    assert_same_rows(
        get_latest_rows_with_counts(versions_df, ["id"]),
        [(*rows[1], 2), (*rows[3], 2), (*rows[6], 3)],
    )


def test_joins_do_not_match_null_keys_or_fan_out_on_duplicate_keys(spark):
    facts_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, name string"
    )
    keys_df = create_df(spark, [(1,), (1,), (None,)], "id long")
    assert_same_rows(semi_join(facts_df, keys_df), [(1, "a"), (1, "b")])
    assert_same_rows(anti_join(facts_df, keys_df), [(2, "c"), (None, "d")])
    joined_df = lookup(
        facts_df, create_df(spark, [(2, 20), (None, 0)], "id long, size int"), "id"
    )
    assert_same_rows(
        joined_df, [(1, "a", None), (1, "b", None), (2, "c", 20), (None, "d", None)]
    )


def test_row_matching_multiple_key_sets_is_returned_once(spark):
    facts_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "a")], "id long, name string"
    )
    ids_df = create_df(spark, [(1,), (None,)], "id long")
    names_df = create_df(spark, [("a",)], "name string")
    assert_same_rows(
        restrict_to_any(facts_df, ids_df, names_df), [(1, "a"), (1, "b"), (None, "a")]
    )


def test_changeset_and_drift_report_only_changed_rows(spark):
    schema = "id long, name string, stamp int"
    old_df = create_df(
        spark, [(1, None, 1), (2, "same", 1), (3, None, 1), (4, "gone", 1)], schema
    )
    new_df = create_df(
        spark, [(1, None, 2), (2, "same", 2), (3, "", 2), (5, None, 2)], schema
    )
    expected = [
        (3, (3, None, 1), (3, "", 2)),
        (4, (4, "gone", 1), None),
        (5, None, (5, None, 2)),
    ]
    assert_same_rows(
        compute_changeset(old_df, new_df, ["id"], ignore=["stamp"]), expected
    )
    expected = [(3, "different", ["name"]), (4, "extra", []), (5, "missing", [])]
    assert_same_rows(drift(old_df, new_df, ["id"], ignore=["stamp"]), expected)


@pytest.mark.parametrize(
    "busy_above", [0, 50, 10_000], ids=["all sliced", "hot key sliced", "none sliced"]
)
def test_running_totals(spark, chance, busy_above):
    days = [
        None,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 2),
    ]
    rows = [
        (
            chance.choice([0, 0, 0, *range(1, 9)]),
            chance.choice(days),
            row_id,
            chance.randint(1, 99),
        )
        for row_id in chance.sample(range(-300, 300), 400)
    ]
    expected = []
    for key, day, row_id, amount in rows:
        partition = [
            (other_day or date.min, other_id, value)
            for other_key, other_day, other_id, value in rows
            if other_key == key
        ]
        row_number = sum(other[:2] <= (day or date.min, row_id) for other in partition)
        running_total = sum(
            value for other_day, _, value in partition if other_day <= (day or date.min)
        )
        expected.append((key, day, row_id, amount, row_number, running_total))
    orders_df = create_df(spark, rows, "owner long, day date, id long, amount long")
    hot_keys = busy_keys(orders_df, "owner", busy_above)
    assert_same_rows(
        with_running_totals(
            orders_df, "owner", "day", "id", "amount", hot_keys, block_bits=5
        ),
        expected,
    )


def test_finds_previous_and_next_rows_within_and_across_time_buckets(spark, chance):
    minutes_by_key = {
        key: sorted(chance.sample(range(900), count))
        for key, count in enumerate([200, 20, 2, 1])
    }
    rows = [
        (key, START + minute * MINUTE, minute)
        for key in minutes_by_key
        for minute in minutes_by_key[key]
    ]
    events_df = create_df(spark, rows, "id long, at timestamp_ntz, minute int")
    result_df = with_next(
        with_previous(events_df, ["id"], "at", ["minute"]), ["id"], "at", ["minute"]
    )
    expected = [
        (key, *triple)
        for key, minutes in minutes_by_key.items()
        for triple in zip([None, *minutes], minutes, [*minutes[1:], None])
    ]
    assert_same_rows(
        result_df.select("id", "previous.minute", "minute", "next.minute"), expected
    )


def test_greatest_before_uses_only_strictly_earlier_rows(spark, chance):
    rows = [
        (
            chance.randrange(3),
            START + chance.randrange(30) * 7 * MINUTE,
            chance.randrange(999),
        )
        for _ in range(150)
    ]
    expected = {
        (
            key,
            ts,
            max(
                (
                    value
                    for other_key, other_ts, value in rows
                    if other_key == key and other_ts < ts
                ),
                default=None,
            ),
        )
        for key, ts, _ in rows
    }
    events_df = create_df(spark, rows, "id long, at timestamp_ntz, value int")
    assert_same_rows(greatest_before(events_df, "id", "at", "value"), expected)


def test_as_of_join_matches_latest_event_on_or_before_date(spark):
    days = [date(2025, 1, day_of_month) for day_of_month in range(1, 5)]
    events_df = create_df(
        spark,
        [(1, days[1], 5), (1, days[1], 6), (1, days[3], 7)],
        "id long, day date, n int",
    )
    left_df = create_df(
        spark, [*((1, day) for day in days), (2, days[3])], "id long, day date"
    )
    joined_df = join_as_of_day(
        left_df, events_df.selectExpr("id", "day", "struct(n) AS event"), "id", "day"
    )
    expected = [
        (1, days[0], None),
        (1, days[1], 6),
        (1, days[2], 6),
        (1, days[3], 7),
        (2, days[3], None),
    ]
    assert_same_rows(joined_df.select("id", "day", "event.n"), expected)


def test_medians_are_exact(spark, chance):
    groups = {
        "single": [3],
        "far apart": [-(10**15), 10**15 + 1],
        "mostly zero": [0] * 60 + list(range(41)),
        "crowded in one bin": [10**12 + chance.randrange(50) for _ in range(200)],
        "both signs": [chance.randint(-999, 999) for _ in range(301)],
    }
    df = create_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value long",
    )
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert sorted(medians(df, ["name"], "value").collect()) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(-500, 500), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    cycle = nodes[490:499]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    edges += [edges[0][::-1], (nodes[499], nodes[499])]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long"), "a", "b"),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, chance, min_baskets):
    baskets = [
        sorted(chance.sample(range(40), size))
        for size in [35, 35, 30, 22, 9, 6, 5, *[1, 2, 3, 4] * 12]
    ]
    item_support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, item_support[a], item_support[b], count)
        for (a, b), count in pair_support.items()
        if count >= min_baskets
    ]
    items_df = create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket long, item long",
    )
    assert_same_rows(
        find_frequent_pairs(items_df, min_baskets, small_basket=4, block_items=8),
        expected,
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_huge_baskets(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    items_df = large_baskets_df.unionByName(
        create_df(spark, [(2, 7), (2, 8)], "basket long, item long")
    )
    assert_same_rows(find_frequent_pairs(items_df, 3), [(7, 8, 3, 3, 3)])


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("200.00", "0.01", 0, "0.0001", None),
        ("200.00", "-0.01", 3, "-0.0001", "66.67"),
        ("0.05", "0", -2, "0", "-0.03"),
        ("0", "1", 1, None, "0"),
        ("99999999.99", "99994999.99", 1, "0.9999", "99999999.99"),
        ("99999800.01", "4999.99", 1, "0", "99999800.01"),
    ]
    rows = [
        (Decimal(amount), Decimal(discount), item_count)
        for amount, discount, item_count, _, _ in cases
    ]
    orders_df = create_df(
        spark,
        rows,
        "order_amount decimal(10,2), discount_amount decimal(10,2), item_count int",
    )
    expected = [
        (rate and Decimal(rate), price and Decimal(price)) for *_, rate, price in cases
    ]
    assert orders_df.select(discount_rate(), average_item_price()).collect() == expected


def test_timestamps_convert_as_utc_during_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    timestamps_df = create_df(spark, [(dst_gap_ts,)], "at timestamp_ntz")
    micros, round_trip_ts = timestamps_df.select(
        unix_micros(to_instant("at")), from_instant(to_instant("at"))
    ).first()
    assert (micros, round_trip_ts) == (
        (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        dst_gap_ts,
    )
