"""Test reports against hand-computed results, using rows with ties, nulls, a duplicate and a refund."""

import math
from datetime import date, timedelta

import pytest

from brewline.reports import baskets, customers, health, pricing, sales, stores
from brewline.schemas import COMMIT_SCHEMA, SERVED_ORDER_SCHEMA
from tests.support import assert_rows_equal, at, make_df, make_served_order

ROWS = [
    ("o1", "north", "POS", "Latte", 2, 1.5, 3.0, "ann", at("2026-03-02 08:00")),
    ("o1", "north", "POS", "Latte", 2, 1.5, 3.0, "ann", at("2026-03-02 08:00")),
    ("o2", "north", "IOS", "Mocha", -1, 2.0, -2.0, "ann", at("2026-03-04 09:30")),
    ("o3", "south", "IOS", "Mocha", 1, 4.0, 4.0, "bob", at("2026-03-02 09:10")),
    ("o4", "west", None, None, None, 0.125, None, None, at("2026-03-05 23:59")),
]

SORTED_REPORTS = {
    sales.loaded_row_count: [(5,)],
    sales.revenue_by_store: [("north", 4.0), ("south", 4.0), ("west", None)],
    sales.store_performance: [("north", 3, 4.0), ("south", 1, 4.0), ("west", 1, None)],
    sales.popular_drinks: [("Latte", 2, 3.0), ("Mocha", 2, 6.0), (None, 1, 0.125)],
    sales.drink_revenue_by_store: [
        ("Latte", "north", 2, 6.0),
        ("Mocha", "south", 1, 4.0),
        ("Mocha", "north", 1, -2.0),
        (None, "west", 1, None),
    ],
    sales.popular_drinks_by_store: [
        ("north", "Latte", 2),
        ("north", "Mocha", 1),
        ("south", "Mocha", 1),
        ("west", None, 1),
    ],
    sales.orders_by_channel: [("POS", 2, 6.0), ("IOS", 2, 2.0), (None, 1, None)],
    sales.orders_by_hour: [(8, 2), (9, 2), (23, 1)],
    sales.peak_hours: [(8, 2), (9, 2), (23, 1)],
}

UNSORTED_REPORTS = {
    sales.batch_revenue_by_store: [("north", 4.0), ("south", 4.0), ("west", None)],
    sales.batch_revenue_by_drink: [("Latte", 6.0), ("Mocha", 2.0), (None, None)],
    sales.batch_revenue_by_system: [("POS", 6.0), ("IOS", 2.0), (None, None)],
    customers.customer_summary: [
        (
            "ann",
            3,
            2,
            1,
            4.0,
            at("2026-03-02 08:00"),
            at("2026-03-04 09:30"),
            "Latte",
            "north",
        ),
        (
            "bob",
            1,
            1,
            1,
            4.0,
            at("2026-03-02 09:10"),
            at("2026-03-02 09:10"),
            "Mocha",
            "south",
        ),
    ],
    customers.customer_rfm_scores: [
        ("ann", 1, 3, 4.0, 3, 3, 1),
        ("bob", 3, 1, 4.0, 1, 1, 1),
    ],
    customers.active_customers: [
        (date(2026, 3, 2), 2, 2, 2, 2),
        (date(2026, 3, 3), 0, 2, 2, 0),
        (date(2026, 3, 4), 1, 2, 2, 0),
        (date(2026, 3, 5), 0, 2, 2, 0),
    ],
}


@pytest.fixture(scope="module")
def orders(spark):
    return make_df(
        spark,
        [dict(zip(SERVED_ORDER_SCHEMA.names, row, strict=True)) for row in ROWS],
        SERVED_ORDER_SCHEMA,
    )


@pytest.mark.parametrize("report", SORTED_REPORTS)
def test_sorted_report_returns_expected_rows_in_order(orders, report):
    assert report(orders).collect() == SORTED_REPORTS[report]


@pytest.mark.parametrize("report", UNSORTED_REPORTS)
def test_unsorted_report_returns_expected_rows(orders, report):
    assert_rows_equal(report(orders), UNSORTED_REPORTS[report])


def test_cube_distinguishes_subtotals_from_null_dimension_values(orders):
    cube_df = sales.revenue_cube(orders)
    assert cube_df.count() == 4 + 4 + 4 + 3 + 3 + 3 + 3 + 1
    null_dimensions_df = cube_df.filter(
        "store_id IS NULL AND drink IS NULL AND system IS NULL"
    ).drop(*sales.DIMENSIONS)
    assert_rows_equal(
        null_dimensions_df,
        [(4, 1, None, None), (5, 1, None, None), (6, 1, None, None), (7, 5, 4, 8.0)],
    )


def test_daily_anomaly_requires_four_week_baseline_with_nonzero_variance(spark):
    counts_by_store = {
        "busy": [1, 3] * 14 + [6],
        "calm": [1, 3] * 14 + [5],
        "flat": [2] * 28 + [9],
        "young": [1, 3] * 13 + [9],
    }
    rows = [
        make_served_order(at("2026-02-01") + timedelta(days=day), store_id=store)
        for store, daily_counts in counts_by_store.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    stddev = math.sqrt(28 / 27)
    anomalies_df = stores.daily_order_anomalies(
        make_df(spark, rows, SERVED_ORDER_SCHEMA)
    )
    assert_rows_equal(
        anomalies_df, [("busy", date(2026, 3, 1), 6, 2.0, stddev, 4 / stddev)]
    )


def test_price_history_spans_gaps_and_breaks_ties_by_lowest_price(spark):
    prices_by_day = {1: [3.0, 3.0, 1.0], 4: [3.0], 5: [2.0, 3.0], 6: [0.0], 7: [3.0]}
    rows = [
        make_served_order(f"2026-03-0{day}", price=price)
        for day, prices in prices_by_day.items()
        for price in prices
    ]
    march_1, march_5, march_7 = (date(2026, 3, day) for day in (1, 5, 7))
    history_df = pricing.menu_price_history(
        make_df(spark, rows, SERVED_ORDER_SCHEMA)
    ).drop("store_id", "drink")
    assert_rows_equal(
        history_df,
        [
            (march_1, march_5, 3.0, 2),
            (march_5, march_7, 2.0, 1),
            (march_7, None, 3.0, 1),
        ],
    )


def test_frequent_itemsets_require_at_least_two_baskets(spark):
    drinks_by_customer = {"ann": "ABC", "bob": "ABB", "cat": "BC", "dan": "A"}
    rows = [
        make_served_order(customer_id=customer, drink=drink)
        for customer, drinks in drinks_by_customer.items()
        for drink in drinks
    ]
    itemsets_df = baskets.frequent_drink_sets(make_df(spark, rows, SERVED_ORDER_SCHEMA))
    assert_rows_equal(itemsets_df, [("A|B", 2, 2, 0.5), ("B|C", 2, 2, 0.5)])


def test_rewinds_count_only_offset_decreases_in_commit_time_order(spark):
    commit_log = [(0, 50), (1, 90), (1, 70), (2, 60), (2, 60), (3, 55), (4, 99)]
    base_commit = {"group_id": "sink", "topic_partition": 3}
    rows = [
        base_commit
        | {"next_offset": offset, "committed_at": at(f"2026-03-02 08:0{minute}")}
        for minute, offset in commit_log
    ]
    assert_rows_equal(
        health.commit_rewinds(make_df(spark, rows, COMMIT_SCHEMA)),
        [("sink", 3, 2, 35, 30)],
    )
