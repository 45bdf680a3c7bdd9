"""Tests that estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, expr, lit

from brewline.jobs.reach import save_drink_sketches, weekly_drink_reach
from brewline.operators.sampling import systematic_sample
from brewline.plans import estimates as plans
from brewline.reports import estimates
from brewline.sources.dataset import served_orders
from tests.support import assert_rows_equal, read_stored_rows


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_store_customers(spark, data_dir):
    customers = defaultdict(list)
    for row in read_stored_rows(data_dir, "served_orders"):
        if row["customer_id"]:
            customers[row["store_id"]].append(row["customer_id"])
            customers[None].append(row["customer_id"])
    results = plans.approx_store_customers(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in results],
        [(store, len(ids)) for store, ids in customers.items()],
    )
    assert all(
        is_within_tolerance(row.est_customers, len(set(customers[row.store_id])))
        for row in results
    )


def test_weekly_drink_reach(spark, data_dir):
    weekly_sales = defaultdict(list)
    for row in read_stored_rows(data_dir, "served_orders"):
        if row["customer_id"] and row["drink"] is not None:
            date = row["order_ts"].date()
            weekly_sales[row["drink"], date - timedelta(date.weekday())].append(
                (date, row["customer_id"])
            )
    results = plans.approx_weekly_drink_reach(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in results],
        [
            (*key, len({date for date, _ in sales}))
            for key, sales in weekly_sales.items()
        ],
    )
    cumulative_customers = defaultdict(set)
    for row in sorted(results):
        week_customers = {
            customer for _, customer in weekly_sales[row.drink, row.week_start]
        }
        cumulative_customers[row.drink] |= week_customers
        assert is_within_tolerance(row.est_week_customers, len(week_customers))
        assert is_within_tolerance(
            row.est_total_customers, len(cumulative_customers[row.drink])
        )


def test_sketches_can_be_saved_for_overlapping_date_ranges(
    spark, awkward_dir, tmp_path
):
    orders = served_orders(spark, awkward_dir)
    for date_filter in (
        "date(order_ts) < '2026-03-08'",
        "date(order_ts) >= '2026-03-04'",
    ):
        save_drink_sketches(orders.filter(date_filter), str(tmp_path))
    assert_rows_equal(
        weekly_drink_reach(spark, str(tmp_path)),
        plans.approx_weekly_drink_reach(spark, awkward_dir),
    )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    orders = spark.range(400_000).selectExpr(
        "'Latte' drink", "string(id) customer_id", "date'2026-03-02' order_ts"
    )
    sketches = estimates.daily_drink_sketches(orders)
    assert len(sketches.first().customers) < 17_000
    assert is_within_tolerance(
        estimates.approx_weekly_drink_reach(sketches).first().est_total_customers,
        400_000,
    )


def test_order_value_quantiles(spark, large_dir):
    revenues_by_store = defaultdict(list)
    for row in read_stored_rows(large_dir, "served_orders"):
        if (row["revenue"] or 0) > 0:
            revenues_by_store[row["store_id"]].append(row["revenue"])
    results = plans.approx_order_value_quantiles(spark, large_dir).collect()
    assert_rows_equal(
        [row[:2] for row in results],
        [(store, len(amounts)) for store, amounts in revenues_by_store.items()],
    )
    for store, count, *quantiles in results:
        amounts = sorted(revenues_by_store[store])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(amounts)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_right(amounts, quantile) >= (probability - 0.002) * count - 1
            assert bisect_left(amounts, quantile) <= (probability + 0.002) * count + 1


def assert_best_sellers(results, exact_counts):
    total = exact_counts.total()
    assert {pair for pair, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[:2] for row in results
    }
    for row in results:
        assert row.total_orders == total
        assert exact_counts[row[:2]] >= 0.0005 * total
        assert abs(row.est_orders - exact_counts[row[:2]]) <= 0.0002 * total


def test_best_sellers(spark, data_dir):
    rows = read_stored_rows(data_dir, "served_orders")
    exact_counts = Counter(
        (row["store_id"], row["drink"]) for row in rows if row["drink"] is not None
    )
    assert_best_sellers(
        plans.approx_best_sellers(spark, data_dir).collect(), exact_counts
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    store_expr = "CASE WHEN id % 2 = 0 THEN concat('1:', int(sqrt(id % 90000))) ELSE string(id) END"
    orders = spark.range(400_000).selectExpr(f"{store_expr} store_id", "':Latte' drink")
    assert_best_sellers(
        estimates.approx_best_sellers(orders).collect(),
        Counter(map(tuple, orders.collect())),
    )


def test_audit_sample_has_exact_sizes_and_matches_time_distribution(spark, data_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "served_orders")]
    sample = plans.store_order_sample(spark, data_dir).collect()
    assert Counter(row[:-1] for row in sample) <= Counter(rows)
    for store in {row[1] for row in rows}:
        all_times = sorted(row[-1] for row in rows if row[1] == store)
        sampled_times = sorted(row.order_ts for row in sample if row.store_id == store)
        assert len(sampled_times) == math.ceil(len(all_times) / 50)
        assert {row.weight for row in sample if row.store_id == store} == {
            len(all_times) / len(sampled_times)
        }
        max_cdf_gap = max(
            abs(
                bisect_left(sampled_times, ts) / len(sampled_times)
                - bisect_left(all_times, ts) / len(all_times)
            )
            for ts in all_times
        )
        assert max_cdf_gap <= 1 / len(sampled_times)


def test_sample_is_independent_of_input_order(spark, awkward_dir):
    shuffled = served_orders(spark, awkward_dir).repartition(5)
    assert_rows_equal(
        systematic_sample(shuffled, ["store_id"], "order_ts", 50),
        plans.store_order_sample(spark, awkward_dir),
    )


def test_sampling_is_uniform_and_counts_duplicates_separately(spark):
    stores = spark.range(7000).select(
        "id", explode(lit([0, 1, 1, 1, 2, 3, 4])).alias("minute")
    )
    orders = stores.withColumn(
        "time", expr("timestamp_ntz'2026-03-02' + INTERVAL 25 MINUTES * minute")
    )
    sample_counts = dict(
        systematic_sample(orders, ["id"], "time", one_in=4)
        .groupBy("minute")
        .count()
        .collect()
    )
    assert sample_counts == pytest.approx(
        {0: 2000, 1: 6000, 2: 2000, 3: 2000, 4: 2000}, rel=0.08
    )


def test_heavily_duplicated_row_is_sampled_proportionally(spark):
    duplicates = spark.range(500_001).selectExpr(
        "'hub' store", "timestamp_ntz'2026-03-02' time"
    )
    assert systematic_sample(duplicates, ["store"], "time", one_in=2).count() == 250_001
