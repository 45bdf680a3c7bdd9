"""Tests that evaluate the models on held-out weeks and check for future data leakage."""

import re
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, lit

from brewline.models import anomalies, churn, forecast, tastes
from brewline.plans import predictions
from brewline.schemas import SERVED_ORDER_SCHEMA
from brewline.sources.dataset import served_orders
from tests.support import assert_rows_equal, make_df, make_served_order


def read_served_orders(data_dir):
    return pd.read_parquet(f"{data_dir}/served_orders.parquet")


def read_known_customer_orders(data_dir):
    orders = read_served_orders(data_dir)
    return orders[
        orders.customer_id.notna() & ~orders.customer_id.isin(["", "customer_0"])
    ]


def before(spark, data_dir, cutoff_date):
    return served_orders(spark, data_dir).filter(
        col("order_ts") < lit(cutoff_date).cast("timestamp_ntz")
    )


def test_forecast_includes_actual_and_naive_order_counts(spark, data_dir):
    orders = read_served_orders(data_dir)
    counts = orders.groupby(["store_id", orders.order_ts.dt.normalize()]).size()
    expected = [
        (
            store,
            day.date(),
            counts.get((store, day), 0),
            counts.get((store, day - pd.Timedelta(days=7)), 0),
        )
        for store in set(orders[orders.order_ts < "2026-03-19"].store_id)
        for day in pd.date_range("2026-03-19", "2026-03-25")
    ]
    actual = predictions.store_demand_forecast(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in actual], expected)
    assert all(0 <= row.forecast_orders < float("inf") for row in actual)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    forecasts = predictions.store_demand_forecast(spark, large_dir).toPandas()
    forecast_mae, naive_mae = (
        forecasts[["forecast_orders", "naive_orders"]]
        .sub(forecasts.actual_orders, axis=0)
        .abs()
        .mean()
    )
    assert forecast_mae < 0.9 * naive_mae


def test_forecast_uses_full_history_and_is_robust_to_outlier_timestamps(spark):
    def make_weekly_orders(store, counts):
        days = pd.date_range(end="2026-03-12", periods=len(counts), freq="7D")
        return [
            make_served_order(day, store_id=store)
            for day, count in zip(days, counts)
            for _ in range(count)
        ]

    rows = (
        make_weekly_orders("steady", [4] * 20)
        + make_weekly_orders("once busier", [6] * 8 + [4] * 12)
        + make_weekly_orders("reset", [4] * 20)
    )
    orders = make_df(
        spark,
        [*rows, make_served_order("2000-01-01", store_id="reset")],
        SERVED_ORDER_SCHEMA,
    )
    forecasts = forecast.store_demand_forecast(orders, "2026-03-19").filter(
        "order_date = '2026-03-19'"
    )
    forecast_by_store = dict(forecasts.select("store_id", "forecast_orders").collect())
    assert (
        forecast_by_store["steady"] == pytest.approx(4)
        and forecast_by_store["once busier"] > 4.2
        and 3.8 < forecast_by_store["reset"] < 4
    )


def test_forecast_does_not_leak_future_data(spark, medium_dir):
    history_only_forecasts = forecast.store_demand_forecast(
        before(spark, medium_dir, "2026-03-19"), "2026-03-19"
    )
    assert_rows_equal(
        history_only_forecasts.drop("actual_orders"),
        predictions.store_demand_forecast(spark, medium_dir).drop("actual_orders"),
    )


def test_churn_scores_include_ground_truth_labels(spark, data_dir):
    orders = read_known_customer_orders(data_dir)
    retained_customers = set(
        orders[
            (orders.order_ts >= "2026-03-12") & (orders.order_ts < "2026-03-26")
        ].customer_id
    )
    past_order_counts = (
        orders[orders.order_ts < "2026-03-12"].groupby("customer_id").size()
    )
    actual = predictions.customer_churn_scores(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (customer, n, customer not in retained_customers)
            for customer, n in past_order_counts.items()
        ],
    )
    assert all(0 <= row.churn_probability <= 1 for row in actual)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, request, folder):
    scores = predictions.customer_churn_scores(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    num_churned = scores.churned.sum()
    num_retained = (~scores.churned).sum()
    auc = (
        scores.churn_probability.rank()[scores.churned].sum()
        - num_churned * (num_churned + 1) / 2
    ) / (num_churned * num_retained)
    assert auc >= 0.82
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.05
    )


def test_churn_scores_do_not_leak_future_data(spark, medium_dir):
    history_only_scores = churn.customer_churn_scores(
        before(spark, medium_dir, "2026-03-12"), "2026-03-12"
    )
    full_data_scores = predictions.customer_churn_scores(spark, medium_dir)
    assert dict(
        history_only_scores.select("customer_id", "churn_probability").collect()
    ) == pytest.approx(
        dict(full_data_scores.select("customer_id", "churn_probability").collect())
    )


def compute_segment_distances(spark, data_dir):
    """Return the segment assignments, each customer's distance to every centroid, and the taste profiles."""
    counts = (
        read_known_customer_orders(data_dir)
        .groupby(["customer_id", "drink"])
        .size()
        .unstack(fill_value=0)
    )
    assignments = (
        predictions.customer_taste_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert assignments.orders.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(assignments.segment).mean()
    distances = pd.DataFrame(
        {
            segment: np.sqrt(((profiles - centroid) ** 2).sum(axis=1))
            for segment, centroid in centroids.iterrows()
        }
    )
    return assignments, distances, profiles


def test_segment_distances_are_exact(spark, data_dir):
    assignments, distances, _ = compute_segment_distances(spark, data_dir)
    expected = [
        distances.at[customer, segment]
        for customer, segment in assignments.segment.items()
    ]
    assert list(assignments.distance) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_segments_are_non_empty_converged_and_compact(spark, request, folder):
    assignments, distances, profiles = compute_segment_distances(
        spark, request.getfixturevalue(folder)
    )
    assert set(assignments.segment) == set(range(6))
    assert (distances.idxmin(axis=1) == assignments.segment).mean() >= 0.97
    assert (assignments.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_segments_converge_on_high_dimensional_profiles(spark, monkeypatch):
    # With so few dimensions the initial clustering is poor, so convergence requires refining over all drinks.
    monkeypatch.setattr(tastes, "_OWN_AXES", 1)
    rng = np.random.default_rng(1)
    purchases = [
        (f"c{n}", f"drink {drink}")
        for n in range(300)
        for drink in [n % 9] * 3 + [*rng.random(5)]
    ]
    orders = make_df(
        spark,
        [
            make_served_order(customer_id=customer, drink=drink)
            for customer, drink in purchases
        ],
        SERVED_ORDER_SCHEMA,
    )
    assignments = (
        tastes.customer_taste_segments(orders)
        .toPandas()
        .set_index("customer_id")
        .segment
    )
    profiles = pd.crosstab(*map(list, zip(*purchases)), normalize="index")
    centroids = profiles.groupby(assignments).mean()
    squared_distances = pd.DataFrame(
        {
            segment: ((profiles - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert profiles.shape[1] > 1024
    assert all(
        row[assignments[customer]] < row.min() + 1e-9
        for customer, row in squared_distances.iterrows()
    )


def test_customers_with_identical_profiles_share_one_segment(spark):
    orders = make_df(
        spark,
        [make_served_order(customer_id=customer) for customer in ("a", "b", "b")],
        SERVED_ORDER_SCHEMA,
    )
    assert_rows_equal(
        tastes.customer_taste_segments(orders), [("a", 1, 0, 0.0), ("b", 2, 0, 0.0)]
    )


@pytest.mark.parametrize(
    "model",
    [
        tastes.customer_taste_segments,
        partial(tastes.drink_recommendations, as_of="2026-03-12"),
    ],
    ids=["segments", "recommendations"],
)
def test_taste_models_never_broadcast_customers(spark, monkeypatch, capsys, model):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    rows = [
        make_served_order(customer_id=f"c{n}", drink=f"drink {drink}")
        for n in range(40)
        for drink in (n % 4, n % 7)
    ]
    orders = make_df(spark, rows, SERVED_ORDER_SCHEMA)
    monkeypatch.setattr(type(orders), "write", property(explain_and_get_writer))
    model(orders).explain()
    assert set(re.findall(r"(\w+Join) \[customer_id", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def split_past_and_future_drinks(data_dir):
    orders = read_known_customer_orders(data_dir).dropna(subset="drink")
    is_past = orders.order_ts < "2026-03-12"
    return (
        split.groupby("customer_id").drink.agg(set).to_dict()
        for split in (orders[is_past], orders[~is_past])
    )


def test_recommends_up_to_three_untried_drinks_per_customer(spark, data_dir):
    past_drinks, future_drinks = split_past_and_future_drinks(data_dir)
    menu = set().union(*past_drinks.values())
    actual = predictions.drink_recommendations(spark, data_dir).collect()
    expected_ranks = [
        (customer, i + 1)
        for customer, tried_drinks in past_drinks.items()
        for i in range(min(3, len(menu - tried_drinks)))
    ]
    assert_rows_equal([row[:2] for row in actual], expected_ranks)
    assert len({(row.customer_id, row.drink) for row in actual}) == len(actual)
    for customer, _, drink, is_hit in actual:
        assert drink in menu - past_drinks[customer]
        assert is_hit == (drink in future_drinks.get(customer, ()))


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    past_drinks, future_drinks = split_past_and_future_drinks(large_dir)
    customer_counts = pd.Series(
        [drink for tried_drinks in past_drinks.values() for drink in tried_drinks]
    ).value_counts()
    popular_drinks = sorted(
        customer_counts.index, key=lambda drink: (-customer_counts[drink], drink)
    )
    baseline_hits = sum(
        len(
            future_drinks.get(customer, set()).intersection(
                [drink for drink in popular_drinks if drink not in tried_drinks][:3]
            )
        )
        for customer, tried_drinks in past_drinks.items()
    )
    assert (
        predictions.drink_recommendations(spark, large_dir).filter("is_hit").count()
        >= 2 * baseline_hits
    )


def test_recommendations_do_not_leak_future_data(spark, medium_dir):
    history_only_recommendations = tastes.drink_recommendations(
        before(spark, medium_dir, "2026-03-12"), "2026-03-12"
    )
    assert_rows_equal(
        history_only_recommendations.drop("is_hit"),
        predictions.drink_recommendations(spark, medium_dir).drop("is_hit"),
    )


def test_every_order_gets_a_finite_anomaly_score(spark, data_dir):
    scored = predictions.order_anomaly_scores(spark, data_dir).collect()
    assert_rows_equal(
        [row[: len(SERVED_ORDER_SCHEMA)] for row in scored],
        served_orders(spark, data_dir),
    )
    assert all(
        0 <= row.anomaly_score < float("inf")
        and row.is_anomaly == (row.reason is not None)
        for row in scored
    )


def test_injected_anomalies_are_flagged_and_overall_anomaly_rate_is_low(
    spark, medium_dir
):
    # These anomalies, including the customer with repeated refunds, are synthetic.
    median_price = (
        read_served_orders(medium_dir)
        .query("store_id == 'Store_central' and drink == 'Flat White'")
        .price.median()
    )
    base_fields = {
        "store_id": "Store_central",
        "drink": "Flat White",
        "price": median_price,
        "quantity": 1,
        "customer_id": None,
    }
    cases = [
        ("price", {"price": 100 * median_price}),
        ("price", {"price": 0.0}),
        ("quantity", {"quantity": 400}),
        ("quantity", {"quantity": 0}),
        *[("refund", {"quantity": -1, "customer_id": "refunder"})] * 6,
        (None, {}),
    ]
    rows = [
        make_served_order(order_id=f"planted-{i}", **base_fields | overrides)
        for i, (_, overrides) in enumerate(cases)
    ]
    injected_orders = make_df(spark, rows, SERVED_ORDER_SCHEMA)
    scored = anomalies.order_anomaly_scores(
        served_orders(spark, medium_dir).union(injected_orders)
    )
    actual = scored.filter(col("order_id").startswith("planted-")).select(
        "order_id", "reason"
    )
    assert_rows_equal(
        actual, [(f"planted-{i}", reason) for i, (reason, _) in enumerate(cases)]
    )
    assert scored.agg(avg(col("is_anomaly").cast("int"))).first()[0] < 0.02


def test_new_orders_can_be_scored_against_historical_orders(spark):
    history = make_df(spark, [make_served_order()] * 500, SERVED_ORDER_SCHEMA)
    new_orders = [
        make_served_order("2026-03-30 03:00"),
        make_served_order(store_id="south"),
        make_served_order(),
    ]
    night_order, other_store_order, typical_order = anomalies.order_anomaly_scores(
        make_df(spark, new_orders, SERVED_ORDER_SCHEMA), history
    ).collect()
    assert (
        night_order.hour_surprise > 3
        and other_store_order.store_surprise > 6
        and typical_order.anomaly_score < 0.01
    )
