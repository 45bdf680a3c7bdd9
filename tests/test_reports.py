"""Tests for report sort order and physical query plans."""

import re

import pytest

from brewline.jobs.audits import quarantine_dead_letters, reconcile_topic_to_raw
from brewline.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup_table
from brewline.plans.catalog import dataset_queries, table_reports
from brewline.reports.sales import preview
from brewline.schemas import MESSAGE_SCHEMA, RAW_ORDER_SCHEMA
from brewline.sources.dataset import served_orders
from tests.support import (
    assert_rows_equal,
    make_df,
    message,
    order,
    overridden,
    make_raw_order,
)

QUERIES = dataset_queries()

SORT_COLUMNS = {
    "revenue_by_store": "total_revenue",
    "store_performance": "total_revenue",
    "drink_revenue_by_store": "total_revenue",
    "orders_by_channel": "total_revenue",
    "popular_drinks": "no_of_orders",
    "orders_by_hour": "no_of_orders",
    "peak_hours": "orders",
    "popular_drinks_by_store": "times_ordered",
    "preview": "order_ts",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_reports_sort_descending_with_nulls_last(spark, awkward_dir, name):
    values = [
        row[SORT_COLUMNS[name]] for row in QUERIES[name](spark, awkward_dir).collect()
    ]
    non_null_values = [value for value in values if value is not None]
    assert values == sorted(non_null_values, reverse=True) + [None] * (
        len(values) - len(non_null_values)
    )


def test_preview_returns_requested_row_count(spark, small_dir):
    assert preview(served_orders(spark, small_dir)).count() == 5
    assert QUERIES["preview"](spark, small_dir, n=3).count() == 3


def test_quarantine_stores_dead_letters_unchanged_without_duplicates(spark, tmp_path):
    messages = [
        message(0, b"junk"),
        message(1, None, key=None),
        message(2, order()),
        message(3, b""),
    ]
    for retained in (messages[:3], messages[1:]):
        quarantined_df = quarantine_dead_letters(
            make_df(spark, retained, MESSAGE_SCHEMA), str(tmp_path / "quarantine")
        )
    assert_rows_equal(
        quarantined_df.select("message_offset", "key", "value"),
        [(0, b"k", b"junk"), (1, None, None), (3, b"k", b"")],
    )


def test_reconciliation_writes_mismatched_ids_with_counts(spark, tmp_path):
    messages = [
        message(offset, order(order_id=order_id))
        for offset, order_id in enumerate(["lost", "few", "few", "many", "fine"])
    ]
    raw_orders = [
        make_raw_order(order_id=order_id)
        for order_id in ["few", "many", "many", "fine", "backfilled", None]
    ]
    reconcile_topic_to_raw(
        make_df(spark, messages, MESSAGE_SCHEMA),
        make_df(spark, raw_orders, RAW_ORDER_SCHEMA),
        str(tmp_path),
    )
    mismatches_df = spark.read.parquet(str(tmp_path)).select(
        "order_id", "status", "messages", "raw_rows"
    )
    assert_rows_equal(
        mismatches_df,
        [
            ("lost", "not_landed", 1, 0),
            ("few", "too_few", 2, 1),
            ("many", "too_many", 1, 2),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("loaded_row_count", ""),
        ("store_performance", "store_id:string,revenue:double"),
        ("peak_hours", "order_ts:timestamp_ntz"),
        ("cohort_retention", "customer_id:string,order_ts:timestamp_ntz"),
        (
            "late_arrival_profile",
            "system:string,timestamp:string,arrived_at:timestamp_ntz",
        ),
    ],
)
def test_reports_scan_once_with_column_pruning(
    spark, small_dir, plan_of, name, columns
):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, small_dir))
    ) == [columns]


def test_curation_pushes_down_filter_parses_once_and_avoids_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["curate_orders"](spark, small_dir))
    assert "GreaterThanOrEqual(price,0.0)" in plan
    assert plan.count("regexp_extract") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_each_message_is_decoded_once(spark, small_dir, plan_of):
    assert plan_of(QUERIES["decode_orders"](spark, small_dir)).count("decode_avro") == 1


@pytest.mark.parametrize("name", sorted(table_reports()))
def test_reports_avoid_cross_joins_and_python_udfs(spark, small_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        plan_of(table_reports()[name](served_orders(spark, small_dir))),
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("2000000", True), ("500000", False)]
)
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, plan_of, limit, is_broadcast
):
    one_mb_df = spark.range(100).selectExpr("id", "array(repeat('x', 10000)) AS notes")
    with overridden(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert (
            "BroadcastHashJoin"
            in plan_of(spark.range(10**9).join(prepare_lookup_table(one_mb_df), "id"))
        ) == is_broadcast
