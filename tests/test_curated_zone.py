"""Tests for curation and for partitioning, incrementally updating and publishing the curated zone."""

import json

import pytest

from brewline.jobs.curation import curate_raw_zone
from brewline.jobs.incremental import curate_incrementally
from brewline.jobs.syncing import publish_curated
from brewline.operators.curation import curate_orders, quality_rejects
from brewline.plans import curated as curated_plans
from brewline.schemas import ORDER_SCHEMA, RAW_ORDER_SCHEMA
from brewline.sources.curated_zone import (
    STORE_PARTITION_COLUMNS,
    read_curated,
    read_store_orders,
    write_curated,
)
from brewline.sources.dataset import read_table
from tests.support import (
    assert_rows_equal,
    crash_after,
    data_files,
    make_df,
    order,
    make_raw_order,
    write_files,
)


def curated(spark, *orders):
    return curate_orders(make_df(spark, orders, ORDER_SCHEMA))


def make_order_at_hour(hour, **overrides):
    return order(timestamp=f"2026-03-26T{hour:02}:00", **overrides)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, (501.0, "2026-03-26", "07")),
        ({"timestamp": "2026-03-26T23:59:59"}, (501.0, "2026-03-26", "23")),
        ({"timestamp": "2026-03-27"}, (501.0, "2026-03-27", "00")),
        ({"price": 0.0}, (0.0, "2026-03-26", "07")),
        ({"quantity": 1, "price": 1.005}, (1.01, "2026-03-26", "07")),
        ({"quantity": None}, (None, "2026-03-26", "07")),
        ({"quantity": -1}, (-250.5, "2026-03-26", "07")),
        (
            {"drink": None, "system": None, "customer_id": None, "store_id": ""},
            (501.0, "2026-03-26", "07"),
        ),
        ({"price": -0.01}, None),
        ({"price": None}, None),
        ({"order_id": None}, None),
        ({"store_id": None}, None),
        ({"timestamp": None}, None),
        ({"timestamp": "2026-02-30T00:00:00"}, None),
    ],
)
def test_curation_filters_invalid_orders_and_derives_columns(spark, changes, expected):
    assert (
        curated(spark, order(**changes))
        .select("revenue", "order_date", "order_hour")
        .first()
        == expected
    )


def test_union_of_curated_and_rejected_orders_equals_input(spark, data_dir):
    raw_df = read_table(spark, data_dir, "raw_orders")
    passthrough_cols = [name for name in ORDER_SCHEMA.names if name != "timestamp"]
    combined_df = (
        curate_orders(raw_df)
        .select(passthrough_cols)
        .union(quality_rejects(raw_df).select(passthrough_cols))
    )
    assert_rows_equal(combined_df, raw_df.select(passthrough_cols))


def test_rebuild_reports_counts_and_overwrites_zone(spark, tmp_path, capsys):
    # The truncated line is synthetic.
    files = {
        "a.json": json.dumps([order(), order(price=-1.0)]),
        "b/c.json": json.dumps(order()) + '\n{"order_id',
    }
    raw_dir = write_files(tmp_path / "raw", files)
    curated_dir = str(tmp_path / "curated")
    write_curated(curated(spark, make_order_at_hour(1)), curated_dir)
    for _ in range(2):
        result = curate_raw_zone(spark, raw_dir, curated_dir)
        assert (
            result.raw_files,
            result.corrupt_records,
            result.dropped_records,
            result.curated_orders,
        ) == (2, 1, 1, 2)
        assert_rows_equal(result.zone, curated(spark, order(), order()))
    result.show()
    output = capsys.readouterr().out
    assert "order_hour: string" in output and output.count("1002.0") == 3


def test_rebuild_rejects_target_containing_input(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.json": json.dumps(order())})
    with pytest.raises(ValueError, match="overlap"):
        curate_raw_zone(spark, raw_dir, str(tmp_path))


def test_write_curated_does_not_overwrite_unrelated_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="no curated zone"):
        write_curated(
            curated(spark, order()),
            write_files(tmp_path, {"accounts/2026.csv": "kept"}),
        )
    assert (tmp_path / "accounts" / "2026.csv").read_text() == "kept"


def test_read_store_orders_prunes_other_store_partitions(spark, tmp_path):
    stores = ["", "hub", "Hub", "hub ", "007"]
    write_curated(
        curated(spark, *(order(store_id=store) for store in stores)),
        str(tmp_path),
        STORE_PARTITION_COLUMNS,
    )
    assert_rows_equal(
        read_curated(spark, str(tmp_path), STORE_PARTITION_COLUMNS).select("store_id"),
        [(store,) for store in stores],
    )
    for file in data_files(tmp_path):
        if not file.parts[0].startswith("store_id_key=Hub-"):
            (tmp_path / file).write_text("damaged for the test")
    assert_rows_equal(
        read_store_orders(spark, str(tmp_path), "Hub"),
        curated(spark, order(store_id="Hub")),
    )


def test_zone_can_be_partitioned_by_any_curated_column(spark, tmp_path):
    orders = curated(
        spark, order(drink=None), order(drink=""), order(drink="wish/" * 900)
    )
    write_curated(orders, str(tmp_path), ("drink", "quantity"))
    assert_rows_equal(read_curated(spark, str(tmp_path), ("drink", "quantity")), orders)
    with pytest.raises(ValueError, match="Partition"):
        write_curated(orders, str(tmp_path), ("city",))


def test_publish_writes_only_new_and_changed_partitions(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    original_order = make_order_at_hour(5, system=None, drink="x")
    swapped_order = make_order_at_hour(5, system="x", drink=None)
    write_curated(
        curated(
            spark,
            make_order_at_hour(1),
            make_order_at_hour(2),
            make_order_at_hour(3),
            original_order,
        ),
        target,
    )
    source_orders = [
        make_order_at_hour(2),
        make_order_at_hour(3),
        make_order_at_hour(3),
        make_order_at_hour(4),
        swapped_order,
    ]
    write_curated(curated(spark, *source_orders), source)
    initial_files = data_files(target)

    actions = dict(
        publish_curated(spark, source, target).select("order_hour", "action").collect()
    )
    assert actions == {
        "01": "kept",
        "02": "unchanged",
        "03": "replaced",
        "04": "added",
        "05": "replaced",
    }
    assert {file.parent.name for file in initial_files & data_files(target)} == {
        "order_hour=01",
        "order_hour=02",
    }
    assert_rows_equal(
        read_curated(spark, target),
        curated(spark, make_order_at_hour(1), *source_orders),
    )

    published_files = data_files(target)
    write_curated(curated(spark, *reversed(source_orders)), source)
    publish_curated(spark, source, target)
    assert data_files(target) == published_files


def test_publish_does_not_read_target_only_partitions(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    write_curated(curated(spark, make_order_at_hour(1), make_order_at_hour(2)), target)
    write_curated(curated(spark, make_order_at_hour(2), make_order_at_hour(3)), source)
    for file in (tmp_path / "target").glob("*/order_hour=01/part-*"):
        file.write_text("damaged for the test")
    actions = dict(
        publish_curated(spark, source, target).select("order_hour", "action").collect()
    )
    assert actions == {"01": "kept", "02": "unchanged", "03": "added"}


def test_publish_is_idempotent_with_nulls_empty_values_and_duplicates(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    partition_cols = ("drink", "order_date")
    write_curated(curated(spark), source, partition_cols)
    assert publish_curated(spark, source, target, partition_cols).isEmpty()

    orders = curated(spark, order(drink=None), order(drink=""), order(), order())
    write_curated(orders, source, partition_cols)
    for action in ("added", "unchanged"):
        assert_rows_equal(
            publish_curated(spark, source, target, partition_cols).select("action"),
            [(action,)] * 3,
        )
        assert_rows_equal(read_curated(spark, target, partition_cols), orders)


def test_publish_converts_source_to_requested_partition_layout(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    orders = curated(spark, make_order_at_hour(1), make_order_at_hour(2))
    write_curated(orders, source, STORE_PARTITION_COLUMNS)
    actions = publish_curated(spark, source, target)
    assert_rows_equal(
        actions.select("order_hour", "action"), [("01", "added"), ("02", "added")]
    )
    assert_rows_equal(read_curated(spark, target), orders)


def test_publish_rejects_missing_source(spark, tmp_path):
    with pytest.raises(ValueError, match="no curated zone"):
        publish_curated(spark, str(tmp_path / "missing"), str(tmp_path / "target"))


def test_incremental_run_rewrites_only_partitions_with_new_orders(spark, tmp_path):
    curated_dir = str(tmp_path / "curated")
    state_dir = str(tmp_path / "state")
    first_batch = [
        make_raw_order("2026-03-08 02:30", **make_order_at_hour(hour))
        for hour in (1, 2)
    ]
    all_orders = make_df(
        spark,
        [
            *first_batch,
            make_raw_order("2026-03-08 02:30:00.000001", **make_order_at_hour(2)),
        ],
        RAW_ORDER_SCHEMA,
    )
    curate_incrementally(
        make_df(spark, first_batch, RAW_ORDER_SCHEMA), curated_dir, state_dir
    )
    initial_files = data_files(curated_dir)

    assert curate_incrementally(all_orders, curated_dir, state_dir).count() == 1
    assert {file.parent.name for file in initial_files & data_files(curated_dir)} == {
        "order_hour=01"
    }
    assert_rows_equal(read_curated(spark, curated_dir), curate_orders(all_orders))

    current_files = data_files(curated_dir)
    assert curate_incrementally(all_orders, curated_dir, state_dir).count() == 0
    assert data_files(curated_dir) == current_files


def test_incremental_run_adds_out_of_order_arrivals(spark, tmp_path):
    curated_dir = str(tmp_path / "curated")
    state_dir = str(tmp_path / "state")
    arrival_times = [
        "2026-03-26 08:10",
        "2026-03-28 08:00",
        "2026-03-28 08:00",
        "2026-03-26 08:05",
        "2026-03-01 00:00",
    ]
    orders = [
        make_raw_order(arrived_at, order_id=f"o{i}")
        for i, arrived_at in enumerate(arrival_times)
    ]
    curate_incrementally(
        make_df(spark, orders[:2], RAW_ORDER_SCHEMA), curated_dir, state_dir
    )
    added_orders = curate_incrementally(
        make_df(spark, orders, RAW_ORDER_SCHEMA), curated_dir, state_dir
    )
    assert_rows_equal(
        added_orders, curate_orders(make_df(spark, orders[2:], RAW_ORDER_SCHEMA))
    )
    assert_rows_equal(
        read_curated(spark, curated_dir),
        curate_orders(make_df(spark, orders, RAW_ORDER_SCHEMA)),
    )


def test_batch_job_prints_report_regardless_of_log_level(spark, awkward_dir, capsys):
    curated_plans.curate_raw_zone(spark, awkward_dir)
    assert capsys.readouterr().out.count("total_revenue") == 3


def test_incremental_run_after_full_rebuild_adds_no_duplicates(spark, tmp_path):
    orders = make_df(spark, [make_raw_order()], RAW_ORDER_SCHEMA)
    curated_dir = str(tmp_path / "curated")
    write_curated(curate_orders(orders), curated_dir)
    curate_incrementally(orders, curated_dir, str(tmp_path / "state"))
    assert_rows_equal(read_curated(spark, curated_dir), curate_orders(orders))


@pytest.mark.parametrize("step", ["read_partitions", "replace_partitions"])
def test_incremental_run_recovers_from_crash(spark, tmp_path, step):
    curated_dir = str(tmp_path / "curated")
    state_dir = str(tmp_path / "state")
    raw_orders = [make_raw_order(f"2026-03-2{day} 08:00") for day in (6, 7, 8)]
    curate_incrementally(
        make_df(spark, raw_orders[:1], RAW_ORDER_SCHEMA), curated_dir, state_dir
    )
    with crash_after(step):
        curate_incrementally(
            make_df(spark, raw_orders[:2], RAW_ORDER_SCHEMA), curated_dir, state_dir
        )
    curate_incrementally(
        make_df(spark, raw_orders, RAW_ORDER_SCHEMA), curated_dir, state_dir
    )
    assert read_curated(spark, curated_dir).count() == 3
