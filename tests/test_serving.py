"""Tests for the serving table and the jobs that load it."""

import json
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from brewline.jobs.refresh import (
    create_table_from_stage,
    refresh,
    serve_in_place,
    topic_to_store_report,
)
from brewline.operators.curation import curate_orders, select_serving_columns
from brewline.operators.duplicates import merge_orders
from brewline.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA, SERVED_ORDER_SCHEMA
from brewline.sources import workspace
from brewline.sources.curated_zone import curated_table, write_curated
from brewline.sources.serving import (
    create_orders_table,
    register_curated,
    reload_orders_table,
    restore_orders_table,
    list_superseded_folders,
    upsert_orders,
)
from brewline.sources.stage import read_stage
from brewline.sources.topic import read_order_stream
from tests.support import (
    assert_rows_equal,
    crash_after,
    data_files,
    make_df,
    message,
    order,
    make_served_order,
    write_files,
    write_parquet,
)


def served(spark, *order_ids, **overrides):
    return make_df(
        spark,
        [make_served_order(order_id=order_id, **overrides) for order_id in order_ids],
        SERVED_ORDER_SCHEMA,
    )


def with_injected_failure(orders_df):
    return orders_df.withColumn(
        "drink",
        when(col("order_id") == "z", raise_error("failure made up for the test")),
    )


def test_table_is_created_from_matching_stage_files(spark, tmp_path):
    curated_df = curate_orders(
        make_df(spark, [order(), order(timestamp="2026-03-27")], ORDER_SCHEMA)
    )
    stage_path = str(tmp_path / "stage")
    table = "fresh_namespace.orders"
    write_curated(curated_df, stage_path)
    non_data_files = ["notes.txt", "order_date=2026-03-27/order_hour=00/a.parquet.txt"]
    write_files(tmp_path / "stage", dict.fromkeys(non_data_files, "stray"))

    result = create_table_from_stage(
        spark,
        stage_path,
        table,
        namespace_location=str(tmp_path / "the owner's tables"),
    )
    assert result.row_count == 2
    assert spark.table(table).schema == SERVED_ORDER_SCHEMA
    assert_rows_equal(spark.table(table), select_serving_columns(curated_df))
    assert data_files(tmp_path / "the owner's tables")
    assert read_stage(spark, stage_path, ".*order_hour=07/.*[.]parquet").count() == 1
    with pytest.raises(ValueError, match="exists already"):
        create_table_from_stage(spark, stage_path, table)


def test_stage_columns_are_cast_to_serving_schema(spark, table, tmp_path):
    curated_df = curate_orders(make_df(spark, [order()], ORDER_SCHEMA))
    widened_columns = {
        "quantity": col("quantity").cast("long"),
        "timestamp": col("timestamp").cast("timestamp"),
    }
    curated_df.withColumns(widened_columns).write.partitionBy(
        "order_date", "order_hour"
    ).parquet(str(tmp_path / "stage"))
    create_table_from_stage(spark, str(tmp_path / "stage"), table)
    assert_rows_equal(spark.table(table), select_serving_columns(curated_df))
    assert read_stage(spark, str(tmp_path / "stage")).first().order_hour == "07"


def test_reload_overwrites_all_rows_and_resolves_columns_by_name(spark, table):
    create_orders_table(served(spark, "a", "b"), table)
    new_df = served(spark, "b", "c", "c")
    for _ in range(2):
        assert (
            reload_orders_table(
                new_df.select(lit(1).alias("extra"), *reversed(new_df.columns)), table
            ).row_count
            == 3
        )
        assert_rows_equal(spark.table(table), new_df)


def test_reload_requires_existing_table(spark, table):
    with pytest.raises(ValueError, match="no table"):
        reload_orders_table(served(spark, "a"), table)


@pytest.mark.parametrize("load", [reload_orders_table, upsert_orders])
def test_failed_load_preserves_existing_rows(spark, table, load):
    create_orders_table(served(spark, "a", "b"), table)
    with pytest.raises(Exception, match="failure made up"):
        load(with_injected_failure(served(spark, *"bcdz").repartition(4)), table)
    assert_rows_equal(spark.table(table), served(spark, "a", "b"))


def test_dropped_table_is_restored_from_latest_successful_load(spark, table):
    create_orders_table(served(spark, "a"), table)
    reload_orders_table(served(spark, "b"), table)
    with pytest.raises(Exception, match="failure made up"):
        reload_orders_table(
            with_injected_failure(served(spark, "z").repartition(2)), table
        )
    spark.sql(f"DROP TABLE {table}")
    restore_orders_table(spark, table)
    assert_rows_equal(spark.table(table), served(spark, "b"))


def test_upsert_replaces_all_rows_for_matched_id_and_is_idempotent(spark, table):
    create_orders_table(served(spark, "a", "a", "b", "b"), table)
    updates_df = served(spark, "b", "c", quantity=9)
    actions_df = upsert_orders(updates_df, table).rows.select("order_id", "action")
    assert_rows_equal(
        actions_df, [("a", "kept"), ("a", "kept"), ("b", "replaced"), ("c", "inserted")]
    )
    upsert_orders(updates_df, table)
    assert_rows_equal(spark.table(table), served(spark, "a", "a").union(updates_df))


def test_small_upsert_rewrites_only_affected_weeks(spark, table):
    weekly_dfs = [
        served(spark, f"w{day}", order_ts=f"2026-03-{day}") for day in (10, 17, 24)
    ]
    create_orders_table(weekly_dfs[0].union(weekly_dfs[1]).union(weekly_dfs[2]), table)
    files_before = set(spark.table(table).inputFiles())
    updates_df = served(spark, "w17", order_ts="2026-03-25")
    assert upsert_orders(updates_df, table).row_count == 3
    (unchanged_file,) = files_before & set(spark.table(table).inputFiles())
    superseded_dirs = list_superseded_folders(spark, table)
    assert len(superseded_dirs) == 2 and not any(
        path.removeprefix("file:") in unchanged_file for path in superseded_dirs
    )

    spark.sql(f"DROP TABLE {table}")
    restore_orders_table(spark, table)
    assert_rows_equal(
        spark.table(table), weekly_dfs[0].union(updates_df).union(weekly_dfs[2])
    )


def test_upsert_materializes_updates_once_and_result_reads_only_table_files(
    spark, table, tmp_path
):
    unchanged_df = served(spark, "a", order_ts="2026-02-02")
    updates_df = served(spark, "b", "c")
    create_orders_table(unchanged_df.union(served(spark, "b")), table)
    with mock.patch.object(
        workspace,
        "work_folder",
        lambda *_: str(tmp_path / workspace.generate_unique_name()),
    ):
        result = upsert_orders(updates_df, table)
    materialized_dfs = [spark.read.parquet(str(path)) for path in tmp_path.iterdir()]
    assert sum(df.columns == SERVED_ORDER_SCHEMA.names for df in materialized_dfs) == 1
    assert set(result.rows.inputFiles()) == set(spark.table(table).inputFiles())
    assert_rows_equal(result.rows.drop("action"), unchanged_df.union(updates_df))


@pytest.mark.parametrize("planning", ["spark", "no_broadcasts"])
def test_upsert_matches_empty_and_duplicate_ids_but_not_null_ids(
    spark, table, request, planning
):
    request.getfixturevalue(planning)
    existing_df = served(spark, None, "", "twice", "twice").union(
        served(spark, "timeless", "twice", "stays", order_ts=None)
    )
    updates_df = served(
        spark, None, "", "twice", "twice", "timeless", "new", order_ts="2026-04-01"
    )
    expected = [
        (None, "kept"),
        ("stays", "kept"),
        (None, "inserted"),
        ("new", "inserted"),
    ]
    expected += [
        (order_id, "replaced") for order_id in ("", "twice", "twice", "timeless")
    ]
    create_orders_table(existing_df, table)
    assert upsert_orders(served(spark), table).row_count == 7

    result = upsert_orders(updates_df, table)
    assert result.row_count == len(expected)
    assert_rows_equal(result.rows.select("order_id", "action"), expected)
    assert_rows_equal(result.rows.drop("action"), spark.table(table))
    assert_rows_equal(merge_orders(existing_df, updates_df), result.rows)


def test_register_rejects_table_name_used_by_another_zone(spark, table, tmp_path):
    register_curated(spark, str(tmp_path / "first"), table)
    with pytest.raises(ValueError, match="already serves"):
        register_curated(spark, str(tmp_path / "second"), table)


def test_curated_zone_is_registered_as_external_table(spark, table, tmp_path):
    zone = curated_table(spark, str(tmp_path))
    zone.append(curate_orders(make_df(spark, [order()], ORDER_SCHEMA)))
    register_curated(spark, zone.path, table)
    zone.append(
        curate_orders(
            make_df(spark, [order(), order(timestamp="2026-03-27")], ORDER_SCHEMA)
        )
    )
    register_curated(spark, zone.path, table)
    assert_rows_equal(
        spark.sql(f"SELECT order_hour FROM {table}"), [("07",), ("07",), ("00",)]
    )

    files_before = data_files(tmp_path)
    spark.sql(f"DROP TABLE {table}")
    assert data_files(tmp_path) == files_before


def test_serve_in_place_reads_many_small_stores_in_few_partitions(
    spark, table, tmp_path, many_files
):
    regular_orders = [order(store_id=f"s{i}") for i in range(many_files)]
    edge_cases = [
        order(store_id=""),
        order(store_id=None),
        order(drink=None, quantity=None),
        order(),
        order(),
    ]
    raw_path = write_files(
        tmp_path / "raw", {"a.json": json.dumps(regular_orders + edge_cases)}
    )
    for _ in range(2):
        orders_df = serve_in_place(
            spark, raw_path, str(tmp_path / "curated"), str(tmp_path / "serving"), table
        )
        assert orders_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert_rows_equal(
            orders_df,
            select_serving_columns(
                curate_orders(make_df(spark, regular_orders + edge_cases, ORDER_SCHEMA))
            ),
        )


def test_refresh_recovers_from_crash_and_is_idempotent(spark, table, tmp_path):
    raw_path = write_files(
        tmp_path / "raw", {"a.json": json.dumps([order(), order(store_id=None)])}
    )
    locations = (str(tmp_path / "curated"), table, str(tmp_path / "serving"))
    assert refresh(spark, raw_path, *locations).loaded_rows == 1

    write_files(tmp_path / "raw", {"late.json": json.dumps(order(order_id="late"))})
    for step in ("replace", "replace_partitions"):
        with crash_after(step):
            refresh(spark, raw_path, *locations)
        assert spark.table(table).count() == 1
    for _ in range(2):
        result = refresh(spark, raw_path, *locations)
        assert (result.curation.raw_files, result.loaded_rows) == (2, 2)
        assert_rows_equal(spark.table(table).select("order_id"), [("o1",), ("late",)])


def test_refresh_from_empty_zone_fails_without_modifying_data(spark, table, tmp_path):
    locations = (str(tmp_path / "curated"), table, str(tmp_path / "serving"))
    refresh(
        spark,
        write_files(tmp_path / "raw", {"a.json": json.dumps(order())}),
        *locations,
    )
    files_before = data_files(tmp_path)
    with pytest.raises(ValueError, match="no data file"):
        refresh(
            spark, write_files(tmp_path / "bare", {"placeholder.json": ""}), *locations
        )
    assert data_files(tmp_path) == files_before
    assert spark.table(table).count() == 1


def test_end_to_end_pipeline_ingests_messages_exactly_once(spark, table, tmp_path):
    def run_pipeline():
        return topic_to_store_report(
            read_order_stream(spark, str(tmp_path / "topic")),
            str(tmp_path / "lake"),
            table,
        )

    write_parquet(
        tmp_path / "topic" / "1.parquet",
        [message(0, order()), message(1, None)],
        MESSAGE_SCHEMA,
    )
    assert run_pipeline().collect() == [("north", 1, 501.0)]
    write_parquet(
        tmp_path / "topic" / "2.parquet",
        [message(2, order(store_id="south", quantity=4))],
        MESSAGE_SCHEMA,
    )
    for _ in range(2):
        assert run_pipeline().collect() == [("south", 1, 1002.0), ("north", 1, 501.0)]
