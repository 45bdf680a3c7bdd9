"""The raw zone as real files. The broken ones are made up for the tests."""

import json
import uuid
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    replace,
    spark_partition_id,
)

from brewline.jobs.archiving import export_order_json
from brewline.operators.curation import curate_orders, select_serving_columns
from brewline.operators.records import infer_raw_schema
from brewline.plans import raw as raw_plans
from brewline.plans import steps
from brewline.schemas import ORDER_SCHEMA, RAW_FILE_SCHEMA, RAW_ORDER_SCHEMA
from brewline.sources.dataset import read_table, served_orders
from brewline.sources.raw_zone import (
    write_raw_orders,
    read_raw_orders,
    read_raw,
    read_raw_batches,
    read_records,
    require_raw_files,
)
from brewline.sources.stage import JSON_FILE_PATTERN, list_stage
from tests.support import (
    assert_rows_equal,
    data_files,
    make_df,
    order,
    overridden,
    make_raw_order,
    read_stored_rows,
    write_files,
)

HOUR = "YEAR=2026/MONTH=03/DAY=26/HOUR=07"
ORDER_JSON = json.dumps(order())


@pytest.fixture(scope="module")
def unpacked(awkward_dir, tmp_path_factory):
    """Write the raw_files table out as a directory tree and return its root."""
    files = {
        row["path"]: row["content"]
        for row in read_stored_rows(awkward_dir, "raw_files")
        if row["path"][-1] != "/"
    }
    return write_files(tmp_path_factory.mktemp("zone"), files)


def with_relative_paths(df, root_dir):
    return df.withColumn("path", replace("path", lit(f"file:{root_dir}/")))


@pytest.mark.parametrize("read", [read_raw, read_raw_batches])
def test_directory_read_matches_table_read(spark, awkward_dir, unpacked, read):
    assert_rows_equal(
        with_relative_paths(read(spark, unpacked), unpacked),
        read(spark, read_table(spark, awkward_dir, "raw_files")),
    )


def test_directory_listing_matches_table_listing(spark, awkward_dir, unpacked):
    table_listing = list_stage(
        spark, read_table(spark, awkward_dir, "raw_files"), JSON_FILE_PATTERN
    )
    dir_listing = with_relative_paths(
        list_stage(spark, unpacked, JSON_FILE_PATTERN), unpacked
    )
    assert_rows_equal(
        dir_listing.drop("modified_at"), table_listing.drop("modified_at")
    )


def test_large_json_lines_file_is_split_across_tasks_but_array_is_read_whole(
    spark, tmp_path
):
    orders = [order(order_id=f"o{i}") for i in range(200)]
    lines = [json.dumps(fields) for fields in orders]
    files = {
        "lines.json": "\n\n" + "\r\n".join([*lines, "[1]"]),
        "array.json": "\n" * 5000 + json.dumps(orders, indent=1),
        "small.json": json.dumps(orders[:1]),
    }
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = read_records(
            spark, write_files(tmp_path, files), whole_file_bytes=1000
        )
        rows = records_df.select(
            "path", "record", spark_partition_id().alias("task")
        ).collect()
    assert sorted(json.dumps(json.loads(row.record)) for row in rows) == sorted(
        [*lines, *lines, lines[0], "[1]"]
    )
    assert len({row.task for row in rows if row.path.endswith("lines.json")}) > 4


def test_split_reads_match_whole_file_reads(spark, unpacked):
    assert_rows_equal(
        read_raw(spark, unpacked, whole_file_bytes=100), read_raw(spark, unpacked)
    )


def test_parsing_is_independent_of_file_name_and_split_threshold(spark, tmp_path):
    valid_and_corrupt_counts = {
        json.dumps([order(), order()], indent=2): (2, 0),
        json.dumps([order(), order(quantity=2.0), order(price="NaN"), ORDER_JSON]): (
            2,
            2,
        ),
        ORDER_JSON.replace('"', "'"): (0, 1),
        f"{ORDER_JSON} junk\r\n{ORDER_JSON}\r": (1, 1),
        f"\ufeff{ORDER_JSON}\n{ORDER_JSON}": (2, 0),
        f"\ufeff\n[{ORDER_JSON},\r\n{ORDER_JSON}]": (2, 0),
    }
    file_names = ["a.json", f"part-00000-{uuid.UUID(int=1)}.c000.json"]
    files = {
        f"{i}/{name}": content
        for i, content in enumerate(valid_and_corrupt_counts)
        for name in file_names
    }
    raw_path = write_files(tmp_path, files)
    table_df = read_raw(
        spark,
        make_df(
            spark,
            [{"path": p, "content": c} for p, c in files.items()],
            RAW_FILE_SCHEMA,
        ),
    )
    counts_df = table_df.groupBy("path").agg(
        count_if(~col("is_corrupt")), count_if("is_corrupt")
    )
    assert_rows_equal(
        counts_df,
        [(path, *valid_and_corrupt_counts[content]) for path, content in files.items()],
    )
    for threshold in (10, 10**6):
        assert_rows_equal(
            with_relative_paths(
                read_raw(spark, raw_path, whole_file_bytes=threshold), raw_path
            ),
            table_df,
        )


def test_hidden_files_are_listed_and_never_silently_skipped(spark, tmp_path):
    raw_path = write_files(
        tmp_path,
        {
            "a/b.json": ORDER_JSON,
            "a/.notes.txt": "x",
            "_SUCCESS": "",
            "a/_temporary/c.json": ORDER_JSON,
        },
    )
    assert require_raw_files(spark, raw_path).select(
        "data_files", "ignored_objects"
    ).first() == (1, 1)
    assert read_raw(spark, raw_path).count() == 1

    write_files(tmp_path, {"_late/c.json": ORDER_JSON, "a/.d.json": ORDER_JSON})
    listing = with_relative_paths(list_stage(spark, raw_path), raw_path).select("path")
    assert_rows_equal(
        listing, [("a/b.json",), ("a/.notes.txt",), ("_late/c.json",), ("a/.d.json",)]
    )
    with pytest.raises(ValueError, match="cannot read"):
        read_raw(spark, raw_path)


def test_type_mismatch_marks_only_that_array_element_corrupt(spark, tmp_path):
    raw_path = write_files(
        tmp_path,
        {
            f"{HOUR}/a.json": json.dumps(
                [order(), order(quantity="two"), order(quantity=None)]
            )
        },
    )
    raw_df = read_raw(spark, raw_path).select(
        "order_id", "quantity", "hour", "is_corrupt"
    )
    assert_rows_equal(
        raw_df, [("o1", 2, 7, False), (None, None, 7, True), ("o1", None, 7, False)]
    )


def test_read_raw_supports_schema_inference(spark, tmp_path):
    raw_path = write_files(
        tmp_path,
        {
            f"{HOUR}/a.json": json.dumps([order(takeaway=True)]),
            f"{HOUR}/b.json": ORDER_JSON,
        },
    )
    inferred_df = read_raw(spark, raw_path, infer=True)
    assert {("quantity", "bigint"), ("takeaway", "boolean"), ("HOUR", "int")} <= set(
        inferred_df.dtypes
    )
    assert curate_orders(inferred_df).count() == 2


def test_schema_inference_distinguishes_integer_and_float_literals(spark, tmp_path):
    raw_path = write_files(
        tmp_path,
        {
            "a.json": f'{{"a": {10**50}, "b": {10**25}, "c": {10**25}.0, "d": 1e2, "e": 2.0}}'
        },
    )
    types = dict(
        infer_raw_schema(read_records(spark, raw_path))
        .select("field_name", "json_type")
        .collect()
    )
    assert types == {
        "a": "integer",
        "b": "integer",
        "c": "float",
        "d": "float",
        "e": "float",
    }


@pytest.mark.parametrize(
    "files",
    [None, {}, {"a/empty.json": "", "upload.json.tmp": ORDER_JSON, "_SUCCESS": ""}],
)
def test_require_raw_files_rejects_missing_or_empty_zone(spark, tmp_path, files):
    raw_path = (
        str(tmp_path / "missing") if files is None else write_files(tmp_path, files)
    )
    with pytest.raises(ValueError, match="no data file"):
        require_raw_files(spark, raw_path)


def test_require_raw_files_counts_malformed_data_files(spark, tmp_path):
    file_stats = require_raw_files(
        spark, write_files(tmp_path, {"a/b.json": "é", "c.json": "", "d.txt": "x"})
    ).first()
    assert (
        file_stats.data_files,
        file_stats.data_bytes,
        file_stats.ignored_objects,
    ) == (1, 2, 2)
    assert abs(
        file_stats.newest_at.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=30)


def test_late_orders_are_partitioned_by_arrival_time_and_writes_append(spark, tmp_path):
    late_df = make_df(spark, [make_raw_order("2026-03-28 09:15")], RAW_ORDER_SCHEMA)
    write_raw_orders(late_df.limit(0), str(tmp_path), col("arrived_at"))
    assert not data_files(tmp_path)
    write_raw_orders(late_df, str(tmp_path), col("arrived_at"))
    write_raw_orders(late_df, str(tmp_path), col("arrived_at"))
    assert {str(file.parent) for file in data_files(tmp_path)} == {
        "YEAR=2026/MONTH=03/DAY=28/HOUR=09"
    }
    curated_df = curate_orders(read_raw(spark, str(tmp_path)))
    assert_rows_equal(
        curated_df.select("order_date", "order_hour"), [("2026-03-26", "07")] * 2
    )


def test_partition_defaults_to_current_utc_hour_without_arrival_time(spark, tmp_path):
    start_time = datetime.now(UTC)
    write_raw_orders(make_df(spark, [order()], ORDER_SCHEMA), str(tmp_path))
    partition_hour = (
        read_raw_orders(spark, str(tmp_path))
        .select(concat("year", "month", "day", "hour"))
        .first()[0]
    )
    assert f"{start_time:%Y%m%d%H}" <= partition_hour <= f"{datetime.now(UTC):%Y%m%d%H}"


def test_json_export_preserves_all_values(spark, data_dir):
    expected_rows = [
        row | {"timestamp": row["order_ts"].isoformat()}
        for row in read_stored_rows(data_dir, "served_orders")
    ]
    json_rows = raw_plans.export_order_json(spark, data_dir).collect()
    exported = [
        (row.order_id, row.wire_time, json.loads(row.order_json)) for row in json_rows
    ]
    assert all(list(fields) == ORDER_SCHEMA.names for _, _, fields in exported)
    assert_rows_equal(
        [
            (order_id, timestamp, *fields.values())
            for order_id, timestamp, fields in exported
        ],
        [
            (
                row["order_id"],
                row["timestamp"],
                *(row[name] for name in ORDER_SCHEMA.names),
            )
            for row in expected_rows
        ],
    )


def test_json_export_round_trips_through_curation(spark, awkward_dir, tmp_path):
    served_df = served_orders(spark, awkward_dir)
    export_order_json(served_df, str(tmp_path / "export"))
    replayed_df = select_serving_columns(
        curate_orders(read_raw(spark, str(tmp_path / "export")))
    )
    assert_rows_equal(replayed_df.drop("revenue"), served_df.drop("revenue"))


def test_raw_order_json_contains_all_eight_fields(spark, data_dir):
    json_rows = steps.order_json(spark, data_dir).collect()
    actual_rows = [
        (*json.loads(row.order_json).values(), row.arrived_at) for row in json_rows
    ]
    assert_rows_equal(
        actual_rows,
        [tuple(row.values()) for row in read_stored_rows(data_dir, "raw_orders")],
    )
