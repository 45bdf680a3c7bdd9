"""Test that streaming results are independent of input order, micro-batch boundaries and crashes."""

import json
import random
import signal
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest

from brewline.operators.curation import curate_orders
from brewline.plans import streams
from brewline.schemas import (
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    RAW_ORDER_SCHEMA,
    SERVED_ORDER_SCHEMA,
)
from brewline.session import RUNTIME_SETTINGS
from brewline.sources.curated_zone import read_curated
from brewline.sources.dataset import TABLE_SCHEMAS, read_table, topic_address
from brewline.sources.journal import Journal
from brewline.sources.raw_zone import read_raw_orders, read_raw_file_stream
from brewline.sources.topic import read_order_stream
from brewline.streaming import (
    customers,
    dashboards,
    ingest,
    landing,
    retries,
    subscriptions,
)
from brewline.streaming.runner import monitor_queries, stop_on_signal
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_after,
    data_files,
    make_df,
    message,
    order,
    overridden,
    make_raw_order,
    make_served_order,
    read_stored_rows,
    write_files,
    write_parquet,
)


@dataclass(frozen=True)
class LiveTable:
    start: Callable
    read: Callable
    sql: str
    streamed: tuple[str, ...]
    stored: tuple[str, ...] = ()


LIVE_TABLES = {
    "metrics": LiveTable(
        dashboards.batch_metrics,
        partial(dashboards.read_dashboard, schema=dashboards.MESSAGE_METRICS_SCHEMA),
        streams.BATCH_METRICS_SQL,
        ("order_messages",),
    ),
    "revenue": LiveTable(
        dashboards.stream_hourly_store_revenue,
        partial(
            dashboards.read_dashboard, schema=dashboards.HOURLY_STORE_REVENUE_SCHEMA
        ),
        f"SELECT hour_start, store_id, orders, total_revenue FROM ({streams.STREAM_HOURLY_STORE_REVENUE_SQL})",
        ("order_messages",),
    ),
    "demand": LiveTable(
        dashboards.stream_sliding_drink_demand,
        partial(dashboards.read_dashboard, schema=dashboards.DRINK_DEMAND_SCHEMA),
        streams.STREAM_SLIDING_DRINK_DEMAND_SQL,
        ("raw_orders",),
    ),
    "totals": LiveTable(
        customers.stream_upsert_customer_totals,
        customers.read_customer_totals,
        streams.STREAM_UPSERT_CUSTOMER_TOTALS_SQL,
        ("raw_orders",),
        ("served_orders",),
    ),
    "sessions": LiveTable(
        customers.stream_customer_sessions,
        customers.read_customer_sessions,
        streams.STREAM_CUSTOMER_SESSIONS_SQL,
        ("raw_orders",),
    ),
    "landings": LiveTable(
        landing.stream_landing_delays,
        landing.read_landing_delays,
        streams.STREAM_LANDING_DELAYS_SQL,
        ("order_messages", "raw_orders"),
    ),
    "receipts": LiveTable(
        subscriptions.resume_subscription,
        subscriptions.read_receipts,
        streams.RESUME_SUBSCRIPTION_SQL,
        ("order_messages",),
        ("consumer_commits",),
    ),
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a named source directory and reads it as a streaming DataFrame."""

    def append_and_read_stream(name, rows, schema):
        source_dir = tmp_path / name
        write_parquet(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", rows, schema
        )
        return spark.readStream.schema(schema).parquet(str(source_dir))

    return append_and_read_stream


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_matches_sql_despite_out_of_order_input_and_crash_after_write(
    spark, awkward_dir, feed, output, checkpoint, name
):
    live_table = LIVE_TABLES[name]
    rows_by_table = {
        table: read_stored_rows(awkward_dir, table) for table in live_table.streamed
    }
    for table_rows in rows_by_table.values():
        random.Random(1).shuffle(table_rows)

    def run_batch(batch_index):
        inputs = [
            feed(table, rows_by_table[table][batch_index::3], TABLE_SCHEMAS[table])
            for table in live_table.streamed
        ]
        inputs += [read_table(spark, awkward_dir, table) for table in live_table.stored]
        queries = live_table.start(*inputs, output, checkpoint, seconds=None)
        monitor_queries(*(queries if isinstance(queries, list) else [queries]))

    run_batch(0)
    with crash_after("compact", Journal):
        run_batch(1)
    run_batch(2)
    assert_matches_sql(live_table.read(spark, output), live_table.sql, awkward_dir)


def test_sink_reports_batch_counts_and_writes_orders_exactly_once(
    spark, feed, output, checkpoint
):
    batch_counts = []

    def run_batch(*messages):
        query = ingest.ingest_stream(
            feed("topic", messages, MESSAGE_SCHEMA), output, checkpoint, seconds=None
        )
        monitor_queries(
            query,
            report=lambda batch_id, counts: batch_counts.append((batch_id, counts)),
        )

    run_batch(message(0, None), message(1, b"junk"))
    assert not data_files(output)
    run_batch(message(2, order()), message(3, order(), "2026-03-08 02:30"))
    run_batch()
    assert batch_counts == [
        (0, {"orders": 0, "empty": 1, "unreadable": 1}),
        (1, {"orders": 2, "empty": 0, "unreadable": 0}),
    ]
    assert_rows_equal(
        read_raw_orders(spark, output).select("day", "hour"),
        [("26", "07"), ("08", "02")],
    )


def test_checkpoints_track_offsets_independently(spark, feed, tmp_path):
    def consume(subscriber):
        topic = read_order_stream(spark, str(tmp_path / "topic"), max_per_batch=1)
        subscriber_dir = tmp_path / subscriber
        query = ingest.tail_orders(
            topic,
            f"{subscriber_dir}/checkpoint",
            None,
            "parquet",
            path=f"{subscriber_dir}/orders",
        )
        return monitor_queries(query)["orders"]

    feed("topic", [message(0, order())], MESSAGE_SCHEMA)
    assert consume("first") == 1
    feed("topic", [message(1, order()), message(2, order())], MESSAGE_SCHEMA)
    assert (consume("second"), consume("first")) == (3, 2)


def test_tail_reports_progress_and_stops_on_sigterm(spark, feed, checkpoint):
    topic = feed("topic", [message(0, order())], MESSAGE_SCHEMA)
    query = ingest.tail_orders(
        topic, checkpoint, seconds=0.2, sink="memory", queryName="tailed"
    )

    def on_batch(batch_id, _):
        if batch_id == 0:
            feed(
                "topic",
                [message(1, b"junk"), message(2, order(order_id="o2"))],
                MESSAGE_SCHEMA,
            )
        else:
            signal.raise_signal(signal.SIGTERM)

    with stop_on_signal() as stop:
        totals = monitor_queries(query, report=on_batch, stop=stop)
    assert not query.isActive and query.exception() is None
    assert (totals["orders"], totals["unreadable"]) == (2, 1)
    assert_rows_equal(
        spark.table("tailed").select("message_offset", "order_id"),
        [(0, "o1"), (2, "o2")],
    )


def test_monitor_reports_batch_record_count(feed, output, checkpoint):
    topic = feed(
        "topic",
        [message(0, order()), message(1, None), message(2, b"junk")],
        MESSAGE_SCHEMA,
    )
    assert monitor_queries(
        dashboards.batch_metrics(topic, output, checkpoint, seconds=None)
    ) == {"records": 3}


def test_new_json_array_and_json_lines_files_are_curated_exactly_once(
    spark, tmp_path, output, checkpoint
):
    for files in (
        {
            "HOUR=07/a.json": json.dumps([order(), order(price=-1.0)], indent=2),
            "b.json.tmp": json.dumps(order()),
        },
        {"HOUR=08/c.json": json.dumps(order(order_id="o2"))},
        {},
    ):
        stream = read_raw_file_stream(spark, write_files(tmp_path / "raw", files))
        monitor_queries(
            ingest.stream_curate_orders(stream, output, checkpoint, seconds=None)
        )
    assert_rows_equal(
        read_curated(spark, output),
        curate_orders(make_df(spark, [order(), order(order_id="o2")], ORDER_SCHEMA)),
    )


def test_streaming_curation_consumes_raw_sink_output(
    spark, feed, tmp_path, output, checkpoint
):
    raw_path = str(tmp_path / "raw")
    for offset in range(2):
        topic = feed("topic", [message(offset, order())], MESSAGE_SCHEMA)
        monitor_queries(
            ingest.ingest_stream(topic, raw_path, f"{checkpoint}/sink", None)
        )
        monitor_queries(
            ingest.stream_curate_orders(
                read_raw_file_stream(spark, raw_path),
                output,
                f"{checkpoint}/curation",
                None,
            )
        )
    assert read_curated(spark, output).count() == 2


def test_late_order_merges_two_sessions_without_rewriting_files(
    spark, feed, output, checkpoint
):
    def run_batch(*timestamps):
        orders_df = feed(
            "orders",
            [make_raw_order(timestamp=timestamp) for timestamp in timestamps],
            RAW_ORDER_SCHEMA,
        )
        monitor_queries(
            customers.stream_customer_sessions(
                orders_df, output, checkpoint, seconds=None
            )
        )
        return customers.read_customer_sessions(spark, output).select(
            "first_ts", "last_ts", "orders"
        )

    assert (
        run_batch("2026-03-26T23:10", "2026-03-26T23:40", "2026-03-27T00:05").count()
        == 2
    )
    files_before = data_files(output)
    assert_rows_equal(
        run_batch("2026-03-26T23:39"),
        [(at("2026-03-26 23:10"), at("2026-03-27 00:05"), 4)],
    )
    assert files_before < data_files(output)


@pytest.mark.parametrize("first", ["topic", "orders"])
def test_landing_delay_join_matches_across_midnight_in_either_arrival_order(
    spark, feed, output, checkpoint, first
):
    messages = [
        message(0, order(), "2026-03-26 23:55"),
        message(1, order(), "2026-03-26 23:54:59.999999"),
    ]
    for is_first_run in (True, False):
        should_publish = (first == "topic") == is_first_run
        topic = feed("topic", messages if should_publish else [], MESSAGE_SCHEMA)
        orders_df = feed(
            "orders",
            [] if should_publish else [make_raw_order("2026-03-27 00:05")],
            RAW_ORDER_SCHEMA,
        )
        monitor_queries(
            landing.stream_landing_delays(
                topic, orders_df, output, checkpoint, seconds=None
            )
        )
    delays_df = landing.read_landing_delays(spark, output)
    assert_rows_equal(
        delays_df.select("message_offset", "delay_seconds"), [(0, 600), (1, None)]
    )


def test_subscribers_resume_from_committed_offsets(spark, feed, tmp_path):
    def resume(run_name, messages, commits_df):
        topic = feed("topic", messages, MESSAGE_SCHEMA)
        receipts_path = str(tmp_path / run_name / "receipts")
        monitor_queries(
            *subscriptions.resume_subscription(
                topic,
                commits_df,
                receipts_path,
                str(tmp_path / run_name / "checkpoint"),
                None,
            )
        )
        receipts_df = subscriptions.read_receipts(spark, receipts_path).select(
            "group_id", "first_offset", "last_offset"
        )
        return receipts_df, commits_df.unionByName(
            subscriptions.read_new_commits(spark, receipts_path)
        )

    base_commit = {"topic_partition": 0, "committed_at": at("2020-01-01")}
    commits = [
        base_commit | {"group_id": "a", "next_offset": 4},
        base_commit | {"group_id": "b", "next_offset": 9},
    ]
    commit_log_df = make_df(spark, commits, COMMIT_SCHEMA)
    receipts_df, commit_log_df = resume(
        "first", [message(offset, order()) for offset in (3, 5, 7)], commit_log_df
    )
    assert_rows_equal(receipts_df, [("a", 5, 7)])
    receipts_df, _ = resume(
        "second", [message(offset, order()) for offset in (8, 9)], commit_log_df
    )
    assert_rows_equal(receipts_df, [("a", 8, 9), ("b", 9, 9)])


@pytest.mark.parametrize("known_customers", [1000, 10_000])
def test_batch_writes_only_changed_rows_regardless_of_history_size(
    spark, feed, output, checkpoint, known_customers
):
    history_df = make_df(
        spark,
        [make_served_order(customer_id=f"c{n}") for n in range(known_customers)],
        SERVED_ORDER_SCHEMA,
    )

    def run_batch(num_orders):
        orders_df = feed(
            "orders",
            [make_raw_order(customer_id=f"c{n}") for n in range(num_orders)],
            RAW_ORDER_SCHEMA,
        )
        monitor_queries(
            customers.stream_upsert_customer_totals(
                orders_df, history_df, output, checkpoint, None
            )
        )
        return data_files(output)

    files_before = run_batch(1)
    files_after = run_batch(100)
    assert files_before < files_after
    assert (
        spark.read.parquet(
            *(f"{output}/{file}" for file in files_after - files_before)
        ).count()
        == 100
    )
    assert (
        customers.read_customer_totals(spark, output).filter("orders > 1").count()
        == 100
    )


def test_retries_are_deduplicated_after_restart_replays_batch(
    spark, awkward_dir, feed, output, checkpoint
):
    messages = read_stored_rows(awkward_dir, "order_messages")
    random.Random(1).shuffle(messages)
    for batch_index in range(3):
        topic = feed(
            "topic", [*messages[batch_index::3], *messages[:5]], MESSAGE_SCHEMA
        )
        with overridden(spark, RUNTIME_SETTINGS):
            monitor_queries(
                retries.stream_deduplicate_orders(
                    topic, output, checkpoint, seconds=None
                )
            )
        # Delete the checkpoint commit file to simulate a crash just after the batch was written.
        for commit_file in Path(checkpoint, "commits").glob(f"*{batch_index}*"):
            commit_file.unlink()
    assert_matches_sql(
        retries.read_distinct_orders(spark, output),
        streams.STREAM_DEDUPLICATE_ORDERS_SQL,
        awkward_dir,
    )


def test_restart_backfills_new_subscriber_without_redelivering_to_others(
    spark, feed, output, checkpoint
):
    def resume(messages, **offsets):
        base_commit = {"topic_partition": 0, "committed_at": at("2020-01-01")}
        commit_log_df = make_df(
            spark,
            [
                base_commit | {"group_id": group, "next_offset": offset}
                for group, offset in offsets.items()
            ],
            COMMIT_SCHEMA,
        )
        monitor_queries(
            *subscriptions.resume_subscription(
                feed("topic", messages, MESSAGE_SCHEMA),
                commit_log_df,
                output,
                checkpoint,
                None,
            )
        )

    resume(
        [message(1, order(order_id="o1")), message(2, order(order_id="o2"))], early=2
    )
    resume([message(3, order(order_id="o3")), message(4, b"junk")], early=0, _late=0)
    deliveries_df = subscriptions.read_deliveries(spark, output).select(
        "group_id", "order_id"
    )
    assert_rows_equal(
        deliveries_df,
        [
            ("early", "o2"),
            ("early", "o3"),
            ("_late", "o1"),
            ("_late", "o2"),
            ("_late", "o3"),
        ],
    )
    new_commits_df = subscriptions.read_new_commits(spark, output).select(
        "group_id", "next_offset"
    )
    assert_rows_equal(new_commits_df, [("early", 5), ("_late", 5)])


def test_new_checkpoint_is_rejected_for_non_empty_table(feed, output, checkpoint):
    topic = feed("topic", [message(0, order())], MESSAGE_SCHEMA)
    monitor_queries(dashboards.batch_metrics(topic, output, checkpoint, seconds=None))
    with pytest.raises(ValueError, match="does not belong"):
        dashboards.batch_metrics(topic, output, f"{checkpoint}-new", seconds=None)


def test_multi_file_table_can_be_streamed(spark, tmp_path, checkpoint):
    messages_df = make_df(
        spark, [message(offset, order()) for offset in range(6)], MESSAGE_SCHEMA
    )
    messages_df.repartition(3).write.parquet(str(tmp_path / "order_messages.parquet"))
    topic = read_order_stream(spark, topic_address(str(tmp_path)))
    assert (
        monitor_queries(
            ingest.tail_orders(topic, checkpoint, seconds=None, sink="noop")
        )["orders"]
        == 6
    )
