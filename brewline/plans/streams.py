"""Streaming query plans. Each runs a job over a stored table to completion and reads back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from brewline.functions.avro import optional_string_field
from brewline.jobs.publishing import publish_orders
from brewline.operators.joins import prepare_lookup_table
from brewline.plans.sql_terms import (
    ARRIVAL_PARTITION_COLUMNS,
    CURATED_CTE,
    CURATED_COLUMNS,
    CURATED_FILES_CTE,
    CURATED_MESSAGES_CTE,
    HAS_CUSTOMER,
    MESSAGES_CTE,
    ORDER_FIELDS,
    SERVED_COLUMNS,
    SUBSCRIPTIONS_CTE,
    TOTAL_REVENUE,
)
from brewline.schemas import BINARY, INT, LONG, ORDER_SCHEMA, STRING, build_schema
from brewline.sources.curated_zone import read_curated
from brewline.sources.dataset import (
    read_table,
    served_orders,
    stream_table,
    topic_address,
)
from brewline.sources.raw_zone import read_raw_orders
from brewline.sources.topic import read_order_stream
from brewline.sources.workspace import work_folder
from brewline.streaming import (
    customers,
    dashboards,
    ingest,
    landing,
    recovery,
    retries,
    subscriptions,
)
from brewline.streaming.runner import monitor_queries

_DELIVERED_ORDER_SCHEMA = build_schema(
    *build_schema(topic_partition=LONG, message_offset=LONG, message_key=STRING),
    *ORDER_SCHEMA,
)

_ORDER_WITH_DEVICE_SCHEMA = build_schema(
    *ORDER_SCHEMA[:3],
    optional_string_field("device_model", source="device.model"),
    *ORDER_SCHEMA[3:],
    optional_string_field("note"),
)


def tail_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the decoded orders."""
    output_dir, checkpoint_dir = _new_job_dirs(spark, "tail")
    messages = read_order_stream(spark, topic_address(data_dir))
    monitor_queries(
        ingest.tail_orders(
            messages, checkpoint_dir, seconds=None, sink="parquet", path=output_dir
        )
    )
    return spark.read.schema(_DELIVERED_ORDER_SCHEMA).parquet(output_dir)


TAIL_ORDERS_SQL = f"WITH {MESSAGES_CTE} SELECT topic_partition, message_offset, message_key, {ORDER_FIELDS} FROM decoded"


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's orders to the raw zone as JSON partitioned by arrival hour, exactly once across restarts."""
    raw_dir, checkpoint_dir = _new_job_dirs(spark, "ingest")
    messages = stream_table(spark, data_dir, "order_messages")
    monitor_queries(
        ingest.ingest_stream(messages, raw_dir, checkpoint_dir, seconds=None)
    )
    return read_raw_orders(spark, raw_dir)


INGEST_STREAM_SQL = f"WITH {MESSAGES_CTE} SELECT {ORDER_FIELDS}, {ARRIVAL_PARTITION_COLUMNS} FROM decoded"


def resume_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and summarize the messages received per partition."""
    receipts_dir, checkpoint_dir = _new_job_dirs(spark, "subscriptions")
    commits = read_table(spark, data_dir, "consumer_commits")
    messages = stream_table(spark, data_dir, "order_messages")
    monitor_queries(
        *subscriptions.resume_subscription(
            messages, commits, receipts_dir, checkpoint_dir, seconds=None
        )
    )
    return subscriptions.read_receipts(spark, receipts_dir)


RESUME_SUBSCRIPTION_SQL = f"""
WITH {MESSAGES_CTE}, {SUBSCRIPTIONS_CTE}
SELECT group_id, topic_partition, count(*) AS messages, count(*) FILTER (reason IS NULL) AS orders,
       min(message_offset) AS first_offset, max(message_offset) AS last_offset
FROM subscriptions JOIN inspected USING (topic_partition)
WHERE coalesce(message_offset >= next_offset, true) GROUP BY ALL"""


def deliver_to_subscribers(
    spark: SparkSession, data_dir: str, new_group_id: str = "late_joiner"
) -> DataFrame:
    """Deliver unread orders per consumer group, restart with a new group, and return deliveries with committed offsets."""
    output_dir, checkpoint_dir = _new_job_dirs(spark, "deliveries")
    messages = stream_table(spark, data_dir, "order_messages")
    commits = read_table(spark, data_dir, "consumer_commits")
    for new_groups in ([], [new_group_id]):
        monitor_queries(
            *subscriptions.resume_subscription(
                messages, commits, output_dir, checkpoint_dir, None, new_groups
            )
        )
    committed_offsets = subscriptions.read_new_commits(
        spark, output_dir
    ).withColumnRenamed("next_offset", "saved_offset")
    deliveries = subscriptions.read_deliveries(spark, output_dir)
    return deliveries.join(
        prepare_lookup_table(committed_offsets.drop("committed_at")),
        ["group_id", "topic_partition"],
    )


DELIVER_TO_SUBSCRIBERS_SQL = f"""
WITH {MESSAGES_CTE}, {SUBSCRIPTIONS_CTE},
ends AS (SELECT topic_partition, max(message_offset) + 1 AS saved_offset FROM order_messages GROUP BY ALL)
SELECT group_id, topic_partition, message_offset, {ORDER_FIELDS}, saved_offset
FROM (SELECT * FROM subscriptions UNION SELECT 'late_joiner', topic_partition, NULL FROM ends)
JOIN decoded USING (topic_partition) JOIN ends USING (topic_partition)
WHERE coalesce(message_offset >= next_offset, true)"""


def replay_dead_letters(
    spark: SparkSession, data_dir: str, replay_schema_ids: tuple[int, ...] = (1, 2, 257)
) -> DataFrame:
    """Ingest with schema ID 1, replay the dead letters with ``replay_schema_ids``, and return each one's outcome."""
    output_dir, checkpoint_dir = _new_job_dirs(spark, "recovery")
    messages = stream_table(spark, data_dir, "order_messages")
    raw_dir = f"{output_dir}/raw"
    quarantine_dir = f"{output_dir}/quarantine"
    monitor_queries(
        recovery.ingest_with_quarantine(
            messages, raw_dir, quarantine_dir, checkpoint_dir, seconds=None, schema_id=1
        )
    )
    return recovery.replay_dead_letters(
        spark, quarantine_dir, raw_dir, replay_schema_ids
    )


REPLAY_DEAD_LETTERS_SQL = f"""
WITH {MESSAGES_CTE},
replayed AS (
    SELECT *, CASE WHEN reason <> 'unknown_schema' OR schema_id NOT IN (2, 257) THEN reason
        WHEN {" OR ".join(f"{name} IS NULL" for name in ORDER_SCHEMA.names)} THEN 'bad_body' ELSE 'recovered' END AS outcome,
        strftime(arrived_at, 'YEAR=%Y/MONTH=%m/DAY=%d/HOUR=%H') AS folder
    FROM inspected WHERE reason IS NOT NULL)
SELECT topic_partition, message_offset, outcome, schema_id,
       {", ".join(f"if(outcome = 'recovered', {name}, NULL) AS {name}" for name in (*ORDER_SCHEMA.names, "folder"))}
FROM replayed"""


def evolve_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish submissions with a new schema version, then consume both versions with the old and new reader schemas."""
    work_dir = work_folder(spark, "evolution")
    schemas = {1: ORDER_SCHEMA, 3: _ORDER_WITH_DEVICE_SCHEMA}
    submissions = read_table(spark, data_dir, "order_submissions")
    publish_orders(
        submissions,
        f"{work_dir}/topic",
        f"{work_dir}/rejects",
        schema_id=3,
        versions=schemas,
    )
    messages = stream_table(spark, data_dir, "order_messages").union(
        read_order_stream(spark, f"{work_dir}/topic")
    )
    monitor_queries(
        *(
            ingest.consume_versioned_orders(
                messages,
                schemas,
                schema_id,
                f"{work_dir}/{schema_id}",
                f"{work_dir}/position{schema_id}",
                None,
            )
            for schema_id in schemas
        )
    )

    reader = spark.read.schema(
        build_schema(*_ORDER_WITH_DEVICE_SCHEMA, writer_schema=INT, message=BINARY)
    )
    old_reader_df, new_reader_df = (
        reader.parquet(f"{work_dir}/{schema_id}").withColumn(
            "reader_schema", lit(schema_id)
        )
        for schema_id in schemas
    )
    value_hex = F.hex("message").alias("value_hex")
    return old_reader_df.union(new_reader_df).select(
        "reader_schema",
        "writer_schema",
        value_hex,
        *ORDER_SCHEMA.names,
        "device_model",
        "note",
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute message, byte, order and failure counts for the topic."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "metrics")
    messages = stream_table(spark, data_dir, "order_messages")
    monitor_queries(
        dashboards.batch_metrics(messages, table_dir, checkpoint_dir, seconds=None)
    )
    return dashboards.read_dashboard(
        spark, table_dir, dashboards.MESSAGE_METRICS_SCHEMA
    )


BATCH_METRICS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('minute', arrived_at) AS flush_minute,
       count(*) AS messages, count(*) FILTER (reason IS NULL) AS orders,
       count(*) FILTER (reason = 'empty') AS empty_messages, count(*) FILTER (reason <> 'empty') AS bad_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM inspected GROUP BY ALL"""


def stream_curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each new raw file once and append its valid orders to the curated zone."""
    curated_dir, checkpoint_dir = _new_job_dirs(spark, "curation")
    files = stream_table(spark, data_dir, "raw_files")
    monitor_queries(
        ingest.stream_curate_orders(files, curated_dir, checkpoint_dir, seconds=None)
    )
    return read_curated(spark, curated_dir)


STREAM_CURATE_ORDERS_SQL = (
    f"WITH {CURATED_FILES_CTE} SELECT {CURATED_COLUMNS} FROM curated"
)


def stream_hourly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly revenue per store directly from the topic, updating totals as late orders arrive."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "hourly-revenue")
    messages = stream_table(spark, data_dir, "order_messages")
    monitor_queries(
        dashboards.stream_hourly_store_revenue(
            messages, table_dir, checkpoint_dir, seconds=None
        )
    )
    hourly_revenue = dashboards.read_dashboard(
        spark, table_dir, dashboards.HOURLY_STORE_REVENUE_SCHEMA
    )
    return hourly_revenue.select("store_id", "hour_start", "orders", "total_revenue")


STREAM_HOURLY_STORE_REVENUE_SQL = f"""
WITH {CURATED_MESSAGES_CTE}
SELECT store_id, date_trunc('hour', order_ts) AS hour_start, count(*) AS orders, {TOTAL_REVENUE}
FROM curated GROUP BY ALL"""


def stream_sliding_drink_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per drink over one-hour windows that slide every 15 minutes."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "drink-demand")
    orders = stream_table(spark, data_dir, "raw_orders")
    monitor_queries(
        dashboards.stream_sliding_drink_demand(
            orders, table_dir, checkpoint_dir, seconds=None
        )
    )
    return dashboards.read_dashboard(spark, table_dir, dashboards.DRINK_DEMAND_SCHEMA)


STREAM_SLIDING_DRINK_DEMAND_SQL = f"""
WITH {CURATED_CTE},
spread AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           drink, quantity
    FROM curated
    WHERE drink IS NOT NULL AND quantity > 0 AND abs(epoch_us(arrived_at) - epoch_us(order_ts)) <= 3600e6)
SELECT window_start, drink, count(*) AS orders, sum(quantity)::BIGINT AS cups FROM spread GROUP BY ALL"""


def stream_deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries so that each distinct order on the topic is emitted once."""
    output_dir, checkpoint_dir = _new_job_dirs(spark, "distinct-orders")
    messages = stream_table(spark, data_dir, "order_messages")
    monitor_queries(
        retries.stream_deduplicate_orders(
            messages, output_dir, checkpoint_dir, seconds=None
        )
    )
    return retries.read_distinct_orders(spark, output_dir)


STREAM_DEDUPLICATE_ORDERS_SQL = (
    f"WITH {MESSAGES_CTE} SELECT DISTINCT {ORDER_FIELDS} FROM decoded"
)


def stream_upsert_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed per-customer running totals from the served order history and upsert them from the raw order stream."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "customer-totals")
    history = served_orders(spark, data_dir)
    orders = stream_table(spark, data_dir, "raw_orders")
    monitor_queries(
        customers.stream_upsert_customer_totals(
            orders, history, table_dir, checkpoint_dir, seconds=None
        )
    )
    return customers.read_customer_totals(spark, table_dir)


STREAM_UPSERT_CUSTOMER_TOTALS_SQL = f"""
WITH {CURATED_CTE}
SELECT customer_id, count(*) AS orders, {TOTAL_REVENUE}, max(order_ts) AS last_order_ts
FROM (SELECT {SERVED_COLUMNS} FROM served_orders UNION ALL SELECT {SERVED_COLUMNS} FROM curated)
WHERE {HAS_CUSTOMER} GROUP BY ALL"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order stream by customer. Late orders may extend or merge sessions."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "sessions")
    orders = stream_table(spark, data_dir, "raw_orders")
    monitor_queries(
        customers.stream_customer_sessions(
            orders, table_dir, checkpoint_dir, seconds=None
        )
    )
    return customers.read_customer_sessions(spark, table_dir)


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH {CURATED_CTE},
marked AS (
    SELECT *, order_ts >= lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) + INTERVAL 30 MINUTE AS opens
    FROM curated WHERE {HAS_CUSTOMER}),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_ts) AS nth FROM marked)
SELECT customer_id, min(order_ts) AS first_ts, max(order_ts) AS last_ts, count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS cups
FROM numbered GROUP BY customer_id, nth"""


def stream_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the topic and raw zone streams to report whether each message's order landed within 10 minutes."""
    table_dir, checkpoint_dir = _new_job_dirs(spark, "landing-delays")
    messages, orders = (
        stream_table(spark, data_dir, name) for name in ("order_messages", "raw_orders")
    )
    monitor_queries(
        landing.stream_landing_delays(
            messages, orders, table_dir, checkpoint_dir, seconds=None
        )
    )
    return landing.read_landing_delays(spark, table_dir)


STREAM_LANDING_DELAYS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, message_offset, m.order_id, min(r.arrived_at) AS landed_at,
       (epoch_us(min(r.arrived_at)) - epoch_us(m.arrived_at)) // 1000000 AS delay_seconds
FROM decoded m LEFT JOIN raw_orders r
    ON r.order_id = m.order_id AND r.arrived_at BETWEEN m.arrived_at AND m.arrived_at + INTERVAL 10 MINUTE
GROUP BY topic_partition, message_offset, m.order_id, m.arrived_at"""


def _new_job_dirs(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Return new output and checkpoint directory paths for a job."""
    work_dir = work_folder(spark, job_name)
    return f"{work_dir}/output", f"{work_dir}/checkpoint"
