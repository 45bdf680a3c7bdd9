"""Platform health reports: late arrivals, data quality, duplicates, data loss and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    trim,
    when,
)

from brewline.functions.clock import (
    DAY,
    HOUR,
    SECONDS_PER_MINUTE,
    interval,
    seconds_between,
)
from brewline.functions.json_text import order_json
from brewline.functions.keys import key_text
from brewline.functions.money import from_cents, sum_or_zero, to_cents
from brewline.operators.curation import with_order_time
from brewline.operators.messages import decode_orders
from brewline.operators.offsets import latest_committed_offsets, summarize_offset_blocks
from brewline.operators.records import is_data_file
from brewline.operators.sequences import count_transitions
from brewline.schemas import ORDER_SCHEMA, SERVED_ORDER_SCHEMA, STRING

# Inclusive upper bound of each delay bucket, in seconds.
DELAY_BUCKETS = {
    "within_2m": 2 * SECONDS_PER_MINUTE,
    "within_1h": HOUR,
    "within_1d": DAY,
}


def late_arrival_profile(raw_orders: DataFrame) -> DataFrame:
    """Bucket raw orders by arrival delay for each arrival date and sales channel."""
    order_ts = col("order_ts")
    arrived_at = col("arrived_at")
    bucket = when(order_ts.isNull(), "unknown").when(arrived_at < order_ts, "early")
    for name, seconds in DELAY_BUCKETS.items():
        bucket = bucket.when(arrived_at - order_ts <= interval(seconds), name)
    return (
        with_order_time(raw_orders)
        .groupBy(
            arrived_at.cast("date").alias("arrival_date"),
            "system",
            bucket.otherwise("over_1d").alias("band"),
        )
        .agg(
            count("*").alias("orders"),
            F.max(seconds_between(order_ts, arrived_at)).alias("max_delay_seconds"),
        )
    )


def raw_column_profile(raw_orders: DataFrame) -> DataFrame:
    """Profile each order field by arrival date: null, blank and exact distinct counts, max length and value range."""
    field_structs = (
        struct(
            lit(field.name).alias("field_name"),
            (col(field.name) if field.dataType == STRING else lit(None))
            .cast("string")
            .alias("text"),
            (lit(None) if field.dataType == STRING else col(field.name))
            .cast("double")
            .alias("number"),
        )
        for field in ORDER_SCHEMA
    )
    value_counts = (
        raw_orders.select(
            col("arrived_at").cast("date").alias("arrival_date"),
            inline(array(*field_structs)),
        )
        .groupBy("arrival_date", "field_name", "text", "number")
        .count()
    )
    is_null = col("text").isNull() & col("number").isNull()
    is_string_field = col("field_name").isin(
        [field.name for field in ORDER_SCHEMA if field.dataType == STRING]
    )
    return value_counts.groupBy("arrival_date", "field_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(
            is_string_field, sum_or_zero(when(trim("text") == "", col("count")))
        ).alias("blank_count"),
        F.max(length("text")).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def duplicate_revenue_impact(orders: DataFrame) -> DataFrame:
    """Measure how exact duplicates inflate each store's orders and revenue, and count IDs with conflicting rows."""
    distinct_rows = orders.groupBy(*SERVED_ORDER_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    copies = col("copies")
    cents = to_cents(col("revenue"))
    order_totals = distinct_rows.groupBy("store_id", "order_id").agg(
        count("*").alias("versions"),
        F.sum(copies).alias("copies"),
        F.sum(copies * cents).alias("cents"),
        F.sum((copies - 1) * cents).alias("surplus_cents"),
    )
    return order_totals.groupBy("store_id").agg(
        F.sum(copies).alias("orders"),
        F.sum(copies - col("versions")).alias("surplus_orders"),
        from_cents(sum_or_zero(col("cents"))).alias("total_revenue"),
        from_cents(sum_or_zero(col("surplus_cents"))).alias("surplus_revenue"),
        count_if(col("versions") > 1).alias("conflicting_ids"),
    )


def reconcile_order_deliveries(
    topic_orders: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Count topic ``messages`` and ``raw_rows`` per order ID and assign a reconciliation ``status``.

    The inputs are unioned and aggregated rather than joined, which avoids fan-out on duplicate IDs.
    """
    combined_orders = topic_orders.select(
        "order_id", "arrived_at", lit(True).alias("is_message")
    ).unionByName(
        raw_orders.select("order_id", "arrived_at", lit(False).alias("is_message"))
    )
    counts_by_order = (
        combined_orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("arrived_at").cast("date").alias("first_date"),
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("raw_rows"),
        )
    )
    message_count = col("messages")
    raw_row_count = col("raw_rows")
    status = (
        when(message_count == 0, "raw_only")
        .when(raw_row_count == 0, "not_landed")
        .when(raw_row_count < message_count, "too_few")
        .when(raw_row_count > message_count, "too_many")
        .otherwise("matched")
    )
    return counts_by_order.withColumn("status", status)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread message count and oldest unread arrival time per consumer group and partition.

    Offsets have gaps, so lag is computed by counting messages rather than subtracting offsets.
    """
    offset_blocks = summarize_offset_blocks(
        messages,
        latest_committed_offsets(commits),
        count("*").alias("messages"),
        F.max("message_offset").alias("last_offset"),
        F.min("arrived_at").alias("oldest_at"),
    )
    is_unread = col("is_unread")
    return offset_blocks.groupBy("group_id", "topic_partition", "next_offset").agg(
        F.max("last_offset").alias("last_offset"),
        sum_or_zero(when(is_unread, col("messages"))).alias("pending"),
        F.min(when(is_unread, col("oldest_at"))).alias("oldest_pending_at"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Report the number and size of offset rewinds, which cause reprocessing, per consumer group and partition.

    Commits with the same timestamp are ordered by ascending offset, as they are for the latest committed offset.
    """
    keyed_commits = commits.withColumn(
        "subscription", struct("group_id", "topic_partition")
    )
    rewind_distance = col("source") - col("target")
    return (
        count_transitions(keyed_commits, "subscription", "committed_at", "next_offset")
        .filter(rewind_distance > 0)
        .groupBy("subscription.group_id", "subscription.topic_partition")
        .agg(
            count("*").alias("rewinds"),
            F.sum(rewind_distance).alias("offsets_rewound"),
            F.max(rewind_distance).alias("longest_rewind"),
        )
    )


def topic_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, bytes, most frequent key and ``load`` relative to the average.

    A high load with a dominant key indicates skew caused by the choice of partition key rather than by traffic.
    """
    key_stats = messages.groupBy(
        "topic_partition", key_text(col("key")).alias("key")
    ).agg(
        count("*").alias("messages"), sum_or_zero(length("value")).alias("value_bytes")
    )
    top_key = F.min(
        when(col("key").isNotNull(), struct((-col("messages")).alias("rank"), "key"))
    )
    avg_message_count = (
        messages.groupBy("topic_partition").count().agg(avg("count")).scalar()
    )
    partition_stats = key_stats.groupBy("topic_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        top_key["key"].alias("top_key"),
        (-top_key["rank"] / F.sum("messages")).alias("top_key_share"),
    )
    return partition_stats.withColumn("load", col("messages") / avg_message_count)


def wire_size_savings(messages: DataFrame) -> DataFrame:
    """Compare the size in bytes of Avro-encoded orders with their JSON equivalents for each arrival date."""
    orders = decode_orders(messages.withColumn("avro_bytes", length("value")))
    sizes = orders.groupBy(col("arrived_at").cast("date").alias("arrival_date")).agg(
        count("*").alias("orders"),
        F.sum("avro_bytes").alias("avro_bytes"),
        F.sum(octet_length(order_json())).alias("json_bytes"),
    )
    return sizes.withColumn("json_to_avro", col("json_bytes") / col("avro_bytes"))


def repeated_raw_files(files: DataFrame) -> DataFrame:
    """Find groups of data files with identical content, such as those left when a sink writes a batch twice.

    File hashes are shuffled instead of file contents. The first and last paths are chosen by modification time.
    """
    sort_key = struct("modified_at", "path")
    return (
        files.withColumn("size_bytes", octet_length("content").cast("long"))
        .filter(is_data_file())
        .groupBy(sha2("content", 256).alias("sha256"), "size_bytes")
        .agg(
            count("*").alias("files"),
            F.min(sort_key)["path"].alias("first_path"),
            F.max(sort_key)["path"].alias("last_path"),
        )
        .filter(col("files") > 1)
    )
