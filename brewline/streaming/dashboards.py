"""Streaming time-window aggregations for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brewline.functions.clock import (
    HOUR,
    SECONDS_PER_MINUTE,
    interval,
    time_bucket_start,
)
from brewline.functions.money import money_sum, sum_or_zero
from brewline.operators.curation import apply_quality_filter, with_revenue
from brewline.operators.messages import decode_orders, inspect_messages
from brewline.reports.sales import order_totals
from brewline.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from brewline.sources.journal import Journal, DataFrameTransform
from brewline.streaming.runner import FLUSH_SECONDS
from brewline.streaming.upsert import aggregate_by, start_incremental_aggregation

# Each table starts with its time bucket. The columns after the grouping keys are additive measures.
MESSAGE_METRICS_SCHEMA = build_schema(
    flush_minute=TIMESTAMP_NTZ,
    messages=LONG,
    orders=LONG,
    empty_messages=LONG,
    bad_messages=LONG,
    value_bytes=LONG,
)
HOURLY_STORE_REVENUE_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, store_id=STRING, orders=LONG, total_revenue=DOUBLE
)
DRINK_DEMAND_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, drink=STRING, orders=LONG, cups=LONG
)

STALE_AFTER_SECONDS = HOUR


def message_metrics(messages: DataFrame) -> DataFrame:
    """Count messages, orders, failures and bytes per arrival minute."""
    reason = col("reason")
    return (
        inspect_messages(messages)
        .groupBy(
            time_bucket_start(col("arrived_at"), SECONDS_PER_MINUTE).alias(
                "flush_minute"
            )
        )
        .agg(
            count("*").alias("messages"),
            count_if(reason.isNull()).alias("orders"),
            count_if(reason == "empty").alias("empty_messages"),
            count_if(reason != "empty").alias("bad_messages"),
            sum_or_zero(length("value")).alias("value_bytes"),
        )
    )


def hourly_store_revenue(messages: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by store and event-time hour."""
    orders = with_revenue(apply_quality_filter(decode_orders(messages)))
    hourly_orders = orders.withColumn(
        "hour_start", time_bucket_start(col("order_ts"), HOUR)
    )
    return order_totals(hourly_orders, ["hour_start", "store_id"])


def sliding_drink_demand(raw_orders: DataFrame) -> DataFrame:
    """Aggregate sales per drink over one-hour windows that slide every 15 minutes.

    Orders whose arrival and event times differ by more than an hour are excluded as stale uploads that do not reflect
    current demand. Pre-aggregating into 15-minute buckets avoids expanding every order into four windows.
    """
    is_fresh = F.abs(col("arrived_at") - col("order_ts")) <= interval(
        STALE_AFTER_SECONDS
    )
    quarter_hour_totals = (
        apply_quality_filter(raw_orders)
        .filter(col("drink").isNotNull() & (col("quantity") > 0) & is_fresh)
        .groupBy(
            time_bucket_start(col("order_ts"), 15 * SECONDS_PER_MINUTE).alias(
                "quarter"
            ),
            "drink",
        )
        .agg(count("*").alias("orders"), F.sum("quantity").alias("cups"))
    )
    window_start = window("quarter", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    return quarter_hour_totals.groupBy(window_start, "drink").agg(
        F.sum("orders").alias("orders"), F.sum("cups").alias("cups")
    )


def batch_metrics(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Incrementally update a ``message_metrics`` table from the topic."""
    return _start_incremental_sums(
        messages, message_metrics, MESSAGE_METRICS_SCHEMA, path, checkpoint, seconds
    )


def stream_hourly_store_revenue(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Incrementally update an ``hourly_store_revenue`` table from the topic. Late orders update their event-time hour."""
    return _start_incremental_sums(
        messages,
        hourly_store_revenue,
        HOURLY_STORE_REVENUE_SCHEMA,
        path,
        checkpoint,
        seconds,
    )


def stream_sliding_drink_demand(
    raw_orders: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Incrementally update a ``sliding_drink_demand`` table from a stream of raw orders."""
    return _start_incremental_sums(
        raw_orders, sliding_drink_demand, DRINK_DEMAND_SCHEMA, path, checkpoint, seconds
    )


def read_dashboard(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dashboard table, merging its partial aggregates into current totals."""
    return _merge_sums(Journal(spark, path, schema).read())


def _start_incremental_sums(
    stream: DataFrame,
    aggregate_batch: DataFrameTransform,
    schema: StructType,
    path: str,
    checkpoint: str,
    seconds: float | None,
) -> StreamingQuery:
    return start_incremental_aggregation(
        stream,
        Journal(stream.sparkSession, path, schema),
        aggregate_batch,
        _merge_sums,
        checkpoint,
        seconds,
    )


def _merge_sums(rows: DataFrame) -> DataFrame:
    sum_funcs_by_type = {LONG: F.sum, DOUBLE: money_sum}
    measures = {
        field.name: sum_funcs_by_type[field.dataType]
        for field in rows.schema
        if field.dataType in sum_funcs_by_type
    }
    return aggregate_by(
        [name for name in rows.columns if name not in measures], measures
    )(rows)
