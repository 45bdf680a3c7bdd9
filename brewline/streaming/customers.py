"""Incrementally maintain per-customer running totals and order sessions from a stream of raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.clock import SECONDS_PER_MINUTE
from brewline.functions.keys import has_customer
from brewline.functions.money import money_sum, sum_or_zero
from brewline.operators.curation import apply_quality_filter, with_revenue
from brewline.operators.sequences import merge_sessions, build_partial_sessions
from brewline.reports.sales import total_revenue
from brewline.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from brewline.sources.journal import Journal
from brewline.streaming.runner import FLUSH_SECONDS
from brewline.streaming.upsert import (
    BEFORE_FIRST_BATCH,
    bind_to_checkpoint,
    aggregate_by,
    start_incremental_aggregation,
)

SESSION_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

_TOTALS_SCHEMA = build_schema(
    customer_id=STRING, orders=LONG, total_revenue=DOUBLE, last_order_ts=TIMESTAMP_NTZ
)
_SESSIONS_SCHEMA = build_schema(
    customer_id=STRING,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    orders=LONG,
    cups=LONG,
)


def stream_upsert_customer_totals(
    raw_orders: DataFrame,
    history: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Start a query that maintains each customer's order count, revenue and last order time.

    The served orders in ``history`` seed the totals and are read only on the first run.
    """
    journal = bind_to_checkpoint(
        Journal(raw_orders.sparkSession, path, _TOTALS_SCHEMA), checkpoint
    )
    journal.append(_aggregate_customer_totals(history), BEFORE_FIRST_BATCH)
    return start_incremental_aggregation(
        with_revenue(apply_quality_filter(raw_orders)),
        journal,
        _aggregate_customer_totals,
        _merge_customer_totals,
        checkpoint,
        seconds,
    )


def read_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return the current totals, one row per customer."""
    return _merge_customer_totals(Journal(spark, path, _TOTALS_SCHEMA).read())


def stream_customer_sessions(
    raw_orders: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Start a query that sessionizes orders by customer. Arbitrarily late orders can extend or merge sessions."""
    aggregations = {"orders": count("*"), "cups": sum_or_zero(col("quantity"))}
    return start_incremental_aggregation(
        apply_quality_filter(raw_orders)
        .filter(has_customer())
        .select("customer_id", "order_ts", "quantity"),
        Journal(raw_orders.sparkSession, path, _SESSIONS_SCHEMA),
        lambda batch_df: build_partial_sessions(
            batch_df, ["customer_id"], "order_ts", SESSION_GAP_SECONDS, aggregations
        ),
        _merge_customer_sessions,
        checkpoint,
        seconds,
    )


def read_customer_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Return the current sessions, including those still open."""
    return _merge_customer_sessions(Journal(spark, path, _SESSIONS_SCHEMA).read())


def _aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    by_customer = orders.filter(has_customer()).groupBy("customer_id")
    return by_customer.agg(
        count("*").alias("orders"),
        total_revenue(),
        F.max("order_ts").alias("last_order_ts"),
    )


def _merge_customer_totals(totals: DataFrame) -> DataFrame:
    return aggregate_by(
        ["customer_id"],
        {"orders": F.sum, "total_revenue": money_sum, "last_order_ts": F.max},
    )(totals)


def _merge_customer_sessions(spans: DataFrame) -> DataFrame:
    return merge_sessions(spans, ["customer_id"], SESSION_GAP_SECONDS).drop(
        "session_number"
    )
