"""Audit jobs that save rejected records and delivery errors for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from brewline.operators.curation import quality_rejects
from brewline.operators.messages import dead_letters, decode_orders
from brewline.reports.health import reconcile_order_deliveries
from brewline.sources.findings import add_to_quarantine, save_run_findings
from brewline.sources.workspace import materialize

DELIVERY_ERROR_STATUSES = ("not_landed", "too_few", "too_many")


def quarantine_dead_letters(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine messages that contain no order, with their original key and value. Return the quarantine table."""
    return add_to_quarantine(dead_letters(messages), quarantine_path)


def quarantine_quality_rejects(
    raw_orders: DataFrame, quarantine_path: str
) -> DataFrame:
    """Quarantine raw orders that fail quality checks, with their rejection reasons. Return the quarantine table."""
    return add_to_quarantine(quality_rejects(raw_orders), quarantine_path)


def reconcile_topic_to_raw(
    messages: DataFrame, raw_orders: DataFrame, errors_path: str
) -> DataFrame:
    """Save the order IDs with missing or excess raw rows, and return the totals by date and status."""
    # Only IDs with errors keep their own row, so a single pass produces a small table that serves both outputs.
    error_id = when(
        col("status").isin(*DELIVERY_ERROR_STATUSES), col("order_id")
    ).alias("order_id")
    count_aggs = [
        F.sum("messages").alias("messages"),
        F.sum("raw_rows").alias("raw_rows"),
    ]
    deliveries = materialize(
        reconcile_order_deliveries(decode_orders(messages), raw_orders)
        .groupBy(error_id, "first_date", "status")
        .agg(count("*").alias("order_ids"), *count_aggs)
    )
    save_run_findings(
        deliveries.filter(col("order_id").isNotNull()).drop("order_ids"), errors_path
    )
    return deliveries.groupBy("first_date", "status").agg(
        F.sum("order_ids").alias("order_ids"), *count_aggs
    )
