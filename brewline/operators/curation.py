"""Stateless transformations between raw, curated and served orders, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from brewline.functions.clock import (
    iso_timestamp,
    order_date,
    order_hour,
    parse_timestamp,
)
from brewline.functions.money import revenue
from brewline.operators.columns import evaluate_once, findings
from brewline.schemas import CURATED_ORDER_SCHEMA, ORDER_SCHEMA, SERVED_ORDER_SCHEMA


def with_order_time(orders: DataFrame) -> DataFrame:
    """Parse the raw ``timestamp`` into ``order_ts``, which is null if the timestamp is invalid."""
    return evaluate_once(orders, "order_ts", parse_timestamp(col("timestamp")))


def passes_quality_checks() -> Column:
    """Return the data quality predicate for orders that have ``order_ts``.

    It requires an order id, a store id, a valid timestamp and a non-negative price. Nothing else is checked, so
    empty strings, free drinks, refunds and duplicates pass.
    """
    has_keys = col("order_id").isNotNull() & col("store_id").isNotNull()
    return has_keys & (col("price") >= 0) & col("order_ts").isNotNull()


def apply_quality_filter(orders: DataFrame) -> DataFrame:
    """Add ``order_ts`` and keep the raw orders that pass the quality checks."""
    return with_order_time(orders).filter(passes_quality_checks())


def quality_rejects(orders: DataFrame) -> DataFrame:
    """Return the raw orders that fail the quality filter, unchanged, with every failed check in ``reasons``."""
    reasons = findings(
        {
            "no_order_id": col("order_id").isNull(),
            "no_store_id": col("store_id").isNull(),
            "no_price": col("price").isNull(),
            "negative_price": col("price") < 0,
            "no_timestamp": col("timestamp").isNull(),
            "bad_timestamp": col("timestamp").isNotNull() & col("order_ts").isNull(),
        }
    )
    return (
        with_order_time(orders)
        .select(*orders.columns, reasons.alias("reasons"))
        .filter(col("reasons") != "")
    )


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add a ``revenue`` column computed from quantity and price."""
    return orders.withColumn("revenue", revenue(col("quantity"), col("price")))


def select_curated_columns(orders: DataFrame) -> DataFrame:
    """Derive and select the eleven curated columns from orders that have ``order_ts``."""
    order_ts = col("order_ts")
    derived = {
        "timestamp": order_ts,
        "order_date": order_date(order_ts),
        "order_hour": order_hour(order_ts),
    }
    return with_revenue(orders).withColumns(derived).select(*CURATED_ORDER_SCHEMA.names)


def curate_orders(orders: DataFrame) -> DataFrame:
    """Curate raw orders: parse the timestamp, apply the quality filter, and derive revenue, date and hour."""
    return select_curated_columns(apply_quality_filter(orders))


def select_serving_columns(orders: DataFrame) -> DataFrame:
    """Select the nine serving columns by name and cast them. A curated ``timestamp`` is renamed to ``order_ts``."""
    if "order_ts" not in orders.columns:
        orders = orders.withColumnRenamed("timestamp", "order_ts")
    return orders.select(
        *(col(field.name).cast(field.dataType) for field in SERVED_ORDER_SCHEMA)
    )


def select_wire_columns(served: DataFrame) -> DataFrame:
    """Convert served orders to the eight-field wire format that producers write, so they can be replayed."""
    return served.withColumn("timestamp", iso_timestamp(col("order_ts"))).select(
        *ORDER_SCHEMA.names
    )
