"""Deduplication and upserts for retried, replayed and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from brewline.operators.curation import apply_quality_filter, with_revenue
from brewline.operators.joins import prepare_lookup_table
from brewline.schemas import SERVED_ORDER_SCHEMA
from brewline.sources.workspace import materialize

# Keep the latest record by arrival time. The other columns break ties, so the result is independent of row order.
_PRECEDENCE_COLUMNS = (
    "arrived_at",
    "order_ts",
    "quantity",
    "price",
    "store_id",
    "system",
    "drink",
    "customer_id",
)


def deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Apply the quality filter and return the latest record per order id, with the record count in ``copies``.

    This uses an aggregate rather than a window, so duplicates of a hot key are combined before the shuffle.
    """
    latest = (
        apply_quality_filter(raw_orders)
        .groupBy("order_id")
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("current"),
            count("*").alias("copies"),
        )
        .select("order_id", "current.*", "copies")
    )
    return with_revenue(latest).select(*SERVED_ORDER_SCHEMA.names, "copies")


def find_superseded_orders(served: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the served rows whose order id appears in ``updates``."""
    return served.join(
        prepare_lookup_table(updates.select("order_id")), "order_id", "left_semi"
    )


def merge_orders(
    served: DataFrame, updates: DataFrame, superseded: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates``, which must have one row per order id, into the served orders.

    An update replaces all served rows with its id. ``action`` is ``replaced``, ``inserted`` or ``kept``.
    Full rows are not shuffled as long as the matching ids fit in a broadcast. Callers that have already materialized
    ``updates`` and run ``find_superseded_orders`` can pass its result as ``superseded`` to skip both steps.
    """
    served = served.select(*SERVED_ORDER_SCHEMA.names)
    updates = updates.select(*SERVED_ORDER_SCHEMA.names)
    if superseded is None:
        updates = materialize(updates)
        superseded = find_superseded_orders(served, updates)
    matched_ids = prepare_lookup_table(
        superseded.select(col("order_id").alias("known_id")).distinct()
    )
    ids_match = col("order_id") == col("known_id")
    unchanged = served.join(matched_ids, ids_match, "left_anti").withColumn(
        "action", lit("kept")
    )
    action = when(col("known_id").isNull(), "inserted").otherwise("replaced")
    return unchanged.unionByName(
        updates.join(matched_ids, ids_match, "left")
        .withColumn("action", action)
        .drop("known_id")
    )
