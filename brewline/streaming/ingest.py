"""Streaming order ingestion from the topic to a sink or the raw zone, and from the raw zone to the curated zone.

Spark's file sink logs the files of each batch, so every row is read back exactly once, even across restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.clock import ARRIVAL_PARTITIONS
from brewline.operators.curation import curate_orders
from brewline.operators.evolution import SchemaVersions, require_compatible
from brewline.operators.messages import (
    inspect_messages,
    inspect_versioned_messages,
    extract_valid_orders,
)
from brewline.operators.records import parse_files
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS
from brewline.sources.raw_zone import JSON_WRITE_OPTIONS, with_arrival_partitions
from brewline.streaming.runner import FLUSH_SECONDS, start, with_counters


def tail_orders(
    messages: DataFrame,
    checkpoint: str,
    seconds: float | None = 1,
    sink: str = "console",
    **sink_options: str
) -> StreamingQuery:
    """Stream each order from the topic, with its partition, offset and key, to any Spark sink.

    The console sink prints the whole batch from the driver, so cap the source's batch size with ``get_small_batch_limit``.
    """
    if sink == "console":
        sink_options = {"truncate": "false", "numRows": str(2**31 - 1), **sink_options}
    orders = _extract_orders_with_counters(inspect_messages(messages)).drop(
        "arrived_at"
    )
    return start(
        orders.writeStream.format(sink).options(**sink_options), checkpoint, seconds
    )


def consume_versioned_orders(
    messages: DataFrame,
    versions: SchemaVersions,
    reader_schema_id: int,
    path: str,
    checkpoint: str,
    seconds: float | None = 1,
) -> StreamingQuery:
    """Stream orders with mixed schema versions to Parquet, resolved to the schema given by ``reader_schema_id``.

    Each row also includes its ``writer_schema`` and the original ``message``.
    """
    require_compatible(versions)
    inspected = inspect_versioned_messages(
        messages, versions, versions[reader_schema_id]
    )
    orders = _extract_orders_with_counters(
        inspected.withColumns(
            {"writer_schema": col("schema_id"), "message": col("value")}
        )
    )
    return start(
        orders.writeStream.format("parquet").option("path", path), checkpoint, seconds
    )


def ingest_stream(
    messages: DataFrame,
    raw_path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Write orders from the topic to the raw zone as JSON Lines, partitioned by arrival hour.

    Event time is ignored, so late orders are never dropped. A batch spans few hourly partitions and needs no shuffle.
    """
    orders = with_arrival_partitions(
        _extract_orders_with_counters(inspect_messages(messages)), col("arrived_at")
    )
    writer = orders.writeStream.format("json").partitionBy(*ARRIVAL_PARTITIONS)
    return start(
        writer.options(path=raw_path, **JSON_WRITE_OPTIONS), checkpoint, seconds
    )


def stream_curate_orders(
    files: DataFrame,
    curated_path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Append valid orders from each new raw file to the curated zone. The result matches a batch rebuild."""
    records = with_counters(
        parse_files(files), records=count("*"), corrupt=count_if("is_corrupt")
    )
    writer = (
        curate_orders(records)
        .hint("rebalance", *HOURLY_PARTITION_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy(*HOURLY_PARTITION_COLUMNS)
    )
    return start(writer.option("path", curated_path), checkpoint, seconds)


def _extract_orders_with_counters(inspected: DataFrame) -> DataFrame:
    """Extract orders from a stream of inspected messages. Empty and unreadable messages are counted and skipped."""
    reason = col("reason")
    observed = with_counters(
        inspected,
        orders=count_if(reason.isNull()),
        empty=count_if(reason == "empty"),
        unreadable=count_if(reason != "empty"),
    )
    return extract_valid_orders(observed)
