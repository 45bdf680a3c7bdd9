"""Deliver orders to the topic's subscribers, resuming each from its committed offsets.

As with a consumer group, each subscriber tracks its own progress, using a separate streaming query and checkpoint.
Subscribers cannot block each other, and a new one starts from the earliest offset without affecting the rest. Each
subscriber's directory has two journals: ``orders`` for delivered orders and ``receipts`` for consumed offsets.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brewline.functions.clock import to_utc_timestamp_ntz
from brewline.functions.keys import folder_key
from brewline.operators.messages import (
    SchemaIds,
    inspect_messages,
    extract_valid_orders,
)
from brewline.operators.offsets import latest_committed_offsets
from brewline.schemas import LONG, ORDER_SCHEMA, STRING, TIMESTAMP_NTZ, build_schema
from brewline.sources import storage
from brewline.sources.journal import Journal, read_journals
from brewline.sources.workspace import cached
from brewline.streaming.runner import FLUSH_SECONDS, start_foreach_batch
from brewline.streaming.upsert import (
    BEFORE_FIRST_BATCH,
    bind_to_checkpoint,
    aggregate_by,
)

_OFFSETS_SCHEMA = build_schema(topic_partition=LONG, next_offset=LONG)
_DELIVERIES_SCHEMA = build_schema(
    *build_schema(group_id=STRING, topic_partition=LONG, message_offset=LONG),
    *ORDER_SCHEMA,
)
_RECEIPTS_SCHEMA = build_schema(
    group_id=STRING,
    topic_partition=LONG,
    messages=LONG,
    orders=LONG,
    first_offset=LONG,
    last_offset=LONG,
    saved_at=TIMESTAMP_NTZ,
)


def resume_subscription(
    messages: DataFrame,
    commits: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
    joining: Iterable[str] = (),
    schema_id: SchemaIds = None,
) -> list[StreamingQuery]:
    """Stream unconsumed orders to each subscriber in the commit log and to the new subscribers in ``joining``.

    A subscriber starts at its committed offset in each partition, or at the earliest offset if it has none. Earlier
    messages are not decoded. Starting offsets are persisted on the first run, so later commits cannot cause a
    restart to skip or redeliver a message.
    """
    spark = messages.sparkSession
    new_groups = spark.range(1).select(
        explode(lit(list(joining)).cast("array<string>"))
    )
    groups = commits.select("group_id").union(new_groups).distinct()
    queries = []
    for group_id, group_dir in groups.select(
        "group_id", concat(lit("group-"), folder_key(col("group_id")))
    ).collect():
        starting_offsets = Journal(
            spark, f"{checkpoint}/{group_dir}/start", _OFFSETS_SCHEMA
        )
        starting_offsets.append(
            latest_committed_offsets(commits.filter(col("group_id") == group_id)),
            BEFORE_FIRST_BATCH,
        )
        # The broadcast side has one row for each partition of the topic.
        messages_with_offsets = messages.join(
            broadcast(starting_offsets.read()), "topic_partition", "left"
        )
        unconsumed = inspect_messages(
            messages_with_offsets.filter(
                "next_offset IS NULL OR message_offset >= next_offset"
            ),
            schema_id,
        )
        queries.append(
            _start_subscriber(
                group_id,
                unconsumed,
                f"{path}/{group_dir}",
                f"{checkpoint}/{group_dir}",
                seconds,
            )
        )
    return queries


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Return the orders delivered to each subscriber, with their topic partition and offset."""
    return _read_subscriber_journals(spark, path, "orders", _DELIVERIES_SCHEMA)


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Return the message count, order count and consumed offset range per subscriber and partition."""
    return _merge_receipts(
        _read_subscriber_journals(spark, path, "receipts", _RECEIPTS_SCHEMA)
    ).drop("saved_at")


def read_new_commits(spark: SparkSession, path: str) -> DataFrame:
    """Return each subscriber's latest saved offsets as commit log rows."""
    receipts = _merge_receipts(
        _read_subscriber_journals(spark, path, "receipts", _RECEIPTS_SCHEMA)
    )
    next_offset = (col("last_offset") + 1).alias("next_offset")
    return receipts.select(
        "group_id",
        "topic_partition",
        next_offset,
        col("saved_at").alias("committed_at"),
    )


def _start_subscriber(
    group_id: str,
    inspected: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None,
) -> StreamingQuery:
    orders_journal = bind_to_checkpoint(
        Journal(inspected.sparkSession, f"{path}/orders", _DELIVERIES_SCHEMA),
        checkpoint,
    )
    receipts_journal = Journal(
        inspected.sparkSession, f"{path}/receipts", _RECEIPTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            orders_journal.append(extract_valid_orders(batch_df), batch_id)
            batch_receipts = batch_df.groupBy("group_id", "topic_partition").agg(
                count("*").alias("messages"),
                count_if(isnull("reason")).alias("orders"),
                F.min("message_offset").alias("first_offset"),
                F.max("message_offset").alias("last_offset"),
            )
            receipts_journal.append(
                batch_receipts.withColumn(
                    "saved_at", to_utc_timestamp_ntz(current_timestamp())
                ),
                batch_id,
            )
        receipts_journal.compact(_merge_receipts)

    return start_foreach_batch(
        inspected.drop("value").withColumn("group_id", lit(group_id)),
        process_batch,
        checkpoint,
        seconds,
    )


def _merge_receipts(receipts: DataFrame) -> DataFrame:
    measures = {
        "messages": F.sum,
        "orders": F.sum,
        "first_offset": F.min,
        "last_offset": F.max,
        "saved_at": F.max,
    }
    return aggregate_by(["group_id", "topic_partition"], measures)(receipts)


def _read_subscriber_journals(
    spark: SparkSession, path: str, journal_name: str, schema: StructType
) -> DataFrame:
    journals = (
        Journal(spark, f"{path}/{group_dir}/{journal_name}", schema)
        for group_dir in storage.list_children(spark, path)
    )
    return read_journals(spark, journals, schema)
