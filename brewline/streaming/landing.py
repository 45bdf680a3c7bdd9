"""Monitor per-order ingestion latency from the topic to the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.clock import SECONDS_PER_MINUTE, seconds_between
from brewline.operators.joins import as_of_join
from brewline.operators.messages import decode_orders
from brewline.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from brewline.sources.journal import Journal
from brewline.streaming.runner import FLUSH_SECONDS
from brewline.streaming.upsert import start_incremental_aggregation

LANDING_DEADLINE_SECONDS = 10 * SECONDS_PER_MINUTE

# Each row is either a sent event from the topic or a landed event from the raw zone.
_LANDING_EVENTS_SCHEMA = build_schema(
    topic_partition=LONG,
    message_offset=LONG,
    order_id=STRING,
    sent_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
)


def stream_landing_delays(
    messages: DataFrame,
    raw_orders: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Record each order's sent and landed events in a journal.

    A stream-stream join would drop rows behind its watermark and delay output for the newest messages. Events are
    joined at read time instead, so either stream can lag the other by any amount.
    """
    sent = decode_orders(messages).select(
        *_LANDING_EVENTS_SCHEMA.names[:3], col("arrived_at").alias("sent_at")
    )
    landed = raw_orders.select(
        "order_id", col("arrived_at").alias("landed_at")
    ).dropna()
    events = sent.unionByName(landed, allowMissingColumns=True)
    journal = Journal(messages.sparkSession, path, _LANDING_EVENTS_SCHEMA)
    return start_incremental_aggregation(
        events, journal, _rebalance, _rebalance, checkpoint, seconds
    )


def read_landing_delays(
    spark: SparkSession, path: str, since: str = "0001-01-01"
) -> DataFrame:
    """Return ``landed_at`` and ``delay_seconds`` per order message; both are null unless it landed within the deadline.

    The ``since`` filter is pushed down to the scan, so monitoring the last hour reads only that hour's data.
    """
    events = Journal(spark, path, _LANDING_EVENTS_SCHEMA).read()
    start_ts = lit(since).cast(TIMESTAMP_NTZ)
    sent = events.filter(col("sent_at") >= start_ts).drop("landed_at")
    landed = events.filter(col("landed_at") >= start_ts).select("order_id", "landed_at")
    joined = as_of_join(
        sent,
        landed,
        ["order_id"],
        "sent_at",
        "landed_at",
        LANDING_DEADLINE_SECONDS,
        forward=True,
    )
    delay = seconds_between(col("sent_at"), col("landed_at")).alias("delay_seconds")
    return joined.select(
        "topic_partition", "message_offset", "order_id", "landed_at", delay
    )


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")
