"""Order topic I/O, backed by Kafka at ``kafka://<brokers>/<topic>`` or by a Parquet folder that emulates it.

Both expose the same schema, so jobs are independent of the backend. Kafka requires Spark's Kafka connector package.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from brewline.functions.clock import to_utc_timestamp_ntz
from brewline.schemas import MESSAGE_SCHEMA

_KAFKA_SCHEME = "kafka://"


def build_kafka_options(uri: str, topic_option: str) -> dict[str, str]:
    """The connector options for an address. Its query string may carry more, as ``?kafka.security.protocol=SSL``."""
    parts = urlsplit(uri)
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<brokers>/<topic>, got {uri}")
    return {
        "kafka.bootstrap.servers": parts.netloc,
        topic_option: topic,
        **dict(parse_qsl(parts.query)),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("message_offset"),
        to_utc_timestamp_ntz(col("timestamp")).alias("arrived_at"),
        "key",
        "value",
    )


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read all messages currently in the topic as a batch DataFrame."""
    if source.startswith(_KAFKA_SCHEME):
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**build_kafka_options(source, "subscribe"))
            .load()
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source)


def read_order_stream(
    spark: SparkSession, source: str, max_per_batch: int | None = None
) -> DataFrame:
    """Subscribe to the topic, starting from the earliest offsets on the first run.

    ``max_per_batch`` limits the messages (Kafka) or files (folder) per micro-batch; later batches read the rest.
    """
    if source.startswith(_KAFKA_SCHEME):
        rate_limit = (
            {} if max_per_batch is None else {"maxOffsetsPerTrigger": max_per_batch}
        )
        options = {
            "startingOffsets": "earliest",
            **rate_limit,
            **build_kafka_options(source, "subscribe"),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    rate_limit = {} if max_per_batch is None else {"maxFilesPerTrigger": max_per_batch}
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**rate_limit).parquet(source)


def get_small_batch_limit(source: str) -> int:
    """Return a ``max_per_batch`` suitable for a consumer that handles each batch in a single process."""
    return 1000 if source.startswith(_KAFKA_SCHEME) else 1


def create_topic_writer(
    messages: DataFrame, target: str
) -> DataFrameWriter | DataStreamWriter:
    """Create a batch or streaming writer that appends ``key`` and ``value`` rows to the topic.

    The folder backend records the arrival time like a broker, but does not assign partitions or offsets.
    """
    if target.startswith(_KAFKA_SCHEME):
        sink_format = "kafka"
        options = build_kafka_options(target, "topic")
    else:
        sink_format, options = "parquet", {"path": target}
        messages = messages.withColumn(
            "arrived_at", to_utc_timestamp_ntz(current_timestamp())
        )
    writer = (
        messages.writeStream if messages.isStreaming else messages.write.mode("append")
    )
    return writer.format(sink_format).options(**options)
