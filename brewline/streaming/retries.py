"""Deduplicate producer retries in the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sha2, unhex, xxhash64
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.json_text import order_json
from brewline.operators.messages import decode_orders
from brewline.schemas import ORDER_SCHEMA
from brewline.streaming.runner import FLUSH_SECONDS, start

# Deduplicate within salt buckets first, so a heavily retried order cannot skew a single task.
_NUM_SALT_BUCKETS = 64


def stream_deduplicate_orders(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
) -> StreamingQuery:
    """Append each distinct order from the topic to ``path`` once, no matter how late a retry arrives.

    The state store holds a digest of every order, and each batch looks up only its own keys. The state never expires,
    so it should use the RocksDB provider, which ``get_spark_session`` configures.
    """
    digest = unhex(sha2(order_json(), 224)).alias("digest")
    salt = pmod(
        xxhash64("topic_partition", "message_offset", "arrived_at"),
        lit(_NUM_SALT_BUCKETS),
    ).alias("salt")
    partially_deduplicated = (
        decode_orders(messages)
        .select(*ORDER_SCHEMA.names, digest, salt)
        .dropDuplicates(["digest", "salt"])
    )
    deduplicated = partially_deduplicated.dropDuplicates(["digest"]).select(
        *ORDER_SCHEMA.names
    )
    return start(
        deduplicated.writeStream.format("parquet").option("path", path),
        checkpoint,
        seconds,
    )


def read_distinct_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated orders written so far."""
    return spark.read.schema(ORDER_SCHEMA).parquet(path)
