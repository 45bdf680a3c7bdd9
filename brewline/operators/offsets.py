"""Committed offsets and unread messages per consumer group and topic partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, shiftright, struct

from brewline.operators.joins import prepare_lookup_table

# Offsets are aggregated in blocks of 2**16. They are unique within a partition, so no block can become a hot key.
BLOCK_BITS = 16
_SUBSCRIBER_TILES = 16


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per consumer group and partition, even if it is a rewind."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_id", "topic_partition").agg(
        latest["next_offset"].alias("next_offset")
    )


def summarize_offset_blocks(
    messages: DataFrame,
    committed_offsets: DataFrame,
    *measures: Column,
    block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute partial message aggregates per consumer group, flagged with ``is_unread``, for the caller to combine.

    A group's unread aggregates cover exactly the messages at or after its committed offset, or the whole
    partition if it has no commit. To avoid fanning out every message to every group, messages are pre-aggregated
    into offset blocks, and only the block containing a committed offset is rescanned at message level.
    """
    messages = messages.withColumn("block", shiftright("message_offset", block_bits))
    blocks = messages.groupBy("topic_partition", "block").agg(*measures)
    group_offsets = prepare_lookup_table(
        _expand_subscriptions(committed_offsets, messages)
        .join(committed_offsets, ["group_id", "topic_partition"], "left")
        .withColumn("open_block", shiftright("next_offset", block_bits))
    )

    is_unread = col("next_offset").isNull() | (col("block") > col("open_block"))
    full_blocks = (
        blocks.join(group_offsets, "topic_partition")
        .withColumn("is_unread", is_unread)
        .drop("block", "open_block")
    )
    partial_blocks = (
        messages.withColumnRenamed("block", "open_block")
        .join(group_offsets, ["topic_partition", "open_block"])
        .filter(col("message_offset") >= col("next_offset"))
        .groupBy("group_id", "topic_partition", "next_offset")
        .agg(*measures)
    )
    return full_blocks.unionByName(partial_blocks.withColumn("is_unread", lit(True)))


def _expand_subscriptions(
    committed_offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Cross join consumer groups with partitions, salting to spread rows across tasks without a broadcast."""
    consumer_groups = committed_offsets.select("group_id").distinct()
    partitions = messages.select("topic_partition").distinct()
    salt = pmod(F.hash("group_id"), lit(_SUBSCRIBER_TILES))
    all_salts = explode(sequence(lit(0), lit(_SUBSCRIBER_TILES - 1)))
    return (
        consumer_groups.withColumn("tile", salt)
        .join(partitions.withColumn("tile", all_salts), "tile")
        .drop("tile")
    )
