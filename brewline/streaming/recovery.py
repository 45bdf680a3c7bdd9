"""Ingestion with a quarantine (dead-letter queue), so unreadable messages can be replayed later.

The quarantine is a journal. Each entry atomically commits its own rows and the raw files staged under its name, so
an order is always either quarantined or committed for publishing to the raw zone, never both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.clock import arrival_partitions
from brewline.functions.json_text import order_json
from brewline.operators.messages import (
    SchemaIds,
    inspect_messages,
    extract_valid_orders,
)
from brewline.schemas import INT, MESSAGE_SCHEMA, STRING, build_schema
from brewline.sources import storage
from brewline.sources.consignments import publish_staged_files, stage_lines
from brewline.sources.journal import Journal
from brewline.sources.workspace import cached, materialize
from brewline.streaming.runner import FLUSH_SECONDS, start_foreach_batch
from brewline.streaming.upsert import bind_to_checkpoint

_DEAD_LETTER = build_schema(*MESSAGE_SCHEMA, reason=STRING, schema_id=INT)


def ingest_with_quarantine(
    messages: DataFrame,
    raw: str,
    quarantine: str,
    checkpoint: str,
    seconds: float | None = FLUSH_SECONDS,
    schema_id: SchemaIds = None,
) -> StreamingQuery:
    """Write each order from the topic to the raw zone exactly once, and quarantine all other messages unchanged."""
    spark = messages.sparkSession
    storage.require_disjoint_paths(spark, raw, quarantine)
    journal = bind_to_checkpoint(Journal(spark, quarantine, _DEAD_LETTER), checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dead_letters = batch_df.filter("reason IS NOT NULL").hint("rebalance")
            entry = journal.append(
                dead_letters,
                batch_id,
                lambda name: stage_lines(_to_json_lines(batch_df), raw, name),
            )
        publish_staged_files(spark, raw, entry.name)

    return start_foreach_batch(
        inspect_messages(messages, schema_id), process_batch, checkpoint, seconds
    )


def replay_dead_letters(
    spark: SparkSession, quarantine: str, raw: str, schema_id: SchemaIds = None
) -> DataFrame:
    """Move quarantined messages that decode with the given schema ids to the raw zone. The rest stay quarantined.

    Returns each message's partition, offset, ``outcome`` and ``schema_id``, plus the order fields and ``folder`` if it
    was recovered. Ingestion must not be running. Repeating or interrupting a replay never writes duplicates.
    """
    journal = Journal(spark, quarantine, _DEAD_LETTER)
    inspected = materialize(
        inspect_messages(journal.read().select(*MESSAGE_SCHEMA.names), schema_id)
    )
    if entries := journal.entries():
        # Only a previous replay (the first entry) or the latest batch can be partially published.
        for entry in {entries[0], entries[-1]}:
            publish_staged_files(spark, raw, entry.name)
        dead_letters = inspected.filter("reason IS NOT NULL")
        replay_entry = journal.replace(
            entries,
            dead_letters,
            lambda name: stage_lines(_to_json_lines(inspected), raw, name),
        )
        publish_staged_files(spark, raw, replay_entry.name)

    recovered_order = when(
        isnull("reason"), col("order").withField("folder", _arrival_partition_path())
    )
    outcome = coalesce("reason", lit("recovered")).alias("outcome")
    return inspected.withColumn("landed", recovered_order).select(
        *MESSAGE_SCHEMA.names[:2], outcome, "schema_id", "landed.*"
    )


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the messages still in quarantine, each with its latest failure ``reason``."""
    return Journal(spark, quarantine, _DEAD_LETTER).read()


def _to_json_lines(inspected: DataFrame) -> DataFrame:
    return extract_valid_orders(inspected).select(
        order_json().alias("line"), _arrival_partition_path().alias("folder")
    )


def _arrival_partition_path() -> Column:
    partition_values = arrival_partitions(col("arrived_at"))
    return concat_ws(
        "/",
        *(concat(lit(f"{name}="), value) for name, value in partition_values.items()),
    )
