"""Producer jobs that validate submitted orders and publish them to the topic."""

import logging
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from brewline.operators.contract import (
    check_submissions,
    enforce_contract,
    split_by_validity,
)
from brewline.operators.evolution import (
    SchemaVersions,
    require_compatible,
    with_optional_fields,
)
from brewline.operators.messages import encode_orders, resolve_schema_ids
from brewline.schemas import ORDER_SCHEMA
from brewline.sources.findings import add_to_quarantine
from brewline.sources.topic import create_topic_writer
from brewline.sources.workspace import cached
from brewline.streaming.runner import monitor_queries, start, with_counters

log = logging.getLogger(__name__)


def validate_submissions(submissions: DataFrame, valid_path: str, rejects: str) -> None:
    """Append valid orders to ``valid_path`` and rejected submissions, with their reasons, to ``rejects``."""
    with _quarantine_rejects(submissions, rejects) as (valid_df, _):
        valid_df.write.mode("append").parquet(valid_path)


def publish_orders(
    submissions: DataFrame,
    target: str,
    rejects: str,
    key: str = "order_id",
    checkpoint: str | None = None,
    trigger_seconds: float | None = None,
    stop_event: threading.Event | None = None,
    schema_id: int | None = None,
    versions: SchemaVersions | None = None,
) -> Counter:
    """Publish valid submissions as keyed Avro messages and quarantine the rest with their rejection reasons.

    Returns the ``delivered`` and ``rejected`` counts. Streaming input requires a checkpoint directory. It runs until
    all available data is processed or, with ``trigger_seconds``, at that interval until ``stop_event`` is set.
    Keying by ``store_id`` preserves per-store ordering, but a high-volume store creates a hot topic partition.
    Task retries may write duplicate orders to Kafka, which ``stream_deduplicate_orders`` removes.

    With ``versions``, orders are encoded with the schema version identified by ``schema_id``. Raises ``ValueError``
    before anything is published if any versions are incompatible.
    """
    schema_id, *_ = resolve_schema_ids(submissions.sparkSession, schema_id)
    versions = versions or {schema_id: ORDER_SCHEMA}
    require_compatible(versions)
    submissions = with_optional_fields(submissions, versions[schema_id])
    encode = partial(
        encode_orders, key=key, schema_id=schema_id, schema=versions[schema_id]
    )
    if not submissions.isStreaming:
        with _quarantine_rejects(submissions, rejects) as (valid_df, counts):
            create_topic_writer(encode(valid_df), target).save()
    elif checkpoint is None:
        raise ValueError("Publishing a stream needs a checkpoint folder")
    else:
        valid_df, rejected_df = enforce_contract(submissions)
        topic_writer = create_topic_writer(
            encode(with_counters(valid_df, delivered=count("*"))), target
        )
        rejects_writer = (
            with_counters(rejected_df, rejected=count("*"))
            .writeStream.format("parquet")
            .option("path", rejects)
        )
        counts = monitor_queries(
            start(topic_writer, f"{checkpoint}/topic", trigger_seconds),
            start(rejects_writer, f"{checkpoint}/rejects", trigger_seconds),
            stop=stop_event,
        )
    log.info(
        "Delivered %d orders and rejected %d submissions",
        counts["delivered"],
        counts["rejected"],
    )
    return counts


@contextmanager
def _quarantine_rejects(
    submissions: DataFrame, rejects: str
) -> Iterator[tuple[DataFrame, Counter]]:
    """Quarantine rejected submissions, then yield the valid orders and both counts. The JSON is parsed only once."""
    is_valid = col("is_valid")
    with cached(
        check_submissions(submissions).withColumn(
            "payload", when(~is_valid, col("payload"))
        )
    ) as checked_df:
        counts = checked_df.agg(
            count_if(is_valid).alias("delivered"), count_if(~is_valid).alias("rejected")
        ).first()
        valid_df, rejected_df = split_by_validity(checked_df)
        add_to_quarantine(rejected_df, rejects)
        yield valid_df, Counter(counts.asDict())
