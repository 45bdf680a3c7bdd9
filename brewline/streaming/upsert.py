"""Merge-on-read result tables updated incrementally from a stream.

These jobs accept arbitrarily late orders, so a watermark cannot bound their state. Instead, each batch is aggregated
independently and appended to a journal, whose entries are merged on read. The cost of a batch depends on its own size,
not the table's. Executors keep no state between batches, so an executor failure loses no data.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from brewline.sources import storage
from brewline.sources.journal import Journal, DataFrameTransform
from brewline.streaming.runner import start_foreach_batch

# Sentinel batch id for a journal's initial state, which precedes the stream's first batch.
BEFORE_FIRST_BATCH = -1


def bind_to_checkpoint(journal: Journal, checkpoint: str) -> Journal:
    """Bind a journal to its stream's checkpoint, since entries are numbered by that checkpoint's batch ids.

    Raises ``ValueError`` if the journal was populated under a different checkpoint.
    """
    spark = journal.spark
    marker_path = f"{checkpoint}/attached"
    if not storage.exists(spark, marker_path):
        if storage.list_children(spark, journal.path):
            raise ValueError(
                f"{journal.path} is not empty and does not belong to the checkpoint {checkpoint}"
            )
        storage.touch(spark, marker_path)
    return journal


def aggregate_by(
    keys: Sequence[str], measures: Mapping[str, Callable[[Column], Column]]
) -> DataFrameTransform:
    """Return a transform that groups by ``keys`` and applies each measure's aggregate function."""
    agg_exprs = [agg_func(col(name)).alias(name) for name, agg_func in measures.items()]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


def start_incremental_aggregation(
    stream: DataFrame,
    journal: Journal,
    aggregate_batch: DataFrameTransform,
    merge: DataFrameTransform,
    checkpoint: str,
    seconds: float | None,
) -> StreamingQuery:
    """Start a query that appends each batch's aggregates to a journal and periodically compacts recent entries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.append(aggregate_batch(batch_df), batch_id)
        journal.compact(merge)

    bind_to_checkpoint(journal, checkpoint)
    return start_foreach_batch(stream, process_batch, checkpoint, seconds)
