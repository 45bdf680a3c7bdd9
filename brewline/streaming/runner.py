"""Start, monitor and stop streaming queries."""

import logging
import signal
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from brewline.sources.workspace import temporary_results

log = logging.getLogger(__name__)

FLUSH_SECONDS = 60

_OBSERVATION_NAME = "counters"
_POLL_SECONDS = 1

BatchReporter = Callable[[int, dict[str, int]], None]


def start(
    writer: DataStreamWriter, checkpoint: str, seconds: float | None
) -> StreamingQuery:
    """Start a query with a trigger interval of ``seconds``. With ``None``, process all available data and stop.

    The checkpoint directory stores the query's offsets, so it must not be shared between queries.
    """
    trigger = (
        {"availableNow": True}
        if seconds is None
        else {"processingTime": f"{seconds} seconds"}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    seconds: float | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``process_batch`` and cleans up intermediate results after each batch."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch_with_cleanup), checkpoint, seconds
    )


def with_counters(stream: DataFrame, **counters: Column) -> DataFrame:
    """Attach per-batch counters to the stream as observed metrics for ``monitor_queries`` to report."""
    return stream.observe(
        _OBSERVATION_NAME, *(counter.alias(name) for name, counter in counters.items())
    )


def log_batch(batch_id: int, counts: dict[str, int]) -> None:
    """Write a batch's counts to the log."""
    log.info(
        "Batch %d: %s",
        batch_id,
        ", ".join(f"{count} {name}" for name, count in counts.items()),
    )


@contextmanager
def stop_on_signal() -> Iterator[threading.Event]:
    """Yield a stop event for ``monitor_queries``, set on SIGINT or SIGTERM instead of exiting. Main thread only."""
    stop = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def monitor_queries(
    *queries: StreamingQuery,
    report: BatchReporter = log_batch,
    stop: threading.Event | None = None,
) -> Counter:
    """Report each batch until the queries terminate or ``stop`` is set, and return their counter totals.

    Query failures propagate to the caller. All queries are stopped on exit, including on error.
    """
    totals = Counter()
    last_reported_batch_ids = {query.runId: -1 for query in queries}

    def report_new_batches(query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.numInputRows
                and progress.batchId > last_reported_batch_ids[query.runId]
            ):
                last_reported_batch_ids[query.runId] = progress.batchId
                metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
                counts = (
                    metrics.asDict() if metrics else {"records": progress.numInputRows}
                )
                totals.update(counts)
                report(progress.batchId, counts)

    active_queries, last_progress_timestamps = list(queries), {}
    try:
        while active_queries and not (stop and stop.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for query in active_queries:
                last_progress = query.lastProgress
                if (
                    last_progress is not None
                    and last_progress.timestamp
                    != last_progress_timestamps.get(query.runId)
                ):
                    last_progress_timestamps[query.runId] = last_progress.timestamp
                    report_new_batches(query)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        report_new_batches(query)
    return totals
