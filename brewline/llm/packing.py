"""Sequence packing: pack documents into training windows that each follow a target source mixture.

Each source is a token queue, scheduled with deficit round-robin. Each visit adds the source's quantum (its share of
one window) to its deficit and dequeues as many whole tokens as the deficit covers. The remainder carries over to the
next window. Deficits at any cycle can be computed from the quanta, so each partition starts with exactly the deficits
that the previous one ends with, and all partitions run in parallel.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from brewline.llm.support.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from brewline.llm.support.batches import BLOB_OPTIONS, chunked_arrow_udf
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.llm.support.tokenizing import (
    CHUNK_BYTES,
    ID_BYTES,
    broadcast_text_encoder,
)
from brewline.operators.ranking import running_total
from brewline.sources.workspace import materialize

# Fixed-point scale (units per token), which keeps quanta and deficits exact integers.
_UNIT = 2**40
_PLACEMENT_SCHEMA = (
    "doc_id long, start long, length long, sequence_id long, offset long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    max_queues: int = 128,
    windows_per_partition: int = 512,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill windows without gaps.

    Each output row is one piece, with its ``doc_id`` and ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``ids`` as little-endian unsigned 32-bit integers, and its ``sequence_id`` and
    ``offset``. Only the last sequence can be shorter than ``window``. Each queue is consumed in ``doc_id`` order.

    Without ``weights``, every window follows the corpus's source distribution: the ``max_queues`` largest sources
    (ties broken by name) each get a queue, and all others share one with the null source. With ``weights``, the listed
    sources are mixed in those proportions. When one is exhausted, its share is redistributed among the rest, and
    unlisted sources are packed last.

    Null text is treated as empty and yields only ``end_id``. Rows with a null ``doc_id`` are dropped, and duplicate
    ids resolve to the greatest text. Empty input gives an empty result. Other columns are ignored.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("The window must hold a token, and no weight may be negative")
    get_encoder = broadcast_text_encoder(documents.sparkSession, tokenizer_file)
    tokenize_udf = chunked_arrow_udf(
        lambda texts: binary_array(*get_encoder().encode(texts, end_id)),
        "binary",
        CHUNK_BYTES,
    )
    encoded = (
        deduplicate_by_id(documents.select("doc_id", "source", "text"))
        .withColumn("ids", tokenize_udf("text"))
        .drop("text")
    )
    tokenized = materialize(
        encoded.withColumn("doc_tokens", (length("ids") / ID_BYTES).cast("long")),
        BLOB_OPTIONS,
    )

    queue_index, schedule = _build_queues(tokenized, weights, max_queues, window)
    queued = tokenized.select(queue_index.alias("queue"), "doc_id", "doc_tokens")
    with_positions = running_total(
        queued, ["queue", "doc_id"], "doc_tokens", "position"
    )
    partition_assignments = with_positions.mapInArrow(
        partial(_assign_partitions, schedule, windows_per_partition),
        "doc_id long, position long, first_cycle long",
    )
    placements = partition_assignments.groupBy("first_cycle").applyInArrow(
        lambda partition: _pack_partition(
            schedule, windows_per_partition, window, partition
        ),
        _PLACEMENT_SCHEMA,
    )
    piece_ids = substring(
        "ids", col("start") * ID_BYTES + 1, col("length") * ID_BYTES
    ).alias("ids")
    pieces = tokenized.join(placements.hint("merge"), "doc_id")
    return pieces.select(
        "doc_id",
        "source",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` (padded to ``window``), ``n_tokens`` and ``piece_offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


class _Phase(NamedTuple):
    """A range of cycles with constant quanta, lasting until a queue is exhausted.

    ``granted`` is each queue's cumulative credit before ``first_cycle``.
    """

    first_cycle: int
    granted: list[int]
    quanta: list[int]


class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of known sizes. A cycle visits each queue once and serves about one window."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.sizes = np.array(sizes, np.int64)
        self.queue_starts = lengths_to_offsets(sizes)
        self._phases: list[_Phase] = []
        cycle, granted = 0, [0] * len(sizes)
        while any(
            backlogs := [
                size * _UNIT - grant for size, grant in zip(sizes, granted, strict=True)
            ]
        ):
            shares = [
                Fraction(weight) if backlog else 0
                for weight, backlog in zip(weights, backlogs, strict=True)
            ]
            shares = shares if any(shares) else backlogs
            total_shares = sum(shares)
            quanta = [-(-window * _UNIT * share // total_shares) for share in shares]
            self._phases.append(_Phase(cycle, granted, quanta))
            cycles = min(
                -(-backlog // quantum)
                for backlog, quantum in zip(backlogs, quanta, strict=True)
                if quantum
            )
            granted = [
                grant + min(backlog, cycles * quantum)
                for grant, backlog, quantum in zip(granted, backlogs, quanta)
            ]
            cycle += cycles
        self.cycles = cycle

    def cycle_of(self, queue_index: int, token_index: int) -> int:
        """Return the cycle in which a queue serves the given token. Cycles and token indices are zero-based."""
        credit_threshold = (token_index + 1) * _UNIT - 1
        phase = self._phases[
            bisect_right(
                self._phases,
                credit_threshold,
                key=lambda phase: phase.granted[queue_index],
            )
            - 1
        ]
        return (
            phase.first_cycle
            + (credit_threshold - phase.granted[queue_index])
            // phase.quanta[queue_index]
        )

    def run(self, first_cycle: int, cycles: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-queue token counts: the total served before ``first_cycle``, and per cycle from then on."""
        phase = self._phase(first_cycle)
        elapsed = first_cycle - phase.first_cycle
        initial_state = [
            divmod(grant + elapsed * quantum, _UNIT)
            for grant, quantum in zip(phase.granted, phase.quanta)
        ]
        served, deficits = np.array(initial_state, np.int64).T
        remaining, visit_sizes = self.sizes - served, []
        for cycle in range(first_cycle, min(first_cycle + cycles, self.cycles)):
            token_budgets, deficits = np.divmod(
                deficits + self._phase(cycle).quanta, _UNIT
            )
            visit_sizes.append(np.minimum(token_budgets, remaining))
            remaining -= visit_sizes[-1]
        return served, np.array(visit_sizes)

    def _phase(self, cycle: int) -> _Phase:
        return self._phases[
            bisect_right(self._phases, cycle, key=lambda phase: phase.first_cycle) - 1
        ]


def _build_queues(
    tokenized: DataFrame,
    weights: Mapping[str, float] | None,
    max_queues: int,
    window: int,
) -> tuple[Column, DeficitRoundRobinSchedule]:
    """Return the queue index column and the schedule. Sources without a dedicated queue share the last one."""
    source_sizes = (
        tokenized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
        .orderBy(desc("size"), "source")
    )
    selected_sources = (
        source_sizes.filter(col("source").isin(list(weights)))
        if weights
        else source_sizes.dropna().limit(max_queues)
    )
    sizes = dict(selected_sources.collect())
    other_size = (tokenized.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        sizes.values()
    )
    queue_weights = (
        [*(weights[source] for source in sizes), 0]
        if weights
        else [*sizes.values(), other_size]
    )
    source_position = array_position(
        array(*map(lit, sizes)).cast("array<string>"), col("source")
    )
    return when(source_position > 0, source_position - 1).otherwise(
        len(sizes)
    ), DeficitRoundRobinSchedule([*sizes.values(), other_size], queue_weights, window)


def _assign_partitions(
    schedule: DeficitRoundRobinSchedule, cycles: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each document's row to every partition that may contain some of its tokens."""
    for batch in batches:
        queues = batch["queue"].to_numpy()
        starts = batch["position"].to_numpy() - schedule.queue_starts[queues]
        first_partition, last_partition = (
            np.fromiter(
                map(schedule.cycle_of, queues.tolist(), token_indices.tolist()),
                np.int64,
            )
            // cycles
            for token_indices in (starts, starts + batch["doc_tokens"].to_numpy() - 1)
        )
        replicated = batch.select(["doc_id", "position"]).take(
            parent_indices(last_partition - first_partition + 1)
        )
        yield replicated.append_column(
            "first_cycle",
            pa.array(
                concat_ranges(first_partition, last_partition - first_partition + 1)
                * cycles
            ),
        )


def _pack_partition(
    schedule: DeficitRoundRobinSchedule, cycles: int, window: int, documents: pa.Table
) -> pa.Table:
    """Compute one partition's piece placements by splitting its queue visits at window and document boundaries.

    A token's position is its index in the concatenated queues, and its slot is its index in the concatenated output
    windows. Within a visit, both are contiguous.
    """
    served, visit_sizes = schedule.run(documents["first_cycle"][0].as_py(), cycles)
    is_non_empty = visit_sizes.ravel() > 0
    slots = served.sum() + lengths_to_offsets(visit_sizes.ravel()[is_non_empty])
    positions = (
        schedule.queue_starts[:-1] + served + visit_sizes.cumsum(axis=0) - visit_sizes
    ).ravel()[is_non_empty]

    window_starts = np.arange(slots[0] - slots[0] % window, slots[-1], window)
    slots, positions, lengths = _split_intervals(
        slots[:-1], positions, np.diff(slots), window_starts
    )
    documents = documents.sort_by("position")
    order = np.argsort(positions)
    document_starts = documents["position"].to_numpy()
    positions, slots, lengths = _split_intervals(
        positions[order], slots[order], lengths[order], document_starts
    )

    document_indices = np.searchsorted(document_starts, positions, "right") - 1
    columns = [
        documents["doc_id"].take(document_indices),
        positions - document_starts[document_indices],
        lengths,
    ]
    return pa.table(
        [*columns, *np.divmod(slots, window)],
        ["doc_id", "start", "length", "sequence_id", "offset"],
    )


def _split_intervals(
    starts: np.ndarray,
    mapped_starts: np.ndarray,
    lengths: np.ndarray,
    split_points: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Split sorted, disjoint intervals at the ``split_points`` that fall inside them.

    ``mapped_starts`` holds each interval's start in a second coordinate system.
    """
    boundaries = np.union1d(starts, split_points)
    interval_indices = np.searchsorted(starts, boundaries, "right") - 1
    in_interval = boundaries < np.append(starts + lengths, 0)[interval_indices]
    boundaries = boundaries[in_interval]
    interval_indices = interval_indices[in_interval]
    ends = (starts + lengths)[interval_indices]
    ends[:-1] = np.minimum(ends[:-1], boundaries[1:])
    return (
        boundaries,
        mapped_starts[interval_indices] + boundaries - starts[interval_indices],
        ends - boundaries,
    )
