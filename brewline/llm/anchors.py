"""A fixed-size block index that detects duplicate passages by chaining consecutive hits.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block. A
block's hash is its anchor. Probing the anchors with the rolling hash at every word therefore finds every window that
occurs in an earlier document, while the index stores only one entry per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.support import arrays
from brewline.llm.support.batches import MEBIBYTE, iter_chunks
from brewline.llm.support.packets import VARINT, PacketLayout, apply_per_target
from brewline.llm.support.words import Words, hash_runs

SPANS_TYPE = "array<struct<start: long, end: long, source_id: long>>"

_CHUNK_BYTES = 4 * MEBIBYTE

# An anchor is a shard ID plus a 40-bit key. A collision only adds work, since a chain requires two aligned hits.
_KEY_BITS = 40
_RECORD_LAYOUT = PacketLayout(
    low=np.uint32,
    high=np.uint8,
    doc_id=VARINT,
    at=VARINT,
    shard=VARINT,
    source_id=VARINT,
    source_at=VARINT,
)
_BLOCK, _PROBE, _HIT = range(3)

# Per-chunk limits for a single anchor: the number of documents that probe for it, and the total number of probes.
_MAX_PROBE_DOCUMENTS = 4
_MAX_PROBES = 256
_COUNT_BUCKET_MASK = 2**21 - 1


@dataclass(frozen=True)
class AnchorConfig:
    """The window size in words and the number of index shards."""

    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def rolling(
        self, chunk: pa.RecordBatch, stride: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, document ID and word position of every ``stride``-th block-length n-gram."""
        words = Words(chunk["text"])
        counts = np.where(
            words.counts >= self.window, (words.counts - self.block) // stride + 1, 0
        )
        positions = arrays.concat_ranges(0, counts) * stride
        hashes = hash_runs(
            words.hashes(),
            np.repeat(words.offsets[:-1], counts) + positions,
            self.block,
        )
        shard = (hashes >> _KEY_BITS) * np.uint64(self.shards) >> (64 - _KEY_BITS)
        anchors = shard << _KEY_BITS | hashes & (2**_KEY_BITS - 1)
        return anchors, np.repeat(chunk["doc_id"].to_numpy(), counts), positions

    def within(self, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the windows fully contained in one of the word ranges."""
        return arrays.coverage_mask(starts, ends - self.window + 1, size)

    def unsettled(
        self, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a mask of windows not contained in any range whose first full block could start at ``positions``."""
        return arrays.coverage_mask(
            np.maximum(positions - self.block + 1, 0), positions + 1, size
        ) & ~self.within(starts, ends, size)


def extract_blocks(documents: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return the ``anchor``, ``doc_id`` and word position (``at``) of every block."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", MEBIBYTE):
            anchors, doc_ids, positions = anchoring.rolling(chunk, anchoring.block)
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "doc_id": doc_ids, "at": positions}
            )

    return documents.mapInArrow(hash_blocks, "anchor long, doc_id long, at long")


def chain_hits(documents: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return the ``chains``, the word ``spans`` they cover, and the ``loose`` hits for each ``doc_id`` with a hit.

    Hits that are contiguous both in a document and in the same earlier document form an exact match. Matches at least
    a window long are chains. A passage can have many: one per block alignment in earlier documents, and one per
    repetition of periodic text. Overlapping or adjacent chains are merged into a single span with the ``source_id`` of
    the first. A hit is loose (unresolved) if a match containing it could extend beyond the spans.

    A window inside a span is not necessarily a duplicate, so only chains can rule it out as a source for later ones.
    """
    packets = documents.mapInArrow(
        partial(_scatter_blocks_and_probes, anchoring), _RECORD_LAYOUT.schema
    )
    sharded_packets = packets.repartition("target").sortWithinPartitions(
        "target", "origin"
    )
    hits = sharded_packets.mapInArrow(
        partial(_probe_shard, anchoring), _RECORD_LAYOUT.schema
    )
    schema = f"doc_id long, chains {SPANS_TYPE}, spans {SPANS_TYPE}, loose array<struct<at: long, anchor: long>>"
    return apply_per_target(hits, partial(_build_chains, anchoring), schema)


def _scatter_blocks_and_probes(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each chunk's blocks and probes to the shards of their anchors.

    Probes for a hot anchor are capped per chunk to limit shard skew. Its remaining occurrences are emitted directly
    as hits on its earliest block in the chunk. Without such a block they reference themselves and remain unresolved.
    """
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        anchors, doc_ids, positions = anchoring.rolling(chunk)
        is_block = positions % anchoring.block == 0
        is_probe = np.ones(len(positions), bool)
        excess_rows, source_rows = _find_excess_probes(anchors, doc_ids, is_block)
        is_probe[excess_rows] = False
        is_block[excess_rows[source_rows != excess_rows]] = False

        records = {
            "low": anchors.astype(np.uint32),
            "high": (anchors >> 32).astype(np.uint8),
            "doc_id": doc_ids,
            "at": positions,
        }
        shards = (anchors >> _KEY_BITS).astype(np.int32)
        for kind, mask in ((_BLOCK, is_block), (_PROBE, is_probe)):
            yield _RECORD_LAYOUT.scatter(
                shards[mask],
                kind,
                {name: values[mask] for name, values in records.items()},
            )
        hits = {name: values[excess_rows] for name, values in records.items()}
        yield _scatter_hits_by_document(
            anchoring,
            shards[excess_rows],
            hits
            | {"source_id": doc_ids[source_rows], "source_at": positions[source_rows]},
        )


def _find_excess_probes(
    anchors: np.ndarray, doc_ids: np.ndarray, is_block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices over the probe limits and, for each, its anchor's first block (or itself if none)."""
    buckets = (anchors & _COUNT_BUCKET_MASK).view(np.int64)
    rows = np.flatnonzero(np.bincount(buckets)[buckets] > _MAX_PROBE_DOCUMENTS)
    rows = rows[np.lexsort((doc_ids[rows], anchors[rows]))]
    is_group_start = arrays.run_start_mask(anchors[rows])
    group_ids = is_group_start.cumsum() - 1
    group_starts = np.flatnonzero(is_group_start)
    doc_ranks = arrays.run_start_mask(anchors[rows], doc_ids[rows]).cumsum()
    is_excess = doc_ranks - doc_ranks[group_starts][group_ids] >= _MAX_PROBE_DOCUMENTS
    is_excess |= np.arange(len(rows)) - group_starts[group_ids] >= _MAX_PROBES

    block_indices = np.flatnonzero(is_block[rows])
    block_indices = block_indices[arrays.run_start_mask(group_ids[block_indices])]
    first_block = np.full(len(group_starts), -1)
    first_block[group_ids[block_indices]] = rows[block_indices]
    excess_rows = rows[is_excess]
    source_rows = first_block[group_ids[is_excess]]
    return excess_rows, np.where(source_rows < 0, excess_rows, source_rows)


def _probe_shard(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the earliest block per anchor in each shard, then stream the shard's probes against that index."""
    shard, blocks, index = None, [], None
    for batch in batches:
        targets = batch["target"].to_numpy()
        kinds = batch["origin"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(targets, kinds)), len(batch)]
        ):
            if targets[start] != shard:
                shard, blocks, index = targets[start], [], None
            if kinds[start] == _BLOCK:
                blocks.append(batch[start:end])
            elif kinds[start] == _HIT:
                yield batch[start:end]
            elif blocks:
                keys, sources = index = index or _earliest_blocks(
                    pa.concat_batches(blocks)
                )
                for packets in iter_chunks([batch[start:end]], "low", MEBIBYTE):
                    probes = _RECORD_LAYOUT.unpack(
                        packets, "low", "high", "doc_id", "at"
                    )
                    source_rows = keys.get_indexer(_key(probes))
                    matched_rows = np.flatnonzero(source_rows >= 0)
                    matched_rows = matched_rows[
                        sources["source_id"][source_rows[matched_rows]]
                        < probes["doc_id"][matched_rows]
                    ]
                    hits = {
                        name: values[matched_rows] for name, values in probes.items()
                    }
                    hits |= {
                        name: values[source_rows[matched_rows]]
                        for name, values in sources.items()
                    }
                    yield _scatter_hits_by_document(
                        anchoring, np.full(len(matched_rows), shard), hits
                    )


def _earliest_blocks(packets: pa.RecordBatch) -> tuple[pd.Index, dict[str, np.ndarray]]:
    blocks = _RECORD_LAYOUT.unpack(packets, "low", "high", "doc_id", "at")
    keys = _key(blocks)
    order = np.lexsort((blocks["at"], blocks["doc_id"], keys))
    earliest = order[arrays.run_start_mask(keys[order])]
    return pd.Index(keys[earliest]), {
        "source_id": blocks["doc_id"][earliest],
        "source_at": blocks["at"][earliest],
    }


def _key(records: dict[str, np.ndarray]) -> np.ndarray:
    return records["high"].astype(np.int64) << 32 | records["low"]


def _scatter_hits_by_document(
    anchoring: AnchorConfig, shards: np.ndarray, hits: dict[str, np.ndarray]
) -> pa.RecordBatch:
    return _RECORD_LAYOUT.scatter(
        arrays.mix64(hits["doc_id"]) % anchoring.shards, _HIT, hits | {"shard": shards}
    )


def _build_chains(anchoring: AnchorConfig, packets: pa.Table) -> pa.Table:
    hits = _RECORD_LAYOUT.unpack(packets)
    doc_ids, doc_indices = np.unique(hits["doc_id"], return_inverse=True)
    diagonal = hits["source_at"] - hits["at"]
    order = np.lexsort((hits["at"], diagonal, hits["source_id"], doc_indices))
    anchors = (hits["shard"] << _KEY_BITS | _key(hits))[order]
    doc_indices, positions, source_ids = (
        doc_indices[order],
        hits["at"][order],
        hits["source_id"][order],
    )

    is_run_start = arrays.run_start_mask(doc_indices, source_ids, diagonal[order]) | (
        np.diff(positions, prepend=0) > anchoring.block
    )
    start_rows = np.flatnonzero(is_run_start)
    ends = np.maximum.reduceat(positions, start_rows) + anchoring.block
    is_chain = (ends - positions[start_rows] >= 2 * anchoring.block) & (
        source_ids[start_rows] < doc_ids[doc_indices[start_rows]]
    )
    start_rows = start_rows[is_chain]
    ends = ends[is_chain]

    # Map all documents into one global offset space, with padding before each in which no window may start.
    padded_lengths = (
        np.maximum.reduceat(
            positions, np.flatnonzero(arrays.run_start_mask(doc_indices))
        )
        + 2 * anchoring.block
    )
    doc_offsets = arrays.lengths_to_offsets(padded_lengths)
    base = doc_offsets[doc_indices] + anchoring.block
    first_chains, span_ends = _merge_intervals(
        (base + positions)[start_rows], base[start_rows] + ends
    )
    span_start_rows = start_rows[first_chains]
    is_unresolved = anchoring.unsettled(
        base + positions,
        (base + positions)[span_start_rows],
        span_ends,
        doc_offsets[-1],
    )
    unresolved_cumsum = arrays.lengths_to_offsets(is_unresolved)
    unresolved_rows = np.flatnonzero(
        unresolved_cumsum[base + positions + 1]
        > unresolved_cumsum[base + np.maximum(positions - anchoring.block + 1, 0)]
    )

    def group_by_document(values: pa.Array, rows: np.ndarray) -> pa.Array:
        return arrays.list_array(
            values, np.searchsorted(doc_indices[rows], np.arange(len(doc_ids) + 1))
        )

    def build_spans(rows: np.ndarray, end_positions: np.ndarray) -> pa.Array:
        return group_by_document(
            arrays.struct_array(
                start=positions[rows], end=end_positions, source_id=source_ids[rows]
            ),
            rows,
        )

    chains = build_spans(start_rows, ends)
    spans = build_spans(span_start_rows, span_ends - base[span_start_rows])
    unresolved_hits = group_by_document(
        arrays.struct_array(
            at=positions[unresolved_rows], anchor=anchors[unresolved_rows]
        ),
        unresolved_rows,
    )
    return pa.table(
        {"doc_id": doc_ids, "chains": chains, "spans": spans, "loose": unresolved_hits}
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. Return each group's first interval index and end, in start order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    return order[is_group_start], np.maximum.reduceat(
        ends, np.flatnonzero(is_group_start)
    )
