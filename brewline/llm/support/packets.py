"""Packed shuffles that move one record per corpus word without the overhead of one Spark row per record.

A task packs all of its records for a target into a single row, called a packet, with one binary column per field.
Packing is vectorised over all packets in a batch, so there is no per-packet Python overhead.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.support.arrays import (
    binary_array,
    binary_parts,
    lengths_to_offsets,
    run_start_mask,
)

# Field type for 64-bit integers that are usually small and non-negative. Encoded with seven payload bits per byte.
VARINT = "varint"

Rows = pa.RecordBatch | pa.Table


class PacketLayout:
    """Schema for a packet type, mapping each field to a NumPy dtype or ``VARINT``.

    Every packet also has a ``target`` (the grouping key), an ``origin`` and a ``size`` (the record count).
    """

    def __init__(self, **fields: type | str) -> None:
        self.fields = fields
        self.schema = "target long, origin long, size long, " + ", ".join(
            f"{name} binary" for name in fields
        )

    def scatter(
        self, targets: np.ndarray, origin: int, records: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Group records into one packet per target, preserving their order."""
        order = _argsort_targets(targets)
        sorted_keys = targets[order]
        starts = np.flatnonzero(run_start_mask(sorted_keys))
        sizes = np.diff(starts, append=len(targets))
        return self.pack(
            sorted_keys[starts],
            origin,
            sizes,
            {name: values[order] for name, values in records.items()},
        )

    def reply(
        self, requests: Rows, records: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Pack one reply record per request record, addressed to the request's origin."""
        return self.pack(
            requests["origin"].to_numpy(),
            requests["target"].to_numpy(),
            requests["size"].to_numpy(),
            records,
        )

    def pack(
        self,
        targets: np.ndarray,
        origin: np.ndarray | int,
        sizes: np.ndarray,
        records: Mapping[str, np.ndarray],
    ) -> pa.RecordBatch:
        """Pack consecutive records into packets of the given sizes. Fields missing from ``records`` are null."""
        offsets = lengths_to_offsets(sizes)
        columns = {
            "target": targets.astype(np.int64),
            "origin": np.full(len(sizes), origin, np.int64),
            "size": sizes,
        }
        for name in self.fields:
            missing = name not in records
            columns[name] = (
                pa.nulls(len(sizes), pa.binary())
                if missing
                else self._encode(name, records[name], offsets)
            )
        return pa.record_batch(columns)

    def row(
        self, target: int, size: int, arrays: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Build a single packet from whole arrays, which may differ in length."""
        columns = {
            name: self._encode(name, arrays[name], np.array([0, len(arrays[name])]))
            for name in self.fields
        }
        return pa.record_batch(
            {"target": [target], "origin": [target], "size": [size], **columns}
        )

    def unpack(self, packets: Rows, *names: str) -> dict[str, np.ndarray]:
        """Decode the named fields (all by default) into arrays concatenated in packet order."""
        return {
            name: self._decode(name, packets[name]) for name in names or self.fields
        }

    def _encode(self, name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if self.fields[name] != VARINT:
            return binary_array(values.astype(self.fields[name], copy=False), offsets)
        data, byte_offsets = _encode_varints(
            values.astype(np.int64, copy=False).view(np.uint64)
        )
        return binary_array(data, byte_offsets[offsets])

    def _decode(self, name: str, column: pa.Array) -> np.ndarray:
        if self.fields[name] != VARINT:
            return binary_parts(column, self.fields[name])[0]
        return _decode_varints(binary_parts(column)[0])


def apply_per_target(
    packets: DataFrame, func: Callable[[pa.Table], Rows], schema: str
) -> DataFrame:
    """Group packets by target and apply ``func`` to each group."""
    return packets.groupBy("target").applyInArrow(
        lambda group: pa.table(func(group)), schema
    )


def cogroup_by_target(
    stored: DataFrame,
    packets: DataFrame,
    func: Callable[[pa.Table, pa.Table], Rows | None],
    schema: str,
):
    """Cogroup stored rows and packets by target and apply ``func``, which may return None to emit no rows.

    Stored rows that are bucketed by target are not shuffled.
    """

    def apply(stored_group: pa.Table, packet_group: pa.Table) -> pa.Table:
        result = func(stored_group, packet_group)
        return pa.table({} if result is None else result)

    return (
        stored.groupBy("target")
        .cogroup(packets.groupBy("target"))
        .applyInArrow(apply, schema)
    )


def gather_replies(
    layout: PacketLayout, replies: pa.Table, targets: np.ndarray
) -> dict[str, np.ndarray]:
    """Unpack the replies to records scattered to ``targets``, restoring the original record order."""
    inverse_order = np.empty(len(targets), np.int64)
    inverse_order[_argsort_targets(targets)] = np.arange(len(targets))
    return {
        name: values[inverse_order]
        for name, values in layout.unpack(replies.sort_by("origin")).items()
    }


def _argsort_targets(targets: np.ndarray) -> np.ndarray:
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_continuation = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        continuation_idx = np.flatnonzero(has_continuation)
        positions = positions[continuation_idx] + 1
        values = values[continuation_idx] >> 7
    return data, byte_offsets


def _decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode varints, reading each one backwards from its last byte."""
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending_idx = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = values[pending_idx] << 7 | data[positions] & 0x7F
        continuation_idx = np.flatnonzero(data[positions - 1] >= 0x80)
        pending_idx = pending_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
    return values
