"""Vectorized word splitting and hashing for batches of texts, without per-word Python objects."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brewline.llm.support.arrays import (
    binary_parts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

NEWLINE = ord("\n")
SPACE = ord(" ")

# Odd, pseudorandom 64-bit constants used as the bases of two independent rolling hashes.
ROLLING_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Word spans for a batch of texts, split on ASCII whitespace. Null texts have no words.

    ``data`` holds the concatenated UTF-8 texts, each terminated by a newline, and ``text_offsets`` holds their start
    offsets. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = binary_parts(terminated_texts)
        boundaries = np.flatnonzero(np.diff(is_whitespace(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def byte_lookup_table(byte_values: Sequence[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte span, reading eight bytes at a time."""
    chunks = eight_byte_view(data)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) >> 3
    span_idx = np.repeat(long_idx, n_extra)
    offsets = concat_ranges(1, n_extra) * 8
    tail = (
        chunks[starts[span_idx] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tail) + offsets.view(np.uint64)), lengths_to_offsets(n_extra)[:-1]
    )
    return mix64(hashes)


def hash_runs(
    hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = ROLLING_BASES[0],
):
    """Compute a rolling hash of each word n-gram. The cost is independent of the n-gram width."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
