"""Static range asymmetric numeral system (rANS; Duda, 2013) codec for token ids, with interleaved lanes (Giesen, 2014).

Blocks share one frequency table and are otherwise independent. Id ``i`` of a block is assigned to lane ``i mod 32``.
Each lane has a 63-bit state, and all lanes read 32-bit words from a shared stream. The codec is vectorised with NumPy
across lanes and blocks. The block layout is (all little-endian):

- the number of ids and their CRC-32, 4 bytes each;
- one checkpoint per segment of 16,384 ids: its initial word stream offset and 32 lane states, 8 bytes each;
- the word stream;
- the CRC-32 of all the above, 4 bytes.

Decoding starts from all checkpoints in parallel, so the number of steps is bounded regardless of block length.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from brewline.llm.support.arrays import lengths_to_offsets

LANES = 32
STEPS_PER_CHECKPOINT = 512
IDS_PER_CHECKPOINT = LANES * STEPS_PER_CHECKPOINT
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS

_STATE_LOWER_BOUND = 1 << 31
_HEADER = "<II"
_HEADER_BYTES = 8
_CHECKSUM_BYTES = 4


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalise counts to frequencies that sum to ``SCALE``, giving each observed id a frequency of at least 1."""
    is_observed = counts > 0
    remaining_slots = SCALE - np.count_nonzero(is_observed)
    if remaining_slots < 0:
        raise ValueError(f"A frequency table holds at most {SCALE} distinct ids")
    cum_counts = lengths_to_offsets(counts)
    return is_observed + np.diff(
        np.rint(cum_counts / max(cum_counts[-1], 1) * remaining_slots).astype(np.int64)
    )


def encode_blocks(blocks: Sequence[np.ndarray], frequencies: np.ndarray) -> list[bytes]:
    """Encode each block of ids to bytes. Memory use scales with the block count times the longest block's length."""
    n_steps = -(-max(map(len, blocks), default=0) // LANES)
    # Pad short blocks with an id of probability 1, which leaves the state unchanged.
    pad_id = len(frequencies)
    freqs = np.append(frequencies, SCALE)
    cum_freqs = lengths_to_offsets(frequencies) % SCALE
    symbols = np.full((len(blocks), n_steps, LANES), pad_id, np.uint32)
    for row, block in zip(symbols, blocks, strict=True):
        if block.max(initial=0) >= max(pad_id, 1) or not frequencies[block].all():
            raise ValueError("A block holds an id that the frequency table lacks")
        row.ravel()[: len(block)] = block

    states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND)
    words = np.empty(symbols.shape, "<u4")
    is_emitted = np.empty(symbols.shape, bool)
    checkpoints = np.empty(
        (len(blocks), -(-n_steps // STEPS_PER_CHECKPOINT), 1 + LANES), "<i8"
    )
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = states >> (63 - SCALE_BITS) >= freq
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotients, remainders = np.divmod(states >> 32 * needs_renorm, freq)
        states = (quotients << SCALE_BITS) + remainders + cum_freqs[symbol]
        if step % STEPS_PER_CHECKPOINT == 0:
            checkpoints[:, step // STEPS_PER_CHECKPOINT, 1:] = states

    encoded = []
    for block, block_checkpoints, stream, mask in zip(
        blocks, checkpoints, words, is_emitted, strict=True
    ):
        block_checkpoints[:, 0] = lengths_to_offsets(mask.sum(axis=1))[
            :-1:STEPS_PER_CHECKPOINT
        ]
        header = struct.pack(_HEADER, len(block), zlib.crc32(block.astype("<u4")))
        body = (
            header
            + block_checkpoints[: -(-len(block) // IDS_PER_CHECKPOINT)].tobytes()
            + stream[mask].tobytes()
        )
        encoded.append(body + _checksum(body))
    return encoded


def decode_blocks(
    encoded: Sequence[bytes], frequencies: np.ndarray
) -> list[np.ndarray]:
    """Decode each block to ids. Raise ``ValueError`` if a block is corrupt or was encoded with a different table."""
    if not encoded:
        return []
    sizes, checksums, checkpoints, streams = zip(
        *map(_parse_block, encoded), strict=True
    )
    n_segments = [len(block_checkpoints) for block_checkpoints in checkpoints]
    words = np.concatenate([*streams, np.zeros(1, "<u4")])
    all_checkpoints = np.concatenate(checkpoints)
    cursors = all_checkpoints[:, 0] + np.repeat(
        lengths_to_offsets([len(s) for s in streams])[:-1], n_segments
    )
    states = all_checkpoints[:, 1:].ravel()
    cum_freqs = lengths_to_offsets(frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
        frequencies,
    )

    # A finished lane produces garbage ids, but only after the last valid word of its segment has been read.
    symbols = np.empty((len(all_checkpoints), STEPS_PER_CHECKPOINT, LANES), "<u4")
    for step in range(min(STEPS_PER_CHECKPOINT, -(-max(sizes) // LANES))):
        slots = states & (SCALE - 1)
        symbol = slot_to_symbol[slots].astype(np.intp)
        symbols[:, step] = symbol.reshape(-1, LANES)
        states = (
            frequencies[symbol] * (states >> SCALE_BITS) + slots - cum_freqs[symbol]
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        segment_idx = renorm_lanes // LANES
        words_needed = np.bincount(segment_idx, minlength=len(all_checkpoints))
        word_idx = (cursors - lengths_to_offsets(words_needed)[:-1])[
            segment_idx
        ] + np.arange(len(renorm_lanes))
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            word_idx, mode="clip"
        )
        cursors += words_needed

    blocks = [
        symbols[i:].ravel()[:size]
        for i, size in zip(lengths_to_offsets(n_segments)[:-1], sizes, strict=True)
    ]
    if tuple(map(zlib.crc32, blocks)) != checksums:
        raise ValueError(
            "A block does not decode to the ids it was written from; the frequency table is not its own"
        )
    return blocks


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    body = block[:-_CHECKSUM_BYTES]
    if len(body) < _HEADER_BYTES or _checksum(body) != block[-_CHECKSUM_BYTES:]:
        raise ValueError("A block is damaged: its checksum does not match")
    size, checksum = struct.unpack_from(_HEADER, body)
    checkpoints = np.frombuffer(
        body, "<i8", -(-size // IDS_PER_CHECKPOINT) * (1 + LANES), _HEADER_BYTES
    )
    stream = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
    return size, checksum, checkpoints.reshape(-1, 1 + LANES), stream
