"""Storage for a tokenized corpus as entropy-coded blocks that can be decoded in parallel.

A store is a directory. ``frequencies`` holds the corpus-wide frequency table shared by all blocks. ``blocks`` holds
one ``part=N`` partition per ascending ``doc_id`` range. A block is a Parquet row of complete documents, with their
``doc_ids`` and ``lengths``, the block's global token offset (``start``), and a ``payload`` encoded by
``brewline.llm.rans``. The frequency table is written last, so it also serves as the completion marker.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from brewline.llm import rans
from brewline.llm.support.arrays import (
    binary_array,
    binary_parts,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)
from brewline.llm.support.batches import BLOB_OPTIONS, iter_chunks
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.llm.support.tokenizing import (
    CHUNK_BYTES,
    broadcast_text_encoder,
    vocabulary_size,
)
from brewline.sources import storage
from brewline.sources.workspace import (
    materialize,
    release_materialized,
    release_shuffles,
)

_DIRECTORY_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_BLOCKS_SCHEMA = f"{_DIRECTORY_SCHEMA}, payload binary"
_FREQUENCIES_SCHEMA = "token long, frequency long"

_MAX_IDS_PER_BATCH = 4_000_000


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 2**16,
):
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Blocks hold about ``block_ids`` ids, or more for longer documents. ``path`` must not exist. A null text is treated
    as empty and produces only ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the maximum text. Empty input produces an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    vocab_size = max(vocabulary_size(tokenizer_file), end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    docs_df = deduplicate_by_id(documents.select("doc_id", "text")).repartitionByRange(
        "doc_id"
    )
    tokenize = partial(
        _build_uncompressed_blocks,
        broadcast_text_encoder(spark, tokenizer_file),
        end_id,
        block_ids,
        id_type,
    )
    raw_blocks_df = materialize(
        docs_df.sortWithinPartitions("doc_id").mapInArrow(tokenize, _BLOCKS_SCHEMA),
        BLOB_OPTIONS,
    )
    release_shuffles(spark)

    # Safe to collect: these aggregates have one row per token id and one row per partition, respectively.
    counts_df = raw_blocks_df.select("payload").mapInArrow(
        partial(_count_ids, vocab_size, id_type), _FREQUENCIES_SCHEMA
    )
    frequencies = rans.scale_counts(
        _to_dense_frequencies(counts_df.groupBy("token").sum("frequency"))
    )
    part_sizes = dict(sorted(raw_blocks_df.groupBy("part").sum("n_tokens").collect()))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))

    blocks_df = raw_blocks_df.mapInArrow(
        partial(_encode, frequencies, part_starts, id_type), _BLOCKS_SCHEMA
    )
    writer = blocks_df.sortWithinPartitions("part", "start").write.options(
        **BLOB_OPTIONS
    )
    writer.parquet(f"{path}/blocks", partitionBy="part", compression="none")
    table = pa.table({"token": np.arange(len(frequencies)), "frequency": frequencies})
    spark.createDataFrame(table, _FREQUENCIES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    release_materialized(raw_blocks_df)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian uint32. The read needs no shuffle and fails if a block is corrupt.
    """
    frequencies = _to_dense_frequencies(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    return blocks_df.mapInArrow(
        partial(_decode, frequencies),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _to_dense_frequencies(df: DataFrame) -> np.ndarray:
    tokens, counts = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=-1) + 1, np.int64)
    dense[tokens] = counts
    return dense


def _build_uncompressed_blocks(
    encoder,
    end_id: int,
    block_ids: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
):
    """Yield blocks with raw token ids as the payload and a partition-relative ``start`` offset."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        ids, offsets = encoder().encode(chunk["text"], end_id)
        boundaries = np.append(
            np.flatnonzero(run_start_mask(offsets[:-1] // block_ids)), len(chunk)
        )
        yield pa.record_batch(
            {
                "part": np.full(len(boundaries) - 1, partition_id, np.int32),
                "start": token_offset + offsets[boundaries[:-1]],
                "n_tokens": np.diff(offsets[boundaries]),
                "doc_ids": list_array(chunk["doc_id"].cast(pa.int64()), boundaries),
                "lengths": list_array(np.diff(offsets), boundaries),
                "payload": binary_array(ids.astype(id_type), offsets[boundaries]),
            }
        )
        token_offset += len(ids)


def _count_ids(
    symbols: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(symbols, np.int64)
    for chunk in iter_chunks(batches, "payload", CHUNK_BYTES):
        counts += np.bincount(
            binary_parts(chunk["payload"], id_type)[0], minlength=symbols
        )
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "frequency": counts[counts > 0]}
    )


def _encode(
    frequencies: np.ndarray,
    part_starts: dict[int, int],
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
):
    for blocks in _batch_blocks(batches):
        ids, offsets = binary_parts(blocks["payload"], id_type)
        payloads = rans.encode_blocks(
            [ids[start:end] for start, end in pairwise(offsets)], frequencies
        )
        starts = blocks["start"].to_numpy() + [
            part_starts[part] for part in blocks["part"].to_pylist()
        ]
        columns = dict(zip(blocks.column_names, blocks.columns, strict=True))
        yield pa.record_batch(
            columns | {"start": starts, "payload": pa.array(payloads, pa.binary())}
        )


def _decode(
    frequencies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in _batch_blocks(batches):
        ids = np.concatenate(
            rans.decode_blocks(blocks["payload"].to_pylist(), frequencies)
        )
        lengths = blocks["lengths"].flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        offset_deltas = (
            blocks["start"].to_numpy()
            - lengths_to_offsets(blocks["n_tokens"].to_numpy())[:-1]
        )
        starts = offsets[:-1] + np.repeat(
            offset_deltas, blocks["lengths"].value_lengths().to_numpy()
        )
        columns = [
            blocks["doc_ids"].flatten(),
            starts,
            lengths,
            binary_array(ids, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _batch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to cap their id count after padding to the longest block. Oversized blocks are yielded alone."""
    for batch in batches:
        start = max_size = 0
        for row_idx, size in enumerate(
            np.maximum(batch["n_tokens"].to_numpy(), rans.IDS_PER_CHECKPOINT)
        ):
            if (
                row_idx > start
                and max(max_size, size) * (row_idx + 1 - start) > _MAX_IDS_PER_BATCH
            ):
                yield batch[start:row_idx]
                start, max_size = row_idx, 0
            max_size = max(max_size, size)
        yield batch[start:]
