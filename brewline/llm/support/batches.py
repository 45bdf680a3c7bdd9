"""Helpers for running vectorised code on Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from brewline.llm.support.arrays import lengths_to_offsets, run_start_mask

MEBIBYTE = 2**20

# Parquet options for rows with large binary values. Small row groups limit reader memory use.
BLOB_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * MEBIBYTE),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.statistics.truncate.length": "16",
}


def slice_by_bytes(values: pa.Array, max_bytes: int) -> list[slice]:
    """Return evenly sized slices of a string or binary array, each within ``max_bytes`` excluding its last value."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    n_chunks = offsets[-1] // max_bytes + 1
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * n_chunks // (offsets[-1] + 1))
    ).tolist()
    return [
        slice(start, end) for start, end in pairwise([*(starts or [0]), len(values)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks with about ``max_bytes`` of data in the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return arrow_udf(apply, return_type)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows so that no group spans batches, yielding each batch with the row slices of its groups.

    The input must be sorted by the integer ``keys``, and the caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            run_start_mask(*(rows[key].to_numpy() for key in keys))
        ).tolist()
        if len(starts) > 1:
            yield rows[: starts[-1]], [
                slice(start, end) for start, end in pairwise(starts)
            ]
        pending = rows[starts[-1] :] if starts else None
    if pending is not None:
        yield pending, [slice(0, len(pending))]


def cache_per_worker(
    spark: SparkSession, loader: Callable[[bytes], Any], model_bytes: bytes
) -> Callable[[], Any]:
    """Return a getter that evaluates ``loader(model_bytes)`` once per Python worker and caches it across tasks.

    The result is cached inside a broadcast value, which workers retain for as long as their tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"file": model_bytes})

    def get_or_load() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = loader(cache["file"])
        return cache["built"]

    return get_or_load
