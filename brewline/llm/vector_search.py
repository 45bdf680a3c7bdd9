"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, VLDB 1998).

Each dimension is quantised into 16 cells, approximating a vector with four bits per component. With distance defined
as the negative inner product, scanning the cells gives lower and upper bounds on each vector's distance from a query.
Exact vectors are then read in lower-bound order until no remaining candidate can enter the top k.

Files are searched in rounds of increasing size, using each query's current k-th result as the pruning threshold for
the next round. Most files then return nothing, so matches per query grow logarithmically with the number of files
rather than linearly.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from brewline.llm.support.arrays import parent_indices, concat_ranges
from brewline.llm.support.batches import BLOB_OPTIONS
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.llm.support.packets import PacketLayout
from brewline.operators.columns import evaluate_once
from brewline.sources.workspace import materialize, release_materialized

_NUM_CELLS = 16
_COMPONENTS_PER_BLOCK = 2**21
_QUERIES_PER_SCAN = 64
_VECTORS_PER_READ = 64
_WAVE_GROWTH = 8

# Sentinel below every possible score, used as the k-th score while a query has fewer than k results.
_NO_SCORE = -(2**63) + 1

# Bounds are computed in float64 and widened by this fraction of the maximum possible score to cover rounding error.
_ROUNDING_TOLERANCE = 2.0**-32

# Layout of one index file. Exact vectors are stored separately from the cells, in the narrowest signed type that fits,
# to allow random access without decoding other vectors.
_FILE_LAYOUT = PacketLayout(
    vec_id=np.int64, lows=np.int64, highs=np.int64, cells=np.uint8, vectors=np.uint8
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long, vectors_read long"


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x), returning ``vec_id`` and an integer ``vector``.

    Drops rows with a null id or embedding, a null or non-finite component, or a squared norm that would not fit in
    63 bits. Rows are deduplicated by id, keeping the maximum vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    scaled_df = evaluate_once(
        embeddings.select("vec_id", "embedding"), "scaled", scaled
    )
    # Null compares as unknown and NaN as greater than any number, so one predicate filters out all invalid vectors.
    valid_df = scaled_df.filter(
        aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    )
    vectors_df = valid_df.select(
        "vec_id", transform("scaled", lambda x: floor(x)).alias("vector")
    )
    return deduplicate_by_id(materialize(vectors_df), "vec_id", "vector")


def build_index(vectors: DataFrame, vectors_per_file: int = 16_384) -> DataFrame:
    """Index the output of ``quantise``, with one row per approximation file. The index can be saved and reused."""
    blocks_df, _ = _assign_blocks(vectors, vectors_per_file)
    return materialize(
        blocks_df.groupBy("block").applyInArrow(_build_file, _FILE_LAYOUT.schema),
        BLOB_OPTIONS,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, queries_per_block: int = 2048
) -> DataFrame:
    """Return the top ``k`` indexed vectors by inner product for each query, or all of them if there are fewer.

    The columns are ``query_id``, ``rank`` (one-based), ``vec_id``, ``score`` and ``vectors_read`` (the number of exact
    vectors the query read from the match's file). Ties go to the smaller id, and a query never matches its own id.
    Shorter vectors are zero-padded. The result is empty if there are no queries or no indexed vectors.

    Each (query block, file) pair is processed in a task of bounded size that emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("Ask for at least one result")
    query_blocks_df, n_query_blocks = _assign_blocks(queries, queries_per_block)
    n_files = (index.agg(F.max("target")).first()[0] or 0) + 1

    def search_files(queries_df: DataFrame, file_ids: range) -> DataFrame:
        files_df = index.filter(col("target").between(file_ids[0], file_ids[-1]))
        file_groups = files_df.withColumn(
            "block", _explode_range(range(n_query_blocks))
        ).groupBy("target", "block")
        query_groups = queries_df.withColumn(
            "target", _explode_range(file_ids)
        ).groupBy("target", "block")
        return file_groups.cogroup(query_groups).applyInArrow(
            lambda file, block: _search_file(file, block, k), _MATCHES_SCHEMA
        )

    initial_queries_df = query_blocks_df.withColumns(
        {"kth_score": lit(_NO_SCORE), "kth_id": col("vec_id")}
    )
    top_k_df = materialize(
        _top_k_matches(search_files(initial_queries_df, range(1)), k)
    )
    n_searched = 1
    while n_searched < n_files:
        file_ids = range(n_searched, min(n_searched * _WAVE_GROWTH, n_files))
        matches_df = top_k_df.drop("rank").unionByName(
            search_files(_with_kth_match(query_blocks_df, top_k_df, k), file_ids)
        )
        previous_df = top_k_df
        top_k_df = materialize(_top_k_matches(matches_df, k))
        n_searched = file_ids.stop
        release_materialized(previous_df)
    return top_k_df


class _ApproximationFile:
    """Cell approximations for a block of vectors sorted by id, with access to the exact vectors."""

    def __init__(self, row: pa.Table) -> None:
        fields = _FILE_LAYOUT.unpack(row)
        self.ids = fields["vec_id"]
        self.dimensions = len(fields["lows"]) // _NUM_CELLS
        cells = np.column_stack(np.divmod(fields["cells"], _NUM_CELLS)).reshape(
            len(self.ids), self.dimensions
        )
        cells = cells + _NUM_CELLS * np.arange(self.dimensions)
        lows = fields["lows"]
        highs = fields["highs"]
        self._middles = ((highs + lows) / 2)[cells]
        self._radii = (
            (highs - lows) / 2 + np.maximum(abs(highs), abs(lows)) * _ROUNDING_TOLERANCE
        )[cells]
        itemsize = len(fields["vectors"]) // cells.size if cells.size else 1
        self._vectors = fields["vectors"].view(f"<i{itemsize}").reshape(cells.shape)

    def distance_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on the distance to every vector, computed from the cells."""
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            query_batch = queries[start : start + _QUERIES_PER_SCAN].astype(np.float64)
            midpoints = -query_batch @ self._middles.T
            radii = abs(query_batch) @ self._radii.T
            yield from zip(
                np.ceil(midpoints - radii), np.floor(midpoints + radii), strict=True
            )

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact distances from the query to the vectors at the given row indices."""
        return -(self._vectors[rows] @ query)


def _assign_blocks(vectors: DataFrame, max_vectors: int) -> tuple[DataFrame, int]:
    """Return the vectors with a ``block`` column, and the block count. Hashing by id avoids skew from equal vectors."""
    count, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    n_blocks = math.ceil(
        max(1, count / max_vectors, count * (dimensions or 0) / _COMPONENTS_PER_BLOCK)
    )
    return (
        vectors.select(
            "vec_id", "vector", pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block")
        ),
        n_blocks,
    )


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "vectors_read"
    ).filter(col("rank") <= k)


def _with_kth_match(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Add each query's current ``kth_score`` and ``kth_id``, the threshold that a new match must outrank."""
    kth_df = (
        top_k_df.filter(col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("vec_id", "kth_score", "kth_id")
    )
    defaults = {
        "kth_score": coalesce("kth_score", lit(_NO_SCORE)),
        "kth_id": coalesce("kth_id", "vec_id"),
    }
    return queries.join(kth_df, "vec_id", "left").withColumns(defaults)


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Truncated components would only multiply zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(dimensions, lengths.max())), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _build_file(block: pa.Table) -> pa.Table:
    """Build an approximation file with roughly equal-frequency cells, each bounded by its min and max value."""
    block = block.sort_by("vec_id")
    max_length = block["vector"].combine_chunks().value_lengths().to_numpy().max()
    vectors = _to_matrix(block["vector"], max_length + max_length % 2)
    cells = np.empty(vectors.shape, np.uint8)
    lows, highs = np.zeros((2, vectors.shape[1], _NUM_CELLS), np.int64)
    for dimension, components in enumerate(vectors.T):
        sorted_values = np.sort(components)
        lows[dimension] = sorted_values[
            np.arange(_NUM_CELLS) * len(sorted_values) // _NUM_CELLS
        ]
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, lows[dimension, 1:]), 0) - 1
        ]
        cells[:, dimension] = np.searchsorted(lows[dimension], components, "right") - 1
    fields = {
        "vec_id": block["vec_id"].to_numpy(),
        "lows": lows.ravel(),
        "highs": highs.ravel(),
        "cells": (cells[:, 0::2] * _NUM_CELLS + cells[:, 1::2]).ravel(),
        "vectors": vectors.ravel()
        .astype(np.min_scalar_type(-abs(vectors).max(initial=0) - 1))
        .view(np.uint8),
    }
    return pa.table(_FILE_LAYOUT.row(block["block"][0].as_py(), len(block), fields))


def _search_file(file_row: pa.Table, block: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((4, 0), np.int64)]
    if len(file_row) and len(block):
        file = _ApproximationFile(file_row)
        queries = _to_matrix(block["vector"], file.dimensions)
        query_rows = zip(
            *(block[name].to_numpy() for name in ("vec_id", "kth_score", "kth_id")),
            queries,
            strict=True,
        )
        for (query_id, kth_score, kth_id, query), bounds in zip(
            query_rows, file.distance_bounds(queries), strict=True
        ):
            eligible = (file.ids != query_id) & _ranks_before(
                bounds[0], file.ids, -kth_score, kth_id
            )
            rows, distances, n_read = _exact_top_k(
                *bounds, eligible, partial(file.distances, query), k
            )
            query_matches = np.stack(
                np.broadcast_arrays(query_id, file.ids[rows], -distances, n_read)
            )
            matches.append(
                query_matches[
                    :, _ranks_before(distances, file.ids[rows], -kth_score, kth_id)
                ]
            )
    return pa.table(
        list(np.hstack(matches)), ["query_id", "vec_id", "score", "vectors_read"]
    )


def _ranks_before(
    distances: np.ndarray, ids: np.ndarray, distance: int, vec_id: int
) -> np.ndarray:
    """Return a mask of the vectors that sort before ``(distance, vec_id)``."""
    return (distances < distance) | ((distances == distance) & (ids < vec_id))


def _exact_top_k(
    lower: np.ndarray,
    upper: np.ndarray,
    eligible: np.ndarray,
    read_distances: Callable,
    k: int,
):
    """Return the ``k`` nearest eligible rows, their distances, and the number of exact vectors read."""
    if np.count_nonzero(eligible) > k:
        eligible = eligible & (lower <= np.partition(upper[eligible], k - 1)[k - 1])
    candidates = np.flatnonzero(eligible)
    candidates = candidates[np.argsort(lower[candidates], kind="stable")]
    rows = candidates[:0]
    distances = candidates[:0]
    n_read = 0
    while n_read < len(candidates):
        if len(rows) == k and (int(lower[candidates[n_read]]), candidates[n_read]) > (
            int(distances[-1]),
            rows[-1],
        ):
            break
        batch = candidates[n_read : n_read + _VECTORS_PER_READ]
        rows = np.concatenate([rows, batch])
        distances = np.concatenate([distances, read_distances(batch)])
        top_k_idx = np.lexsort((rows, distances))[:k]
        rows = rows[top_k_idx]
        distances = distances[top_k_idx]
        n_read = n_read + len(batch)
    return rows, distances, n_read
