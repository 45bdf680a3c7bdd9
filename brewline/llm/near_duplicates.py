"""Near-duplicate detection using MinHash LSH, with candidates verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest share a bucket if their signatures match on an
entire band. Large buckets of near-duplicates are never expanded into all pairs: each member is compared with the
bucket's pivot (its lowest doc_id), which connects most of them. Only the residual members, those outside the bucket's
largest component, are then compared with the rest. When there are many residual members, e.g. due to shared
boilerplate, most are pruned first by counting their unshared shingles. Both comparison passes run in bounded-size
tiles that emit at most one edge per member.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from brewline.llm.support import arrays
from brewline.llm.support.batches import (
    BLOB_OPTIONS,
    MEBIBYTE,
    chunked_arrow_udf,
    iter_chunks,
    rebatch_by_group,
)
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.llm.support.packets import VARINT, PacketLayout, apply_per_target
from brewline.llm.support.words import Words, hash_runs
from brewline.operators.graph import connected_components
from brewline.operators.joins import prepare_lookup_table
from brewline.sources.workspace import (
    retain_materialized,
    materialize,
    release_shuffles,
    get_shuffle_partitions,
    temporary_results,
)

_SKETCH = "struct<n_shingles: long, fingerprint: binary, signature: binary>"
_MINIMUM_BYTES = 2

# Maximum probability that signature verification rejects a pair exactly at the similarity threshold.
_FALSE_REJECTION = 1e-7

# Limits on the average size of one side of a tile. Small blocks are used when the left side has a single document,
# since replicating it costs almost nothing.
_SHINGLES_PER_BLOCK = 2**20
_DOCUMENTS_PER_BLOCK = 128
_DOCUMENTS_PER_SMALL_BLOCK = 32
_CELLS_AT_ONCE = 2**22

# With at least this many residual members in a bucket, counting shingles is cheaper than comparing signatures.
_CROWD = 32
_HOLDERS = PacketLayout(shingle=np.int64, doc_id=VARINT, holders=VARINT)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is 3 in a million at the threshold and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 5

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def min_agreement(self) -> int:
        """Return the number of MinHash values that must match for a pair to qualify for exact comparison."""
        threshold = self.min_percent / 100
        num_hashes = self.minima
        pmf = (
            math.comb(num_hashes, k)
            * threshold**k
            * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > _FALSE_REJECTION
        )


def near_duplicate_groups(
    documents: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document's shingle set holds the distinct word n-grams of its full ``text`` after ASCII lowercasing; a text with
    fewer than n words is a single shingle. Two documents share an edge if their Jaccard similarity is at least
    ``min_percent`` (inclusive). ``component_id`` is the lowest id in the connected component, and ``kept`` is true
    only for that document.

    Texts that are null or contain no words have no shingles and no edges. Rows with a null ``doc_id`` are dropped, and
    duplicate ids resolve to the greatest text. Empty input gives an empty result. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), likeness
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``, with all columns unchanged."""
    documents = deduplicate_by_id(documents)
    duplicates = prepare_lookup_table(
        _assign_duplicate_groups(documents, likeness)
        .filter("NOT kept")
        .select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingles = hash_runs(
        words.hashes(),
        arrays.concat_ranges(words.offsets[:-1], counts),
        np.repeat(widths, counts),
    )
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        arrays.run_start_mask(shingles, arrays.parent_indices(counts))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash signature: the low 16 bits of its minimum under each multiply-add-shift hash."""
    keys = shingles >> 32
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_hashes), np.uint16)
    starts = offsets[non_empty]
    hashed = np.empty_like(keys)
    for hash_index, (multiplier, addend) in enumerate(
        arrays.mix64(np.arange(1, 2 * num_hashes + 1)).reshape(-1, 2)
    ):
        np.add(np.multiply(keys, multiplier, out=hashed), addend, out=hashed)
        signatures[non_empty, hash_index] = np.minimum.reduceat(hashed, starts) >> 32
    return signatures


def _assign_duplicate_groups(
    documents: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    documents = documents.select(col("doc_id").cast("long"), "text")
    sketch_udf = chunked_arrow_udf(
        partial(_compute_sketches, likeness), _SKETCH, MEBIBYTE // 2
    )
    sketches = materialize(
        documents.withColumn("sketch", sketch_udf("text")).select("doc_id", "sketch.*"),
        BLOB_OPTIONS,
    )
    by_set = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    distinct_sketches = materialize(
        by_set.agg(F.min("doc_id").alias("doc_id")), BLOB_OPTIONS
    )
    with temporary_results(documents.sparkSession):
        components = retain_materialized(
            materialize(_find_components(documents, distinct_sketches, likeness))
        )

    labelled = distinct_sketches.join(components, col("doc_id") == col("node"), "left")
    labels = labelled.select(
        "fingerprint", coalesce("component", "doc_id").alias("component")
    )
    component = coalesce("component", "doc_id")
    return sketches.join(labels, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _find_components(
    documents: DataFrame, distinct_sketches: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each document in ``distinct_sketches`` that has at least one edge."""
    bucket_members = _shared_buckets(distinct_sketches, likeness)
    sets = _build_shingle_sets(
        documents.join(
            prepare_lookup_table(bucket_members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        ),
        likeness,
    )
    find_edges = partial(
        _find_verified_edges,
        distinct_sketches.select("doc_id", "signature"),
        sets,
        likeness,
    )
    pivot_components = materialize(
        connected_components(find_edges(_pivot_candidate_groups(bucket_members)))
    )
    pivot_edges = pivot_components.select(
        col("node").alias("source"), col("component").alias("target")
    )
    residual_candidates = _prune_candidates(
        materialize(_residual_candidate_groups(bucket_members, pivot_components)),
        sets,
        likeness,
    )
    return connected_components(
        pivot_edges.unionByName(find_edges(residual_candidates))
    )


def _compute_sketches(likeness: MinHashConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, likeness.shingle_words)
    checksums = [
        arrays.segment_sums(values.view(np.int64), offsets)
        for values in (shingles, arrays.mix64(shingles))
    ]
    row_offsets = np.arange(len(offsets))
    return arrays.struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=arrays.binary_array(
            np.column_stack(checksums).ravel(), row_offsets * len(checksums)
        ),
        signature=arrays.binary_array(
            minhash_signatures(shingles, offsets, likeness.minima).ravel(),
            row_offsets * likeness.minima,
        ),
    )


def _build_shingle_sets(documents: DataFrame, likeness: MinHashConfig) -> DataFrame:
    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return arrays.binary_array(*shingle_sets(texts, likeness.shingle_words))

    shingles = chunked_arrow_udf(pack_shingle_sets, "binary", MEBIBYTE)("text").alias(
        "shingles"
    )
    sets = materialize(documents.select("doc_id", shingles), BLOB_OPTIONS)
    release_shuffles(documents.sparkSession)
    return sets


def _shared_buckets(distinct_sketches: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return the members of each multi-document LSH ``bucket``, with its ``band`` and ``pivot`` (lowest doc_id)."""
    band_bytes = likeness.rows * _MINIMUM_BYTES
    starts = range(1, likeness.bands * band_bytes, band_bytes)
    bucket_keys = [
        xxhash64(lit(start), substring("signature", start, band_bytes))
        for start in starts
    ]
    entries = distinct_sketches.select(
        "doc_id", "n_shingles", posexplode(array(bucket_keys)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    members = materialize(entries.join(shared_buckets, "bucket"))
    release_shuffles(distinct_sketches.sparkSession)
    return members


def _pivot_candidate_groups(bucket_members: DataFrame) -> DataFrame:
    """Build candidate groups that compare each pivot with the other members of all its buckets."""
    is_pivot = col("doc_id") == col("pivot")
    members = bucket_members.select(
        col("pivot").alias("group"), "doc_id", "n_shingles", is_pivot.alias("left")
    ).distinct()
    return members.withColumns(
        {"right": ~col("left"), "band": lit(0), "component": col("doc_id")}
    )


def _residual_candidate_groups(
    bucket_members: DataFrame, pivot_components: DataFrame
) -> DataFrame:
    """Build candidate groups that compare members outside a bucket's largest component with all non-pivot members."""
    labelled = bucket_members.filter("doc_id != pivot").join(
        pivot_components, col("doc_id") == col("node"), "left"
    )
    component = coalesce("component", "doc_id").alias("component")
    members = labelled.select(
        col("bucket").alias("group"), "band", "doc_id", "n_shingles", component
    )
    component_sizes = members.groupBy("group", "component").agg(
        count("*").alias("count"), F.min("n_shingles").alias("least")
    )
    largest_component = max_by("component", struct("count", "component")).alias("main")
    residual_count = (F.sum("count") - F.max("count")).alias("strays")
    residual_groups = materialize(
        component_sizes.groupBy("group")
        .agg(largest_component, residual_count, F.min("least").alias("least"))
        .filter("strays > 0")
    )
    sides = {"left": col("component") != col("main"), "right": lit(True)}
    return members.join(residual_groups, "group").withColumns(sides).drop("main")


def _prune_candidates(
    members: DataFrame, sets: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """In groups with many residual members, drop candidates whose Jaccard upper bound is below the threshold.

    A document's unshared shingles cannot appear in any intersection. They also add to every union on top of the other
    set, whose size is at least the group minimum (the ``least`` column).
    """
    large_group_members = members.filter(col("strays") >= _CROWD)
    total_shingles = (
        large_group_members.select("doc_id", "n_shingles")
        .distinct()
        .agg(F.sum("n_shingles"))
        .first()[0]
    )
    if not total_shingles:
        return members
    shards = max(
        math.ceil(total_shingles / _SHINGLES_PER_BLOCK),
        get_shuffle_partitions(members.sparkSession),
    )
    unshared_counts = _count_unshared_shingles(
        sets.join(large_group_members, "doc_id", "left_semi"), shards
    )
    num_unshared = nvl("unshared", lit(0))
    set_size = col("n_shingles")
    can_meet_threshold = 100 * (
        set_size - num_unshared
    ) >= likeness.min_percent * greatest(set_size, col("least") + num_unshared)
    remaining = (
        large_group_members.join(unshared_counts, "doc_id", "left")
        .filter(can_meet_threshold)
        .drop("unshared")
    )
    return members.filter(col("strays") < _CROWD).unionByName(remaining)


def _count_unshared_shingles(sets: DataFrame, shards: int) -> DataFrame:
    """Count the shingles unique to each ``doc_id``. Shingles are pre-aggregated per chunk before the shuffle."""

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles", 8 * MEBIBYTE):
            all_shingles, offsets = arrays.binary_parts(chunk["shingles"], np.int64)
            shingles, first_indices, doc_counts = np.unique(
                all_shingles, return_index=True, return_counts=True
            )
            ids = np.repeat(chunk["doc_id"], np.diff(offsets))[first_indices]
            yield _HOLDERS.scatter(
                shingles % shards,
                0,
                {"shingle": shingles, "doc_id": ids, "holders": doc_counts},
            )

    def filter_unshared(packets: pa.Table) -> pa.RecordBatch:
        records = _HOLDERS.unpack(packets)
        ids = records["doc_id"][
            (records["holders"] == 1)
            & ~pd.Index(records["shingle"]).duplicated(keep=False)
        ]
        return _HOLDERS.scatter(arrays.mix64(ids) % shards, 0, {"doc_id": ids})

    def count_by_document(packets: pa.Table) -> pa.Table:
        ids, counts = np.unique(
            _HOLDERS.unpack(packets, "doc_id")["doc_id"], return_counts=True
        )
        return pa.table({"doc_id": ids, "unshared": counts})

    unshared_doc_ids = apply_per_target(
        sets.mapInArrow(shard_shingles, _HOLDERS.schema),
        filter_unshared,
        _HOLDERS.schema,
    )
    return apply_per_target(
        unshared_doc_ids, count_by_document, "doc_id long, unshared long"
    )


def _find_verified_edges(
    signed: DataFrame, sets: DataFrame, likeness: MinHashConfig, members: DataFrame
) -> DataFrame:
    """Return edges that connect the components of all near-duplicate (left, right) pairs within each group."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition("group", "tile").sortWithinPartitions("group", "tile")

    tiles = _build_tiles(materialize(members), signed)
    candidates = partition_by_tile(tiles).mapInArrow(
        partial(_verify_signatures, likeness), tiles.drop("signature").schema
    )
    return partition_by_tile(candidates.join(sets, "doc_id")).mapInArrow(
        partial(_verify_tile_pairs, likeness), "source long, target long"
    )


def _build_tiles(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Split both sides of each group into blocks and create one tile per (left block, right block) pair."""

    def count_blocks(side: str) -> Column:
        num_documents = count_if(side)
        num_shingles = F.sum(when(col(side), col("n_shingles")))
        block_size = when(count_if("left") > 1, _DOCUMENTS_PER_BLOCK).otherwise(
            _DOCUMENTS_PER_SMALL_BLOCK
        )
        num_blocks = ceil(
            greatest(num_shingles / _SHINGLES_PER_BLOCK, num_documents / block_size)
        )
        return least(num_blocks, num_documents).alias(f"{side}_blocks")

    block_counts = (
        members.groupBy("group")
        .agg(count_blocks("left"), count_blocks("right"))
        .filter("left_blocks > 0 AND right_blocks > 0")
    )
    joined = members.join(materialize(block_counts), "group").join(signed, "doc_id")
    sides = array_compact(array(when(col("left"), True), when(col("right"), False)))
    is_left = col("is_left")
    left_blocks = col("left_blocks")
    right_blocks = col("right_blocks")
    doc_hash = xxhash64("doc_id")
    opposite_block_ids = sequence(
        lit(0), when(is_left, right_blocks).otherwise(left_blocks) - 1
    )
    tile = when(is_left, pmod(doc_hash, left_blocks) * right_blocks + col("opposite"))
    tile = tile.otherwise(col("opposite") * right_blocks + pmod(doc_hash, right_blocks))
    replicated = joined.withColumn("is_left", explode(sides)).withColumn(
        "opposite", explode(opposite_block_ids)
    )
    return replicated.select(
        "doc_id",
        "group",
        tile.alias("tile"),
        "band",
        "component",
        "is_left",
        "signature",
    )


def _verify_signatures(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep tile members whose signature is similar to one from a different component on the opposite side.

    Pairs that match in an earlier band are skipped because that band's bucket handles them.
    """
    min_matches = likeness.min_agreement()
    for batch, tiles in rebatch_by_group(batches, "group", "tile"):
        signatures = arrays.binary_parts(batch["signature"], np.uint16)[0].reshape(
            len(batch), -1
        )
        is_left, components, bands = (
            batch[name].to_numpy(False) for name in ("is_left", "component", "band")
        )
        is_candidate = np.zeros(len(batch), bool)
        for tile in tiles:
            left_indices, right_indices = (
                tile.start + np.flatnonzero(is_left[tile] == side)
                for side in (True, False)
            )
            right_signatures = np.ascontiguousarray(signatures[right_indices].T)[
                :, None
            ]
            band = bands[tile.start]
            chunk_size = _CELLS_AT_ONCE // (right_signatures.size + 1) + 1
            for left_chunk in (
                left_indices[start : start + chunk_size]
                for start in range(0, len(left_indices), chunk_size)
            ):
                matches = (
                    np.ascontiguousarray(signatures[left_chunk].T)[:, :, None]
                    == right_signatures
                )
                is_similar = (matches.sum(0, np.uint16) >= min_matches) & (
                    components[left_chunk, None] != components[right_indices]
                )
                if is_similar.any():
                    earlier_bands = matches[: band * likeness.rows].reshape(
                        band, likeness.rows, *is_similar.shape
                    )
                    is_similar &= ~earlier_bands.all(axis=1).any(axis=0)
                    is_candidate[left_chunk] = is_similar.any(axis=1)
                    is_candidate[right_indices] |= is_similar.any(axis=0)
        yield batch.drop_columns("signature").filter(is_candidate)


def _verify_tile_pairs(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check exact Jaccard similarity per tile and emit an edge from each component to the lowest one it connects to."""
    for batch, tiles in rebatch_by_group(batches, "group", "tile"):
        shingles, offsets = arrays.binary_parts(batch["shingles"], np.uint64)
        is_left, components, ids = (
            batch[name].to_numpy(False) for name in ("is_left", "component", "doc_id")
        )
        min_labels = components.copy()
        all_sizes = np.diff(offsets)
        for tile in tiles:
            left_mask = is_left[tile]
            sizes = all_sizes[tile]
            labels = min_labels[tile]
            intersections = _intersection_sizes(
                shingles[offsets[tile.start] : offsets[tile.stop]],
                sizes,
                ids[tile],
                left_mask,
            )
            adjacency = 100 * intersections >= likeness.min_percent * (
                sizes[left_mask, None] + sizes[~left_mask] - intersections
            )
            for left_index, match_mask in zip(
                np.flatnonzero(left_mask), adjacency, strict=True
            ):
                connected_labels = np.append(
                    labels[~left_mask][match_mask], labels[left_index]
                )
                if connected_labels.min() != connected_labels.max():
                    labels[np.isin(labels, connected_labels)] = connected_labels.min()
        yield pa.record_batch({"source": components, "target": min_labels}).filter(
            components != min_labels
        )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray, is_left: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (left, right) pair of different documents using a binary matrix product."""
    codes, unique_shingles = pd.factorize(shingles)
    row_indices = arrays.parent_indices(sizes)
    representative_ids = np.empty(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    representative_ids[codes] = ids[row_indices]
    is_shared[codes[representative_ids[codes] != ids[row_indices]]] = True
    shared_mask = is_shared[codes]
    row_indices = row_indices[shared_mask]
    col_indices = arrays.lengths_to_offsets(is_shared)[codes[shared_mask]]
    num_cols = is_shared.sum()

    intersections = np.zeros((is_left.sum(), (~is_left).sum()), np.int64)
    chunk_size = _CELLS_AT_ONCE // len(sizes) + 1
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_cols - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersections += (incidence[is_left] @ incidence[~is_left].T).astype(np.int64)
    return intersections
