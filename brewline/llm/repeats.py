"""Cross-document substring deduplication using fixed-block anchors.

``brewline.llm.anchors`` extends hits block by block, which resolves most of each long repeat. This module extends
them word by word, past the ends of chains and around isolated hits. The windows around a hit are compared by 96-bit
fingerprint with the windows around every block that shares its anchor. Aggregating to the earliest document per
fingerprint extends a hit against any number of sources without a pairwise join.

The DataFrames joined to the documents grow with the corpus, so they are never broadcast.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    octet_length,
    struct,
    when,
)

from brewline.llm.anchors import AnchorConfig, extract_blocks, chain_hits
from brewline.llm.support import arrays
from brewline.llm.support.batches import MEBIBYTE, chunked_arrow_udf, iter_chunks
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.llm.support.words import ROLLING_BASES, Words, hash_runs
from brewline.sources.workspace import (
    materialize,
    release_materialized,
    release_shuffles,
    get_shuffle_partitions,
)

_TEXT_BYTES_PER_SHARD = 8 * MEBIBYTE
_MAX_SHARDS = 2**23
_FINGERPRINT = ["print_high", "print_low"]


def repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return the maximal spans covered by ``window``-word sequences that also occur in a document with a lower id.

    Each span has a ``doc_id``, zero-based word offsets ``start`` and ``end`` (exclusive), and a ``source_id``, an
    earlier document that contains its first window. Words are compared exactly, ignoring the whitespace between them.
    A passage repeated only within the first document that contains it is not reported.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the maximum
    text. Empty input returns an empty result. Other columns are ignored.
    """
    return _find_repeated_spans(
        deduplicate_by_id(documents.select("doc_id", "text")), window
    )


def remove_repeats(
    documents: DataFrame, window: int = 50, with_counts: bool = False
) -> DataFrame:
    """Remove each span found by ``repeated_spans`` from ``text``, along with its trailing whitespace.

    Everything else is preserved: null text stays null, a fully duplicated document is kept with no words, and other
    columns pass through. ``with_counts`` adds or replaces ``n_words`` (the count before removal) and ``n_removed``.
    """
    documents = deduplicate_by_id(documents)
    join_key, temp_col = (f"{name}_{uuid.uuid4().hex}" for name in ("owner", "spans"))
    by_document = _find_repeated_spans(documents, window).groupBy(
        col("doc_id").alias(join_key)
    )
    spans = by_document.agg(collect_list(struct("start", "end")).alias(temp_col))
    remove_spans_udf = chunked_arrow_udf(
        _remove_spans, "struct<text: binary, n_words: long, n_removed: long>", MEBIBYTE
    )
    count_cols = {
        name: col(temp_col)[name] for name in ("n_words", "n_removed") if with_counts
    }
    return (
        documents.join(spans.hint("merge"), col("doc_id") == col(join_key), "left")
        .withColumn(temp_col, remove_spans_udf("text", temp_col))
        .withColumns(
            {
                "text": coalesce(col(temp_col)["text"].cast("string"), "text"),
                **count_cols,
            }
        )
        .drop(join_key, temp_col)
    )


def _find_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    spark = documents.sparkSession
    documents = documents.select(col("doc_id").cast("long"), "text")
    shards_by_size = math.ceil(
        (documents.agg(F.sum(octet_length("text"))).first()[0] or 0)
        / _TEXT_BYTES_PER_SHARD
    )
    anchoring = AnchorConfig(
        window, min(max(shards_by_size, get_shuffle_partitions(spark)), _MAX_SHARDS)
    )
    hits = materialize(chain_hits(documents, anchoring))
    release_shuffles(spark)

    windows = _windows_around_loose_hits(documents, hits, anchoring)
    release_shuffles(spark)
    doc_id_bounds = windows.groupBy(_FINGERPRINT).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    sources = materialize(doc_id_bounds.filter("source_id < last").drop("last"))
    matched_windows = (
        windows.dropna(subset="start")
        .join(sources, _FINGERPRINT)
        .filter("source_id < doc_id")
    )
    extensions = matched_windows.select(
        "doc_id", "start", (col("start") + window).alias("end"), "source_id"
    )

    spans = materialize(
        _merge(hits.select("doc_id", inline("spans")).unionByName(extensions))
    )
    release_materialized(hits, windows, sources)
    release_shuffles(spark)
    return spans


def _windows_around_loose_hits(
    documents: DataFrame, hits: DataFrame, anchoring: AnchorConfig
) -> DataFrame:
    """Fingerprint the unresolved windows around ``loose`` hits and around every block with a matching anchor.

    ``start`` is null for windows that cannot extend a span in their own document.
    """
    loose_anchors = materialize(
        hits.select(explode("loose.anchor").alias("anchor")).distinct()
    )
    blocks = extract_blocks(documents, anchoring).join(
        loose_anchors, "anchor", "left_semi"
    )
    candidates = hits.join(
        blocks.groupBy("doc_id").agg(collect_list("at").alias("blocks")),
        "doc_id",
        "full",
    )
    positions = flatten(array_compact(array("loose.at", "blocks"))).alias("at")
    texts = documents.join(
        candidates.select("doc_id", "chains", "spans", positions).hint("merge"),
        "doc_id",
    )
    schema = "print_high long, print_low int, doc_id long, start long"
    windows = materialize(
        texts.mapInArrow(partial(_fingerprint_windows, anchoring), schema),
        {"compression": "zstd"},
    )
    release_materialized(loose_anchors)
    return windows


def _fingerprint_windows(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", MEBIBYTE):
        words = Words(chunk["text"])
        positions = (
            np.repeat(words.offsets[:-1], chunk["at"].value_lengths())
            + chunk["at"].flatten().to_numpy()
        )
        starts, counts = words.windows(anchoring.window)
        is_unresolved = anchoring.unsettled(
            positions, *_word_ranges(words, chunk["chains"]), len(words)
        )[starts]
        starts, doc_idx, hashes = (
            starts[is_unresolved],
            arrays.parent_indices(counts)[is_unresolved],
            words.hashes(),
        )
        high, low = (
            hash_runs(hashes, starts, anchoring.window, base) for base in ROLLING_BASES
        )

        # A window already covered by a removed span only matters as a source, so one copy per document is enough.
        is_covered = anchoring.within(*_word_ranges(words, chunk["spans"]), len(words))[
            starts
        ]
        covered_idx = np.flatnonzero(is_covered)
        keep_mask = ~is_covered
        covered_idx = covered_idx[
            np.lexsort((low[covered_idx], high[covered_idx], doc_idx[covered_idx]))
        ]
        keep_mask[covered_idx] = arrays.run_start_mask(
            doc_idx[covered_idx], high[covered_idx], low[covered_idx]
        )

        relative_starts = pa.array(starts - words.offsets[doc_idx], mask=is_covered)
        columns = [
            high.view(np.int64),
            low.astype(np.int32),
            chunk["doc_id"].take(doc_idx),
            relative_starts,
        ]
        yield pa.record_batch(columns, [*_FINGERPRINT, "doc_id", "start"]).filter(
            keep_mask
        )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document (gaps and islands)."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end", "source_id")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", prev_max_end.isNull() | (col("start") > prev_max_end)
    )
    island_id = count_if("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    source_id = F.max(when(col("opens"), col("source_id"))).alias("source_id")
    islands = flagged.withColumn("island", island_id).groupBy("doc_id", "island")
    return islands.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), source_id
    ).drop("island")


def _word_ranges(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document span starts and ends to batch-level word offsets."""
    doc_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    flat_spans = spans.flatten()
    return (
        doc_offsets + flat_spans.field("start").to_numpy(),
        doc_offsets + flat_spans.field("end").to_numpy(),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), plus its original and removed word counts."""
    words = Words(texts)
    starts, ends = _word_ranges(words, spans)
    doc_idx = arrays.parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    text_ends = words.text_offsets[1:] - 1
    n_removed = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)

    # Spans are never overlapping or adjacent, so the sorted boundaries alternate between dropped and kept bytes.
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_idx]
    )
    bounds = [
        words.text_offsets[:-1][n_removed > 0],
        text_ends[n_removed > 0],
        words.starts[starts],
        span_byte_ends,
    ]
    run_lengths = np.diff(
        np.sort(np.concatenate(bounds)), prepend=0, append=len(words.data)
    )
    kept_data = words.data[np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)]
    n_removed_bytes = np.bincount(
        doc_idx, span_byte_ends - words.starts[starts], len(texts)
    ).astype(np.int64)
    lengths = np.where(
        n_removed > 0, text_ends - words.text_offsets[:-1] - n_removed_bytes, 0
    )
    changed_idx = pa.array(np.arange(len(texts)), mask=n_removed == 0)
    cleaned_texts = arrays.binary_array(
        kept_data, arrays.lengths_to_offsets(lengths)
    ).take(changed_idx)
    return arrays.struct_array(
        text=cleaned_texts, n_words=words.counts, n_removed=n_removed
    )
