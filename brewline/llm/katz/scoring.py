"""Evaluate the Katz backoff recursion for every token, from the highest order down.

A token whose n-gram was seen in training resolves to its discounted relative frequency. Any other token adds its
context's backoff weight and stays pending for the next lower order, so each step processes only unresolved tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.katz.discounts import discounted_mass
from brewline.llm.katz.ngrams import (
    DistinctNgrams,
    ShardRouter,
    ngram_fields,
    extract_ngrams,
    hash_ids,
)
from brewline.llm.katz.tables import table_layout
from brewline.llm.katz.vocabulary import CORPUS_LAYOUT, WordCounts
from brewline.llm.support import arrays
from brewline.llm.support.batches import BLOB_OPTIONS
from brewline.llm.support.packets import (
    VARINT,
    PacketLayout,
    gather_replies,
    cogroup_by_target,
    apply_per_target,
)
from brewline.sources.workspace import (
    materialize,
    release_materialized,
    release_shuffles,
)

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""
_RESPONSE_LAYOUT = PacketLayout(count=VARINT, total=VARINT, log_weight=np.float64)
_BASE_SMOOTHING = 0.1

Chunk = dict[str, np.ndarray]


def score_corpus(
    corpus: DataFrame,
    tables: dict[int, DataFrame],
    discounts: list[list[float]],
    router: ShardRouter,
):
    """Score each document in a corpus of word ids. The corpus is released after the first backoff step."""
    spark, pending_df = corpus.sparkSession, corpus
    for order in sorted(tables, reverse=True):
        requests_df = apply_per_target(
            pending_df,
            partial(_send_lookups, order, router),
            _request_layout(order).schema,
        )
        replies_df = materialize(
            cogroup_by_target(
                tables[order],
                requests_df,
                partial(_lookup_ngrams, order),
                _RESPONSE_LAYOUT.schema,
            ),
            BLOB_OPTIONS,
        )
        release_shuffles(spark)
        back_off = partial(_back_off, order, router, discounts[order - 1])
        backed_off_df = cogroup_by_target(
            pending_df, replies_df, back_off, _pending_layout(order - 1).schema
        )
        previous_df = pending_df
        pending_df = materialize(backed_off_df, BLOB_OPTIONS, "target")
        release_materialized(previous_df, replies_df)
    return apply_per_target(
        pending_df,
        partial(_finalize_scores, router.counts, discounts[0]),
        _SCORES_SCHEMA,
    )


def _request_layout(order: int) -> PacketLayout:
    return PacketLayout(**dict.fromkeys(ngram_fields(order), VARINT))


def _pending_layout(order: int) -> PacketLayout:
    """Return the layout for per-document running totals, pending token counts (``open``) and the pending n-grams."""
    varint_fields = dict.fromkeys(
        ["length", "n_known", "open", *ngram_fields(order)], VARINT
    )
    return PacketLayout(
        doc_id=np.int64,
        learned=np.bool_,
        base_score=np.float64,
        score=np.float64,
        **varint_fields
    )


def _pending_ngrams(row: pa.Table, order: int, end_id: int) -> list[np.ndarray]:
    """Return the n-grams of a chunk's pending tokens. In the initial corpus, every token is pending."""
    if "open" in row.column_names:
        return list(_pending_layout(order).unpack(row, *ngram_fields(order)).values())
    return extract_ngrams(
        *CORPUS_LAYOUT.unpack(row, "id", "length").values(), order, end_id
    )


def _document_totals(row: pa.Table, word_ids: np.ndarray, counts: WordCounts) -> Chunk:
    """Return a chunk's documents with their running totals, initializing them on the first step."""
    if "open" in row.column_names:
        return _pending_layout(1).unpack(
            row, "doc_id", "learned", "base_score", "score", "length", "n_known", "open"
        )
    chunk = CORPUS_LAYOUT.unpack(row, "doc_id", "length", "learned")
    unigram_counts = counts.of(word_ids)
    offsets = arrays.lengths_to_offsets(chunk["length"])
    base_log_probs = np.log10(
        (unigram_counts + _BASE_SMOOTHING)
        / (counts.tokens + _BASE_SMOOTHING * (sum(counts.words) + 1))
    )
    totals = {
        "n_known": arrays.segment_sums(unigram_counts > 0, offsets),
        "base_score": np.add.reduceat(base_log_probs, offsets[:-1]),
    }
    return (
        chunk | totals | {"open": chunk["length"], "score": np.zeros(len(offsets) - 1)}
    )


def _select_lookups(ngrams: list[np.ndarray]) -> tuple[np.ndarray, DistinctNgrams]:
    """Return the indices of the tokens that need a lookup, and their distinct n-grams.

    Contexts containing an unknown word are skipped because their backoff weight is 1.
    """
    lookup_idx = np.flatnonzero(
        np.logical_and.reduce([column > 0 for column in ngrams[:-1]])
    )
    return lookup_idx, DistinctNgrams([column[lookup_idx] for column in ngrams])


def _send_lookups(order: int, router: ShardRouter, row: pa.Table) -> pa.RecordBatch:
    _, lookups = _select_lookups(_pending_ngrams(row, order, router.counts.end_id))
    records = dict(zip(ngram_fields(order), lookups.grams, strict=True))
    return _request_layout(order).scatter(
        router.targets(lookups.grams), row["target"][0].as_py(), records
    )


def _lookup_ngrams(
    order: int, shard: pa.Table, packets: pa.Table
) -> pa.RecordBatch | None:
    """Reply with the count and context total for seen n-grams, or the context's log backoff weight for unseen ones."""
    if not len(packets):
        return None
    table = table_layout(order).unpack(shard)
    *context, word = _request_layout(order).unpack(packets).values()
    context_hashes = hash_ids([table[name] for name in ngram_fields(order)[:-1]])
    request_hashes = hash_ids(context)
    context_idx = arrays.parent_indices(table["followers"])
    ngram_idx = arrays.find_indices(
        hash_ids([table["word"]], context_hashes[context_idx]),
        hash_ids([word], request_hashes),
    )

    # Lookup misses have index -1, which selects the default value appended to each array.
    unseen_idx = np.flatnonzero(ngram_idx < 0)
    log_weights = np.zeros(len(word))
    weight_idx = arrays.find_indices(
        np.append(context_hashes, table["foreign"]), request_hashes[unseen_idx]
    )
    log_weights[unseen_idx] = np.append(table["log_weight"], 0)[weight_idx]
    counts = np.append(table["count"], 0)[ngram_idx]
    totals = np.append(table["total"][context_idx], 0)[ngram_idx]
    return _RESPONSE_LAYOUT.reply(
        packets, {"count": counts, "total": totals, "log_weight": log_weights}
    )


def _back_off(
    order: int,
    router: ShardRouter,
    discounts: list[float],
    row: pa.Table,
    replies: pa.Table,
) -> pa.RecordBatch:
    ngrams = _pending_ngrams(row, order, router.counts.end_id)
    chunk = _document_totals(row, ngrams[-1], router.counts)
    lookup_idx, lookups = _select_lookups(ngrams)
    counts, totals, log_weights = gather_replies(
        _RESPONSE_LAYOUT, replies, router.targets(lookups.grams)
    ).values()
    probs = (counts - discounted_mass(counts, discounts)) / np.maximum(totals, 1)
    token_scores = lookups.spread(np.log10(probs, out=log_weights, where=counts > 0))

    doc_idx = arrays.parent_indices(chunk["open"])
    is_pending = np.ones(len(ngrams[-1]), bool)
    is_pending[lookup_idx] = lookups.spread(counts == 0)
    chunk["score"] = chunk["score"] + np.bincount(
        doc_idx[lookup_idx], token_scores, len(chunk["open"])
    )
    chunk["open"] = np.bincount(doc_idx[is_pending], minlength=len(chunk["open"]))
    pending_ngrams = {
        name: column[is_pending]
        for name, column in zip(ngram_fields(order), ngrams, strict=True)
    }
    return _pending_layout(order - 1).row(
        row["target"][0].as_py(), int(is_pending.sum()), chunk | pending_ngrams
    )


def _finalize_scores(
    counts: WordCounts, discounts: list[float], row: pa.Table
) -> pa.RecordBatch:
    """Score the remaining tokens as unigrams. The unknown word gets all the probability mass freed by discounting."""
    (word_ids,) = _pending_ngrams(row, 1, counts.end_id)
    chunk = _document_totals(row, word_ids, counts)
    unigram_counts = counts.of(word_ids)
    unknown_mass = (
        discounted_mass(counts.counts, discounts) @ counts.words if counts.tokens else 1
    )
    token_scores = np.log10(
        np.where(
            unigram_counts > 0,
            unigram_counts - discounted_mass(unigram_counts, discounts),
            unknown_mass,
        )
        / max(counts.tokens, 1)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "held_out": ~chunk["learned"],
            "n_tokens": chunk["length"],
            "n_known": chunk["n_known"],
            "train_tokens": np.full(len(chunk["open"]), counts.tokens),
            "base_score": chunk["base_score"],
            "score": chunk["score"]
            + np.bincount(
                arrays.parent_indices(chunk["open"]), token_scores, len(chunk["open"])
            ),
        }
    )
