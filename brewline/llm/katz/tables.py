"""Build the n-gram table for one order: a draft with counts first, then backoff weights once the discounts are known.

A table has one row per shard, holding its contexts in lexicographic order along with their followers (the words seen
after each context). A chunk sends each distinct n-gram once. Below the highest order, it receives their corpus-wide
counts and forwards them with the next order's n-grams, where they are used to compute the lower-order probability mass
already covered by each context's followers (``taken``).
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, sequence, transform

from brewline.llm.katz.discounts import MAX_DISCOUNTED_COUNT, discounted_mass
from brewline.llm.katz.ngrams import (
    DistinctNgrams,
    ShardRouter,
    ngram_fields,
    extract_ngrams,
    hash_ids,
    lag_values,
)
from brewline.llm.katz.vocabulary import CORPUS_LAYOUT
from brewline.llm.support import arrays
from brewline.llm.support.batches import BLOB_OPTIONS
from brewline.llm.support.packets import (
    VARINT,
    PacketLayout,
    gather_replies,
    cogroup_by_target,
    apply_per_target,
)
from brewline.sources.workspace import materialize

_NUM_COUNT_BINS = MAX_DISCOUNTED_COUNT + 2
_COUNTS_LAYOUT = PacketLayout(count=VARINT)
_WEIGHTS_LAYOUT = PacketLayout(total=VARINT, log_weight=np.float64, foreign=np.int64)

# Extra columns in each draft shard: its partial count-of-counts, its partial sums for contexts that span multiple
# shards, and its replies to the chunks.
_DRAFT_EXTRA_COLUMNS = """spectrum array<long>,
    shared array<struct<context: long, home: long, lanes: long, total: long, taken: double, bins: array<long>>>,
    replies array<struct<target: long, origin: long, size: long, count: binary>>"""


def table_layout(order: int) -> PacketLayout:
    """Return the table layout: ``followers``, ``total`` and ``log_weight`` per context; word and count per follower.

    ``foreign`` holds the hashes of contexts that can be looked up in this shard but whose followers are all in other
    shards. Their weights are stored after those of the local contexts.
    """
    return PacketLayout(
        **dict.fromkeys([*ngram_fields(order), "count", "followers"], VARINT),
        **_WEIGHTS_LAYOUT.fields,
    )


def count_ngrams(
    corpus: DataFrame,
    order: int,
    router: ShardRouter,
    lower_discounts: list[float],
    drafts: dict[int, DataFrame],
    is_top: bool,
) -> DataFrame:
    """Count one order's n-grams into a draft table. ``drafts`` holds the previous two orders, excluding unigrams."""
    schema = _record_layout(order).schema
    if drafts:
        reply_dfs = [
            draft_df.select(inline("replies"), lit(lower_order).alias("order"))
            for lower_order, draft_df in drafts.items()
        ]
        packets_df = cogroup_by_target(
            corpus,
            reduce(DataFrame.union, reply_dfs),
            partial(_scatter_ngrams, order, router),
            schema,
        )
    else:
        packets_df = apply_per_target(
            corpus, partial(_scatter_ngrams, order, router, replies=None), schema
        )
    count_shard = partial(_count_shard_ngrams, order, router, lower_discounts, is_top)
    draft_df = apply_per_target(
        packets_df,
        count_shard,
        f"{_draft_layout(order).schema}, {_DRAFT_EXTRA_COLUMNS}",
    )
    return materialize(draft_df, BLOB_OPTIONS, "target")


def count_of_counts(draft_df: DataFrame) -> list[int]:
    """Return the number of distinct n-grams with each count below ``_NUM_COUNT_BINS``."""
    return [
        num_ngrams or 0
        for num_ngrams in draft_df.agg(
            *(F.sum(col("spectrum")[count]) for count in range(_NUM_COUNT_BINS))
        ).first()
    ]


def compute_backoff_weights(
    draft_df: DataFrame, order: int, router: ShardRouter, discounts: list[float]
) -> DataFrame:
    """Add backoff weights to a draft. Sums for contexts that span shards are aggregated and sent back to each shard."""
    freed_mass = sum(
        col("bins")[count] * discount for count, discount in enumerate(discounts)
    )
    by_context = draft_df.select(inline("shared")).groupBy("context", "home", "lanes")
    sums_df = by_context.agg(
        F.sum("total").alias("total"),
        F.sum("taken").alias("taken"),
        F.sum(freed_mass).alias("spare"),
    )
    target_shards = transform(
        sequence(lit(0), col("lanes") - 1),
        lambda lane: (col("home") + lane) % router.shards,
    )
    replicated_sums_df = sums_df.select(
        explode(target_shards).alias("target"), "context", "total", "taken", "spare"
    )
    counts_df = draft_df.drop("spectrum", "shared", "replies")
    return cogroup_by_target(
        counts_df,
        replicated_sums_df,
        partial(_compute_shard_weights, order, discounts),
        table_layout(order).schema,
    )


def _record_layout(order: int) -> PacketLayout:
    return PacketLayout(
        **dict.fromkeys(
            [*ngram_fields(order), "count", "lower_count", "lower_total"], VARINT
        )
    )


def _draft_layout(order: int) -> PacketLayout:
    return PacketLayout(
        **dict.fromkeys([*ngram_fields(order), "count", "followers"], VARINT),
        taken=np.float64,
    )


def _scatter_ngrams(
    order: int, router: ShardRouter, row: pa.Table, replies: pa.Table | None
) -> pa.RecordBatch:
    chunk = CORPUS_LAYOUT.unpack(row)
    end_id = router.counts.end_id
    ids = chunk["id"][np.repeat(chunk["learned"], chunk["length"])]
    lengths = chunk["length"][chunk["learned"]]

    def get_counts_by_token(lower_order: int) -> np.ndarray:
        lower_ngrams = DistinctNgrams(extract_ngrams(ids, lengths, lower_order, end_id))
        lower_replies = replies.filter(pc.equal(replies["order"], lower_order))
        return lower_ngrams.spread(
            gather_replies(
                _COUNTS_LAYOUT, lower_replies, router.targets(lower_ngrams.grams)
            )["count"]
        )

    # Unigram counts are omitted because they can be derived from the word ids.
    lower_columns = {}
    if order > 2:
        lower_columns["lower_count"] = get_counts_by_token(order - 1)
    if order > 3:
        num_texts = router.counts.of(np.array([end_id]))[0]
        lower_columns["lower_total"] = lag_values(
            get_counts_by_token(order - 2), lengths, num_texts
        )
    distinct = DistinctNgrams(extract_ngrams(ids, lengths, order, end_id))
    records = dict(zip(ngram_fields(order), distinct.grams, strict=True)) | {
        "count": distinct.copies
    }
    records |= {
        name: values[distinct.example] for name, values in lower_columns.items()
    }
    return _record_layout(order).scatter(
        router.targets(distinct.grams), row["target"][0].as_py(), records
    )


def _count_shard_ngrams(
    order: int,
    router: ShardRouter,
    lower_discounts: list[float],
    is_top: bool,
    packets: pa.Table,
) -> pa.RecordBatch:
    records = _record_layout(order).unpack(packets)
    distinct = DistinctNgrams([records.pop(name) for name in ngram_fields(order)])
    *context, word = distinct.grams
    counts = distinct.sum(records["count"])

    lower_count = (
        records["lower_count"][distinct.example]
        if order > 2
        else router.counts.of(word)
    )
    if order > 3:
        lower_total = records["lower_total"][distinct.example]
    else:
        lower_total = (
            router.counts.of(context[0]) if order == 3 else router.counts.tokens
        )
    context_starts = np.flatnonzero(arrays.run_start_mask(*context))
    seen_mass = np.add.reduceat(
        (lower_count - discounted_mass(lower_count, lower_discounts)) / lower_total,
        context_starts,
    )

    context, num_followers = [column[context_starts] for column in context], np.diff(
        context_starts, append=len(word)
    )
    draft_columns = dict(zip(ngram_fields(order), [*context, word], strict=True))
    draft_columns |= {"count": counts, "followers": num_followers, "taken": seen_mass}
    replies = (
        _COUNTS_LAYOUT.reply(packets[:0], {})
        if is_top
        else _COUNTS_LAYOUT.reply(packets, {"count": distinct.spread(counts)})
    )
    extra_columns = {
        "spectrum": np.bincount(
            np.minimum(counts, _NUM_COUNT_BINS), minlength=_NUM_COUNT_BINS
        ),
        "shared": _shared_context_sums(
            router, context, num_followers, counts, seen_mass
        ),
        "replies": replies.to_struct_array(),
    }
    row = _draft_layout(order).row(
        packets["target"][0].as_py(), len(word), draft_columns
    )
    for name, values in extra_columns.items():
        row = row.append_column(name, arrays.list_array(values, [0, len(values)]))
    return row


def _shared_context_sums(
    router: ShardRouter,
    context: list,
    num_followers: np.ndarray,
    counts: np.ndarray,
    seen_mass: np.ndarray,
):
    """Return this shard's partial sums for contexts that span shards. ``bins`` is a histogram of follower counts."""
    first_shards, lanes = router.homes(context)
    salted_idx = np.flatnonzero(lanes > 1)
    salted_counts = counts[np.repeat(lanes > 1, num_followers)]
    bin_idx = arrays.parent_indices(
        num_followers[salted_idx]
    ) * _NUM_COUNT_BINS + np.minimum(salted_counts, _NUM_COUNT_BINS - 1)
    return arrays.struct_array(
        context=hash_ids([column[salted_idx] for column in context]),
        home=first_shards[salted_idx],
        lanes=lanes[salted_idx],
        total=arrays.segment_sums(
            salted_counts, arrays.lengths_to_offsets(num_followers[salted_idx])
        ),
        taken=seen_mass[salted_idx],
        bins=arrays.list_array(
            np.bincount(bin_idx, minlength=len(salted_idx) * _NUM_COUNT_BINS),
            np.arange(len(salted_idx) + 1) * _NUM_COUNT_BINS,
        ),
    )


def _compute_shard_weights(
    order: int, discounts: list[float], row: pa.Table, shared: pa.Table
) -> pa.Table | None:
    """Compute each context's backoff weight: mass freed by discounting / lower-order mass of its unseen words."""
    if not len(row):
        return None
    context_fields = ngram_fields(order)[:-1]
    draft = _draft_layout(order).unpack(
        row, *context_fields, "count", "followers", "taken"
    )
    context_starts = arrays.lengths_to_offsets(draft["followers"])[:-1]
    local_hashes = hash_ids([draft[name] for name in context_fields])
    shared_hashes = shared["context"].to_numpy()
    shared_idx = arrays.find_indices(shared_hashes, local_hashes)
    foreign_idx = np.setdiff1d(
        np.arange(len(shared_hashes)), shared_idx[shared_idx >= 0]
    )

    def get_global_sums(name: str, local_sums: np.ndarray) -> np.ndarray:
        shared_sums = np.append(shared[name].to_numpy(), 0)
        return np.append(
            np.where(shared_idx >= 0, shared_sums[shared_idx], local_sums),
            shared_sums[foreign_idx],
        )

    total = get_global_sums("total", np.add.reduceat(draft["count"], context_starts))
    freed_mass = get_global_sums(
        "spare",
        np.add.reduceat(discounted_mass(draft["count"], discounts), context_starts),
    )
    unseen_mass = np.maximum(
        1 - get_global_sums("taken", draft["taken"]), np.finfo(float).eps
    )
    weight_columns = {
        "total": total,
        "log_weight": np.log10(freed_mass / total / unseen_mass),
        "foreign": shared_hashes[foreign_idx],
    }
    weights_row = _WEIGHTS_LAYOUT.row(0, 0, weight_columns)
    counts_row = row.drop_columns("taken")
    return pa.table(
        [*counts_row.columns, *(weights_row[name] for name in weight_columns)],
        [*counts_row.column_names, *weight_columns],
    )
