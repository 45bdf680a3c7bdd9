"""Build the vocabulary and encode a corpus as chunks of word ids.

Ids start at 1 in descending order of frequency; 0 is reserved for out-of-vocabulary words. Frequent words therefore
take few bytes, and a word's count can be derived from its id and the short list of distinct counts without a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from brewline.llm.support.arrays import lengths_to_offsets
from brewline.llm.support.batches import BLOB_OPTIONS, MEBIBYTE, iter_chunks
from brewline.llm.support.packets import (
    VARINT,
    PacketLayout,
    gather_replies,
    cogroup_by_target,
)
from brewline.llm.support.words import Words
from brewline.operators.ranking import running_total
from brewline.sources.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    release_shuffles,
)

VOCABULARY_SCHEMA = "target long, word long, id long"

# One row per chunk: the per-document fields, followed by the word ids of all tokens.
_DOCUMENT_FIELDS = {"doc_id": np.int64, "length": VARINT, "learned": np.bool_}
CORPUS_LAYOUT = PacketLayout(**_DOCUMENT_FIELDS, id=VARINT)

_ENCODED_LAYOUT = PacketLayout(
    **_DOCUMENT_FIELDS, code=VARINT, word=np.int64, count=VARINT
)
_WORDS_LAYOUT = PacketLayout(word=np.int64, count=VARINT)
_IDS_LAYOUT = PacketLayout(id=VARINT)

_CHUNK_BYTES = 6 * MEBIBYTE
_END_WORD = 0


@dataclass(frozen=True)
class WordCounts:
    """The distinct word counts in descending order, the number of words with each count, and the end-of-text id.

    The distinct counts sum to at most the number of tokens N, so there are fewer than sqrt(2N) of them.
    """

    counts: list[int]
    words: list[int]
    end_id: int

    @cached_property
    def tokens(self) -> int:
        return math.sumprod(self.counts, self.words)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each word id."""
        first_ids, counts, dense_counts = self._steps
        result = dense_counts.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(dense_counts))
        result[rare_idx] = counts[np.searchsorted(first_ids, ids[rare_idx], "right")]
        return result

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_ids = 1 + lengths_to_offsets(self.words)
        counts = np.array([0, *self.counts])
        return (
            first_ids,
            counts,
            np.repeat(counts, np.diff(np.minimum(first_ids, 2**18), prepend=0)),
        )


def split_words(documents: DataFrame, is_train: Column) -> tuple[DataFrame, int]:
    """Tokenize documents into separately dictionary-encoded chunks, and return them with the total token count."""
    texts_df = documents.select(
        "doc_id", "text", coalesce(is_train, lit(False)).alias("learned")
    )
    encoded_df, metrics = materialize_with_metrics(
        texts_df.mapInArrow(_dictionary_encode, _ENCODED_LAYOUT.schema),
        BLOB_OPTIONS,
        tokens=F.sum("size"),
    )
    return encoded_df, metrics["tokens"] or 0


def assign_word_ids(
    encoded_df: DataFrame, shards: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the ``id`` and ``target`` shard of each training ``word``, and the number of words with each count."""
    packets_df = encoded_df.select("target", "word", "count").mapInArrow(
        partial(_scatter_words, shards), _WORDS_LAYOUT.schema
    )
    counts_df = materialize(
        packets_df.groupBy("target").applyInArrow(
            _sum_counts, "target long, word long, count long"
        )
    )
    count_of_counts = dict(
        sorted(counts_df.groupBy("count").agg(count("*")).collect(), reverse=True)
    )
    keyed_df = counts_df.select(
        "target", "word", (-col("count")).alias("rarity"), lit(1).alias("one")
    )
    ranked_df = running_total(keyed_df, ["rarity", "word"], "one", "id")
    release_materialized(counts_df)
    release_shuffles(encoded_df.sparkSession)
    return (
        ranked_df.select("target", "word", (col("id") + 1).alias("id")),
        count_of_counts,
    )


def end_id(vocabulary: DataFrame) -> int:
    """Return the end-of-text token's id, or 0 (unknown) if there was no training text."""
    return vocabulary.filter(col("word") == _END_WORD).agg(F.max("id")).first()[0] or 0


def translate(encoded_df: DataFrame, vocabulary: DataFrame, shards: int) -> DataFrame:
    """Convert encoded chunks to ``CORPUS_LAYOUT`` and release the input. A chunk looks up each distinct word once."""
    requests_df = encoded_df.select("target", "word").mapInArrow(
        partial(_scatter_words, shards), _WORDS_LAYOUT.schema
    )
    replies_df = cogroup_by_target(
        vocabulary, requests_df, _lookup_word_ids, _IDS_LAYOUT.schema
    )
    corpus = materialize(
        cogroup_by_target(
            encoded_df,
            replies_df,
            partial(_apply_word_ids, shards),
            CORPUS_LAYOUT.schema,
        ),
        BLOB_OPTIONS,
        "target",
    )
    release_materialized(encoded_df)
    release_shuffles(encoded_df.sparkSession)
    return corpus


def _dictionary_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_idx, chunk in enumerate(iter_chunks(batches, "text", _CHUNK_BYTES)):
        words = Words(pc.ascii_lower(chunk["text"]))
        codes, distinct_words = pd.factorize(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_WORD)
        )
        lengths = words.counts + 1
        is_train = chunk["learned"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            codes[np.repeat(is_train, lengths)], minlength=len(distinct_words)
        )
        documents = {
            "doc_id": chunk["doc_id"].to_numpy(),
            "length": lengths,
            "learned": is_train,
        }
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_idx
        yield _ENCODED_LAYOUT.row(
            chunk_id,
            len(codes),
            documents | {"code": codes, "word": distinct_words, "count": counts},
        )


def _scatter_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, chunk_id in enumerate(batch["target"].to_pylist()):
            records = _ENCODED_LAYOUT.unpack(
                batch[row_idx : row_idx + 1], *batch.column_names[1:]
            )
            yield _WORDS_LAYOUT.scatter(records["word"] % shards, chunk_id, records)


def _sum_counts(packets: pa.Table) -> pa.Table:
    sums = (
        pa.table(_WORDS_LAYOUT.unpack(packets))
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    sums = sums.filter(pc.greater(sums["count_sum"], 0))
    target = pa.repeat(packets["target"][0], len(sums))
    return pa.table(
        {"target": target, "word": sums["word"], "count": sums["count_sum"]}
    )


def _lookup_word_ids(known: pa.Table, asked: pa.Table) -> pa.RecordBatch:
    word_idx = pc.index_in(
        _WORDS_LAYOUT.unpack(asked, "word")["word"], known["word"].combine_chunks()
    )
    return _IDS_LAYOUT.reply(
        asked, {"id": known["id"].take(word_idx).fill_null(0).to_numpy()}
    )


def _apply_word_ids(shards: int, row: pa.Table, replies: pa.Table) -> pa.RecordBatch:
    chunk = _ENCODED_LAYOUT.unpack(row, *_DOCUMENT_FIELDS, "code", "word")
    ids = gather_replies(_IDS_LAYOUT, replies, chunk["word"] % shards)["id"][
        chunk["code"]
    ]
    return CORPUS_LAYOUT.row(row["target"][0].as_py(), len(ids), chunk | {"id": ids})
