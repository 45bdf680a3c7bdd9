"""Train, persist and apply a Katz backoff n-gram language model.

A model is a directory containing a ``vocabulary``, one table per order from 2 up, and ``settings``, which is written
last. The tables are bucketed by shard, so scoring shuffles lookup requests to them and never shuffles the model.
"""

import math
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from brewline.llm.katz import tables, vocabulary
from brewline.llm.katz.discounts import MAX_DISCOUNTED_COUNT, good_turing_discounts
from brewline.llm.katz.ngrams import ShardRouter
from brewline.llm.katz.scoring import score_corpus
from brewline.llm.support.batches import BLOB_OPTIONS
from brewline.llm.support.corpus import deduplicate_by_id
from brewline.sources import storage
from brewline.sources.workspace import (
    release_materialized,
    release_shuffles,
    get_shuffle_partitions,
)

_LANES_PER_SHARD = 8
_SETTINGS_SCHEMA = """buckets long, shards long, lane_tokens long, counts array<long>, words array<long>, end_id long,
    discounts array<array<double>>"""


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: vocabulary, n-gram tables by order, discounts per order starting at 1, and shard router."""

    vocabulary: DataFrame
    tables: dict[int, DataFrame]
    discounts: list[list[float]]
    router: ShardRouter


def train(
    documents: DataFrame, path: str, order: int = 3, tokens_per_shard: int = 2**20
) -> KatzModel:
    """Count all n-grams in the full ``text`` of each row, without pruning, and write the model to a new directory.

    Tokens are the ASCII-lowercased words followed by an end-of-text token. Each shard is sized for the n-grams of about
    ``tokens_per_shard`` tokens; this does not affect scores. Nulls and duplicates are handled as in ``score``.
    """
    model, corpus = _train(documents, lit(True), path, order, tokens_per_shard)
    release_materialized(corpus)
    return model


def load(spark: SparkSession, path: str) -> KatzModel:
    """Load a model from a directory written by ``train``."""
    settings = spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()

    def read_table(name: str, schema: str) -> DataFrame:
        return storage.read_bucketed(
            spark, f"{path}/{name}", schema, "target", settings.buckets
        )

    orders = range(2, len(settings.discounts) + 1)
    tables_by_order = {
        order: read_table(f"order-{order}", tables.table_layout(order).schema)
        for order in orders
    }
    word_counts = vocabulary.WordCounts(
        settings.counts, settings.words, settings.end_id
    )
    router = ShardRouter(word_counts, settings.shards, settings.lane_tokens)
    return KatzModel(
        read_table("vocabulary", vocabulary.VOCABULARY_SCHEMA),
        tables_by_order,
        settings.discounts,
        router,
    )


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, the log10 probability of its full ``text`` under the model.

    ``n_known`` is how many of its ``n_tokens`` occur among the model's ``train_tokens``. The rest map to a single
    unknown word, which has a high probability, so filters should also consider the out-of-vocabulary rate.
    ``base_score`` is a baseline: the log10 probability under a unigram model with add-0.1 smoothing.

    A null or empty text consists of just the end-of-text token. A model trained on no data scores 0. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the lexicographically greatest text. Empty input gives empty output.
    Other columns are ignored.
    """
    encoded_df, _ = vocabulary.split_words(
        deduplicate_by_id(documents.select("doc_id", "text")), lit(False)
    )
    corpus = vocabulary.translate(encoded_df, model.vocabulary, model.router.shards)
    return score_corpus(corpus, model.tables, model.discounts, model.router).drop(
        "held_out"
    )


def train_and_score(
    documents: DataFrame,
    is_train: Column,
    path: str,
    order: int = 3,
    tokens_per_shard: int = 2**20,
):
    """Run ``train`` on the rows where ``is_train`` is true and ``score`` on all rows, tokenizing only once.

    Rows not used for training are marked ``held_out``.
    """
    model, corpus = _train(documents, is_train, path, order, tokens_per_shard)
    return score_corpus(corpus, model.tables, model.discounts, model.router)


def _train(
    documents: DataFrame, is_train: Column, path: str, order: int, tokens_per_shard: int
):
    """Train and persist the model, and return it along with all documents encoded as its word ids."""
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    num_buckets = get_shuffle_partitions(spark)

    def write_table(df: DataFrame, name: str) -> DataFrame:
        return storage.write_bucketed(
            df, f"{path}/{name}", "target", num_buckets, BLOB_OPTIONS
        )

    encoded_df, num_tokens = vocabulary.split_words(
        deduplicate_by_id(documents), is_train
    )
    num_shards = max(math.ceil(num_tokens / tokens_per_shard), num_buckets)
    word_ids_df, count_of_counts = vocabulary.assign_word_ids(encoded_df, num_shards)
    vocabulary_df = write_table(
        word_ids_df.repartition(num_buckets, "target"), "vocabulary"
    )
    corpus = vocabulary.translate(encoded_df, vocabulary_df, num_shards)
    word_counts = vocabulary.WordCounts(
        list(count_of_counts),
        list(count_of_counts.values()),
        vocabulary.end_id(vocabulary_df),
    )
    router = ShardRouter(
        word_counts, num_shards, max(tokens_per_shard // _LANES_PER_SHARD, 1)
    )

    discounts = [
        good_turing_discounts(
            [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
        )
    ]
    drafts, tables_by_order = {}, {}
    for n in range(2, order + 1):
        draft_df = tables.count_ngrams(
            corpus, n, router, discounts[-1], drafts, is_top=n == order
        )
        release_materialized(
            *(
                drafts.pop(lower_order)
                for lower_order in list(drafts)
                if lower_order < n - 1 or n == order
            )
        )
        release_shuffles(spark)
        discounts.append(good_turing_discounts(tables.count_of_counts(draft_df)))
        tables_by_order[n], drafts[n] = (
            write_table(
                tables.compute_backoff_weights(draft_df, n, router, discounts[-1]),
                f"order-{n}",
            ),
            draft_df,
        )
    release_materialized(*drafts.values())

    partitioning = {
        "buckets": num_buckets,
        "shards": num_shards,
        "lane_tokens": router.lane_tokens,
    }
    settings = pa.Table.from_pylist(
        [partitioning | asdict(word_counts) | {"discounts": discounts}]
    )
    spark.createDataFrame(settings, _SETTINGS_SCHEMA).write.parquet(f"{path}/settings")
    return KatzModel(vocabulary_df, tables_by_order, discounts, router), corpus
