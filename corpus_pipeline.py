"""Pipeline that filters, deduplicates and packs raw documents into training windows.

Each stage consumes the previous stage's output. All but the last return the columns of ``documents``.
The two filters are trained on the labelled documents in the corpus directory. Every stage processes texts of any length
without truncation, ignores extra columns regardless of name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from brewline.llm import line_quality, near_duplicates, packing, repeats, toxicity
from brewline.llm.queries import read_table, resolve_tokenizer_path
from brewline.sources.workspace import (
    retain_materialized,
    materialize,
    release_materialized,
    release_shuffles,
    temporary_results,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Rows are scored independently, so duplicate rows and null ids pass through. Null and empty texts are non-toxic.
    """
    model = toxicity.train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate. Exactly 50% content passes.

    Rows are evaluated independently, so duplicate rows and null ids pass through. Null and empty texts are too short.
    """
    model = line_quality.train_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return line_quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents that share at least 80% of their five-word shingles.

    All null and empty texts are kept. Rows with a null id are dropped; for duplicate ids, the text that sorts last is kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.MinHashConfig(shingle_words=5, min_percent=80)
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and recompute ``n_chars``.

    Documents left empty are kept, and null texts stay null. Ids are handled as in ``drop_near_duplicates``.
    """
    deduplicated = repeats.remove_repeats(docs, window=50)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks and pack them into 2,048-token windows with the same source mix.

    Null or empty text yields only the EOS token, and null counts as a source. Document ids are handled as in ``remove_repeats``.
    """
    chunks = packing.pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, window=2048
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_results(spark):
            previous_docs, docs = docs, retain_materialized(
                materialize(stage(spark, docs, sf_dir))
            )
        release_materialized(previous_docs)
        release_shuffles(spark)
    return docs
