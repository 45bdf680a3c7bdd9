"""Predefined queries that run each operator on a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``. Queries
for operators with large outputs return digests, which can be used to compare runs. The ``*_SQL`` constants are the
equivalent DuckDB queries.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from brewline.llm import (
    chat,
    line_quality,
    near_duplicates,
    packing,
    piece_codec,
    repeats,
    token_store,
    toxicity,
    vector_search,
)
from brewline.llm.katz.model import train_and_score
from brewline.llm.support.tokenizing import ID_BYTES
from brewline.sources.workspace import work_folder

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines, and whether it has enough content to keep."""
    documents = read_table(spark, data_dir, "documents")
    model = line_quality.train_line_model(
        documents, read_table(spark, data_dir, "labels")
    )
    return line_quality.assess_quality(documents, model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    matches = vector_search.search(
        vector_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
    return matches.drop("vectors_read")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using 4-word shingles."""
    minhash_config = near_duplicates.MinHashConfig(shingle_words=4)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash_config
    )


NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS s
    FROM split WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(s) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reached AS (SELECT doc_id, doc_id AS other FROM split UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = piece_codec.encode_documents(
        read_table(spark, data_dir, "documents"), model_path, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, stratified by source, and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = repeats.remove_repeats(documents, window=50, with_counts=True)
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATS_REMOVED_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest(list_transform(range(1, len(words) - 48), lambda i: md5(array_to_string(words[i:i + 49], ' ')))) AS run
    FROM split
), starts AS (SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on 90% of the documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_and_score(
        documents, ~_is_held_out(10), work_folder(spark, "language-model"), order=3
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the turns and loss-span text parsed back from the output."""
    parts = chat.format_conversations(turns)
    with_loss_text = parts.withColumn(
        "trained", chat.extract_trained_text(col("text"), col("loss_spans"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        chat.join_parts(with_loss_text, "text", "trained")
        .withColumn("turns", chat.parse_turns(col("text")))
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, using a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", _is_held_out(5).alias("held_out"), "score", "predicted", "sentences"
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return the position and checksum of each."""
    path = work_folder(spark, "token-store")
    vocab_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, vocab_path, end_id=2
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _is_held_out(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == 0
