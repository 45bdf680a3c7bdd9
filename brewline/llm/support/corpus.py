"""DataFrame preprocessing steps shared by corpus operators."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from brewline.sources.workspace import materialize, materialize_with_metrics


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose output references rows by id.

    Rows with a null id are dropped. For duplicate ids, the row with the maximum ``content_col`` value is kept.
    Only the id column is shuffled unless duplicates exist.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    keyed_rows = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content_col], xxhash64(to_json("row"))))
    return materialize(keyed_rows.groupBy(key).agg(max_row.alias("row"))).select(
        "row.*"
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    max_bytes: int,
):
    """Return a pseudo-random sample of labelled documents as distinct ``text`` values with a boolean ``label``.

    The sample is limited to ``max_docs`` ids and ``max_bytes`` of text. Null ids, labels and texts are ignored. If an
    id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    by_id = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_labels = broadcast(by_id.orderBy("draw").limit(max_docs))
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
    )
    sample, metrics = materialize_with_metrics(texts, size=F.sum(octet_length("text")))
    if (metrics["size"] or 0) > max_bytes:
        draws, sizes = zip(
            *sorted(sample.select("draw", octet_length("text")).collect()), strict=True
        )
        cutoff = next(
            draw
            for draw, total in zip(draws, accumulate(sizes), strict=True)
            if total > max_bytes
        )
        sample = sample.filter(col("draw") < cutoff)
    return sample.select("text", "label")
