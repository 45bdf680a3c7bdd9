"""End-to-end pipeline tests on a corpus seeded with cases for each stage. The toxic word is made up."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from brewline.sources.workspace import materialize
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, random_prose
from tests.support import overridden

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "source"], pa.string()),
    "n_chars": pa.int64(),
}
LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}


def write_corpus(data_dir, rows, labels):
    documents = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    for name, schema, records in (
        ("documents", DOCUMENT_SCHEMA, documents),
        ("labels", LABEL_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema, record)) for record in records], pa.schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: "\n".join(random_prose(rng, 8) for _ in range(3))
        for doc_id in range(150)
    } | {150: random_prose(rng, 4000)}
    toxic = {doc_id: f"{random_prose(rng, 12)} Zwyxol!" for doc_id in range(200, 230)}
    low_quality = {
        doc_id: random_prose(rng, 12).replace(" ", "### ") for doc_id in range(300, 330)
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 400))
    duplicates = {500: clean[0], 501: f"{clean[1]} More."}
    unique_text = random_prose(rng, 20)
    texts = (
        clean
        | toxic
        | low_quality
        | edge_cases
        | duplicates
        | {600: f"{clean[2].splitlines()[1]}\n{unique_text}"}
    )
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in clean | toxic | low_quality
        if doc_id % 4
    ]
    data_dir = write_corpus(
        tmp_path, [*texts.items(), (3, clean[3]), (None, clean[4])], labels
    )

    df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )
    expected_dtypes = df.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, [toxic, low_quality | edge_cases, duplicates, {}]
    ):
        df, remaining_ids = materialize(
            stage(spark, df, data_dir)
        ), remaining_ids - set(dropped)
        assert df.dtypes == expected_dtypes
        assert {row.doc_id for row in df.collect()} - {None} == remaining_ids
    actual = sorted((row.doc_id, row.text, row.n_chars) for row in df.collect())
    assert actual == [
        (doc_id, text, len(text))
        for doc_id, text in (clean | {600: unique_text}).items()
    ]
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, df, data_dir).collect()
    } == remaining_ids


@pytest.mark.parametrize("rows", [[], [(1, random_prose(random.Random(2), 9))]])
def test_run_cleans_up_intermediate_outputs(spark, tmp_path, rows):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path / "work")}):
            packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, []))
    assert packed_df.count() == len(rows)
    assert len(list((tmp_path / "work" / "brewline").iterdir())) == 1
