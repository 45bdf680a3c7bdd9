"""Tests for sentence-level toxicity scores learned from document labels. The toxic words are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from brewline.llm import queries, toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_prose, table

TOXIC_WORDS = ["zwyxol", "Zwyxer", "fjuqqa"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    suffixes = [
        (
            f"{random_prose(rng, 1)[:-1]} {rng.choice(TOXIC_WORDS)}!"
            if doc_id % 6 == 0
            else ""
        )
        for doc_id in range(400)
    ]
    texts = [f"{random_prose(rng, rng.randint(1, 9))} {suffix}" for suffix in suffixes]
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id == 7)) for doc_id in range(400)]
    rows = [*enumerate(texts), (None, "zwyxol"), (400, None), (0, texts[0])]
    return toxicity.train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, [*labels, (400, 1), (1, None)])
    )


def test_noisy_or_gradient_matches_numerical_gradient():
    confidence = [1.0, 0.5, 0.1]
    features = ([0, 1, 1, 2, 0], [0.0, 0.5, 1.0, 2.0, 0.0], [0, 0, 1, 2, 3])
    data = [
        np.array(values)
        for values in (
            confidence,
            *features,
            [0, 0, 1, 2],
            [True, False, True, True, False],
        )
    ]
    params = np.random.default_rng(1).normal(size=6)
    loss, gradient = toxicity.noisy_or_loss(*data, params)
    perturbed_losses = np.array(
        [toxicity.noisy_or_loss(*data, params + 1e-6 * axis)[0] for axis in np.eye(6)]
    )
    assert (perturbed_losses - loss) / 1e-6 == pytest.approx(gradient, abs=1e-4)


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Ünïcode 🙂 first. You (FJUQQA), go!\nA calm line\n  such zwyxolé words"
    actual = (
        toxicity.score_toxicity(documents(spark, [(1, "é. é."), (2, text)]), model)
        .filter("doc_id = 2")
        .first()
    )
    toxic_sentences = [
        text[sentence.start : sentence.start + sentence.length]
        for sentence in actual.sentences
    ]
    assert toxic_sentences == ["You (FJUQQA), go!", "such zwyxolé words"]
    clean_probability = np.prod(
        [1 - sentence.score for sentence in actual.sentences]
    ) / (1 + np.exp(model.leak))
    assert (actual.score, actual.predicted) == (pytest.approx(1 - clean_probability), 1)


def test_long_documents_cause_no_false_negatives_or_positives(spark, model):
    long_text = random_prose(random.Random(2), 20_000)
    input_df = documents(
        spark,
        [
            *enumerate([f"{long_text} Fjuqqa.", long_text, *EDGE_CASE_TEXTS]),
            (None, "calm"),
            (5, "one"),
        ],
    )
    assert [
        row.doc_id
        for row in toxicity.score_toxicity(input_df, model).collect()
        if row.predicted
    ] == [0]
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert (
        filtered_df.columns == input_df.columns
        and filtered_df.count() == input_df.count() - 1
    )


def test_scores_text_with_invalid_utf8(spark, model):
    # The text deliberately starts with invalid UTF-8 bytes.
    input_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FFC3'), ' fjuqqa') AS text"
    )
    assert toxicity.score_toxicity(input_df, model).first().predicted == 1


def test_untrained_model_gives_all_texts_the_same_non_toxic_score(spark):
    input_df = documents(spark, enumerate([None, "zwyxol"]))
    untrained_model = toxicity.train_toxicity_model(input_df, make_labels_df(spark, []))
    (score,) = {
        row.score
        for row in toxicity.score_toxicity(input_df, untrained_model).collect()
    }
    assert 0 < score < 0.5
    assert toxicity.score_toxicity(documents(spark, []), untrained_model).count() == 0


def test_predictions_match_held_out_labels(spark, large_dir):
    scores_df = (
        queries.toxicity_scores(spark, large_dir).filter("held_out").drop("sentences")
    )
    labelled_pdf = scores_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rate = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.85 and positive_rate[0] < 0.01
