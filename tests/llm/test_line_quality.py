"""Tests for line labelling against brute force, and for quality predictions against held-out labels."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brewline.llm import line_quality, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    table,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def path_score(path, scores, transitions):
    return np.dot(path, scores) + sum(
        transitions[a, b] for a, b in itertools.pairwise(path)
    )


@pytest.fixture(scope="module")
def model(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels").filter("doc_id % 3 = 0")
    return line_quality.train_line_model(
        queries.read_table(spark, large_dir, "documents"), labels_df
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        scores, transitions = rng.normal(size=8), rng.normal(size=(2, 2))
        best = [
            max(
                itertools.product((0, 1), repeat=len(doc_scores)),
                key=lambda path: path_score(path, doc_scores, transitions),
            )
            for doc_scores in (scores[:1], scores[1:])
        ]
        assert line_quality.viterbi(
            scores, np.array([0, 1, 1, 8]), transitions
        ).tolist() == [*best[0], *best[1]]


def test_chain_loss_matches_brute_force_and_numerical_gradient():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(9, 3))
    labels = rng.random(9) < 0.5
    offsets = np.array([0, 1, 1, 6, 9])
    params = rng.normal(size=7)
    expected = 0.05 * params @ params
    for start, end in itertools.pairwise(offsets):
        potentials = features[start:end] @ params[:3], params[3:].reshape(2, 2)
        path_scores = [
            path_score(path, *potentials)
            for path in itertools.product((0, 1), repeat=end - start)
        ]
        expected += np.logaddexp.reduce(path_scores) - path_score(
            labels[start:end].astype(int), *potentials
        )
    loss, gradient = line_quality.chain_loss(features, offsets, labels, params)
    perturbed_losses = [
        line_quality.chain_loss(features, offsets, labels, params + 1e-6 * axis)[0]
        for axis in np.eye(7)
    ]
    assert loss == pytest.approx(expected)
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        gradient, abs=1e-4
    )


def test_metrics_match_reference_on_edge_cases(spark, model):
    long_text = "\n".join(random_prose(random.Random(i % 2500), 3) for i in range(3000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\na b \na b\r\n\n \na b",
        "a a a a",
        "x y z\nx y z | #1 <b>",
        long_text,
    ]
    rows = [*enumerate(texts), (None, "a a a a"), (3, "one")]
    actual = line_quality.assess_quality(documents(spark, rows), model).collect()
    assert Counter(tuple(row)[:7] for row in actual) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual if row.kept] == [len(texts) - 1]


def test_filters_documents_by_content_line_ratio(spark, model):
    rng = random.Random(3)

    def make_menu_line():
        return " | ".join(word * 3 for word in random_prose(rng, 3).split())

    mostly_prose = "\n".join(
        [make_menu_line(), "", *(random_prose(rng, 9) for _ in range(5))]
    )
    mostly_menu = "\n".join(
        [random_prose(rng, 9), *(make_menu_line() for _ in range(5))]
    )
    input_df = documents(spark, enumerate([mostly_prose, mostly_menu]))
    prose_row, menu_row = sorted(line_quality.assess_quality(input_df, model).collect())
    assert (prose_row.boilerplate_lines, menu_row.boilerplate_lines) == (
        [0],
        [1, 2, 3, 4, 5],
    )
    assert not menu_row.base_failed
    assert (
        line_quality.filter_by_quality(input_df, model).collect()
        == input_df.filter("doc_id = 0").collect()
    )


def test_predictions_match_held_out_labels(spark, large_dir, model):
    predictions_df = line_quality.assess_quality(
        queries.read_table(spark, large_dir, "documents"), model
    )
    labels_df = queries.read_table(spark, large_dir, "labels").filter("doc_id % 3 != 0")
    labelled_pdf = (
        predictions_df.join(labels_df, "doc_id").toPandas().query("not base_failed")
    )
    keep_rate = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_untrained_model_labels_every_line_as_content(spark):
    input_df = documents(spark, [(1, random_prose(random.Random(4), 9))])
    untrained_model = line_quality.train_line_model(
        input_df, table(spark, [], doc_id=pa.int64(), quality=pa.int32())
    )
    assert (
        line_quality.assess_quality(input_df, untrained_model).first().content_share
        == 1
    )
    assert (
        line_quality.assess_quality(documents(spark, []), untrained_model).count() == 0
    )
