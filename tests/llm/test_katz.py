"""Tests for the sharded Katz backoff model against a recursive in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from brewline.llm import queries
from brewline.llm.katz import model as katz
from brewline.llm.katz.discounts import good_turing_discounts
from brewline.llm.katz.ngrams import ShardRouter
from brewline.llm.katz.vocabulary import WordCounts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    with_edge_case_ids,
)

BEGIN, END = " begin", " end"


def extract_ngrams(text, order):
    tokens = [*[BEGIN] * (order - 1), *split_lowercase_words(text), END]
    return [
        (tuple(tokens[i - order + 1 : i]), tokens[i])
        for i in range(order - 1, len(tokens))
    ]


def build_reference_model(texts, order):
    successors, discounts = defaultdict(Counter), {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        spectrum = Counter(counts.values())
        discounts[n] = good_turing_discounts([spectrum[count] for count in range(7)])
        for (context, word), count in counts.items():
            successors[context][word] = count

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - math.fsum(
            probability(context, word) for word in successors[context]
        )
        return leftover_mass / (
            1
            - math.fsum(
                probability(context[1:], word)
                for word in successors[context]
                if context
            )
        )

    @cache
    def probability(context, word):
        if count := successors[context][word]:
            return (count - discounts[len(context) + 1][min(count, 6)]) / successors[
                context
            ].total()
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    return probability, successors[()]


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_with_sharded_contexts(
    spark, many_partitions, tmp_path, order
):
    texts = dict(
        enumerate(
            [
                *generate_zipf_texts(1, 200),
                " ".join(generate_zipf_texts(2, 300)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -9,
        )
    )
    probability, counts = build_reference_model(
        [text for doc_id, text in texts.items() if doc_id % 5], order
    )
    input_df = documents(spark, with_edge_case_ids(texts))
    scores = katz.train_and_score(
        input_df, col("doc_id") % 5 != 0, str(tmp_path / "model"), order, 1500
    ).collect()

    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for row in scores:
        ngrams, total = extract_ngrams(texts[row.doc_id], order), counts.total()
        base_score = sum(
            math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for _, word in ngrams
        )
        assert row[1:5] == (
            row.doc_id % 5 == 0,
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            total,
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(
            sum(math.log10(probability(*ngram)) for ngram in ngrams)
        )
    for context, _ in extract_ngrams(texts[5], order):
        assert math.fsum(
            probability(context, word) for word in [*counts, "unknown"]
        ) == pytest.approx(1, abs=1e-9)


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    train_texts = generate_zipf_texts(3, 80)
    test_texts = generate_zipf_texts(4, 20)
    path = str(tmp_path / "the model")
    katz.train(documents(spark, enumerate(train_texts)), path, order=2)
    probability, _ = build_reference_model(train_texts, 2)
    expected = [
        sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text, 2))
        for text in test_texts
    ]
    scores_df = katz.score(
        documents(spark, enumerate(test_texts)), katz.load(spark, path)
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


def test_discounts_match_katz_formula_and_reserve_singleton_mass():
    spectrum = [0, 1000, 300, 140, 80, 52, 36]
    discounts = good_turing_discounts(spectrum)
    cutoff_correction = 6 * 36 / 1000
    assert 1 - discounts[1] == pytest.approx(
        (2 * 300 / 1000 - cutoff_correction) / (1 - cutoff_correction)
    )
    assert np.dot(discounts[:6], spectrum[:6]) == pytest.approx(1000)


@pytest.mark.parametrize(
    "spectrum",
    [[0] * 7, [0, 5, 0, 0, 0, 0, 0], [0, 1, 9, 1, 9, 1, 9], [0, 90, 20, 7, 8, 1, 1]],
)
def test_discounts_stay_between_zero_and_count_for_irregular_spectrum(spectrum):
    assert all(
        0 < discount < count
        for count, discount in enumerate(good_turing_discounts(spectrum))
        if count
    )


def test_successors_of_hot_context_are_sharded_evenly():
    router = ShardRouter(
        WordCounts([10**6, 1], [2, 50_000], end_id=1), shards=50, lane_tokens=1000
    )
    successors = np.arange(3, 50_003)
    assert (
        np.bincount(
            router.targets([successors * 0 + 1, successors * 0 + 2, successors])
        ).max()
        == 1000
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_empty_training_set_yields_zero_scores(spark, tmp_path, rows):
    scores = katz.train_and_score(
        documents(spark, rows), lit(False), str(tmp_path / "model")
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * len(rows)


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.backoff_scores(spark, medium_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0
