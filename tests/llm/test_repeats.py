"""Tests for repeated-passage removal against a brute-force lookup of all word windows."""

import random

import pytest

from brewline.llm import queries, repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    random_words,
    with_edge_case_ids,
    split_words,
)


def brute_force_remove_repeats(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize("window", [7, 50])
def test_removal_matches_brute_force_for_all_alignments_and_frequent_passages(
    spark, many_partitions, window
):
    rng = random.Random(window)
    source = random_words(rng, 20_000)
    passage = random_words(rng, window + 3)

    def make_padding():
        return rng.choices("ab", k=rng.randrange(window))

    word_lists = [
        source,
        source,
        ["la"] * 700,
        ["la"] * (window + 9),
        ["la"] * (window - 1),
        ["x", "y", "z"] * 300,
    ]
    word_lists += [
        make_padding() + source[i : i + window + rng.randint(-2, 2)] + make_padding()
        for i in range(0, 9000, 101)
    ]
    word_lists += [
        make_padding() + passage[rng.randrange(6) :] + make_padding()
        for _ in range(150)
    ]
    word_lists += [source[: 4 * window]] * 40
    word_lists += [
        [word if rng.random() > 1 / window else "edit" for word in source[:600]]
        for _ in range(20)
    ]
    texts = dict(
        zip(
            rng.sample(range(-(10**6), 10**15), 400),
            [*map(" ".join, word_lists), *EDGE_CASE_TEXTS],
        )
    )
    rows = repeats.remove_repeats(
        documents(spark, with_edge_case_ids(texts)), window, with_counts=True
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )
    assert actual == list(brute_force_remove_repeats(texts, window))


@pytest.mark.parametrize(
    "passage",
    [["tick", "tock"] * 300, [f"w{i}" for i in range(600)]],
    ids=["loop", "plain"],
)
def test_common_passage_shuffles_one_row_per_document(spark, monkeypatch, passage):
    original_merge = repeats._merge
    merge_input_counts = []
    monkeypatch.setattr(
        repeats,
        "_merge",
        lambda df: merge_input_counts.append(df.count()) or original_merge(df),
    )
    texts = [" ".join([f"lead{offset}"] * offset + passage) for offset in range(40)]
    actual = repeats.repeated_spans(
        documents(spark, enumerate(texts)).coalesce(1)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (offset, offset, offset + 600, 0) for offset in range(1, 40)
    ]
    assert merge_input_counts == [39]


@pytest.mark.parametrize("overlap", [0, 6])
def test_window_spanning_two_repeats_is_matched_in_later_documents(spark, overlap):
    words = [f"w{i}" for i in range(32 - overlap)]
    word_lists = [words[:16], words[16 - overlap :], words, words[9:17]]
    actual = repeats.repeated_spans(
        documents(spark, enumerate(map(" ".join, word_lists))), 8
    ).collect()
    assert sorted(map(tuple, actual)) == [(2, 0, len(words), 0), (3, 0, 8, 2)]


def test_removes_maximal_spans_and_preserves_other_text_and_columns(spark):
    texts = [
        "a b c d e f a b c d",
        " é\n\nb  c\td e f\nrest  stays ",
        "a b c d",
        "x a b c d ",
        None,
    ]
    input_df = documents(spark, enumerate(texts))
    assert sorted(map(tuple, repeats.repeated_spans(input_df, 4).collect())) == [
        (1, 1, 6, 0),
        (2, 0, 4, 0),
        (3, 1, 5, 0),
    ]
    actual = sorted(repeats.remove_repeats(input_df, 4).collect())
    assert [row.text for row in actual] == [
        texts[0],
        " é\n\nrest  stays ",
        "",
        "x ",
        None,
    ]
    assert [row[2:] for row in actual] == [
        row[2:] for row in sorted(input_df.collect())
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        queries.repeats_removed(spark, medium_dir),
        queries.REPEATS_REMOVED_SQL,
        medium_dir,
    )
