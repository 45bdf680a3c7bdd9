"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa

from brewline.llm import near_duplicates, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    documents,
    split_lowercase_words,
    random_words,
    with_edge_case_ids,
)


def brute_force_near_duplicates(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    groups = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if label == high else label
                for doc_id, label in groups.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in groups.items()
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


def test_groups_match_brute_force_for_hot_buckets_chains_and_edge_cases(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_DOCUMENTS_PER_BLOCK", 24)
    rng = random.Random(1)
    base = random_words(rng, 200)
    long_text = random_words(rng, 40_000)
    chain = [random_words(rng, 200)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    hot_bucket_docs = [
        apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(150)
    ]
    # A shared passage hashes these into the same buckets, but only the last few are near-duplicates.
    hot_bucket_docs += [
        long_text[:100] + random_words(rng, suffix_length)
        for suffix_length in [40] * 140 + [14, 12, 10, 10]
    ]
    # One pair has a Jaccard similarity of exactly 0.8; the other is just below it.
    threshold_docs = [
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in zip("aabb", (104, 84, 104, 83))
    ]
    short_docs = [["Two", "words"], ["two", "WORDS"], ["É"], ["é"]]
    word_lists = [
        *chain,
        *hot_bucket_docs,
        *threshold_docs,
        *short_docs,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 400),
            [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        )
    )
    groups_df = near_duplicates.near_duplicate_groups(
        documents(spark, with_edge_case_ids(texts))
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        texts, 5
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = near_duplicates.minhash_signatures(
        *near_duplicates.shingle_sets(pa.array(texts), 1), 160
    )
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01
    assert abs(agreement.std() - np.sqrt(0.8 * 0.2 / 160)) < 0.005


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    input_df = documents(
        spark, [(3, "the same text"), (2, "The same  text"), (9, None), (8, None)]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(input_df)
    assert sorted(deduplicated_df.collect()) == sorted(
        input_df.filter("doc_id != 3").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        queries.near_duplicate_clusters(spark, medium_dir),
        queries.NEAR_COPY_GROUPS_SQL,
        medium_dir,
    )
