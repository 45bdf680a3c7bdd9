"""Tests for vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from brewline.llm import queries
from brewline.llm.vector_search import build_index, quantise, search
from tests.llm.samples import assert_equals_sql, table


def make_vectors_df(spark, rows):
    embeddings = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return quantise(
        embeddings.selectExpr("*", "'extra' AS vector", "1 AS scaled", "2 AS block")
    )


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_search_is_exact_across_files_with_ties_and_invalid_rows(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    valid = [
        *rng.normal(size=(200, 7)).tolist(),
        *[[1.0] * 7] * 150,
        [],
        [0.0] * 7,
        [5.0],
        [1.0] * 12,
        [1e7, -1e7],
    ]
    rows = list(enumerate(valid, -20))
    invalid = [None, [None, 1.0], [math.nan], [math.inf, 0.0], [1e30]]
    vectors = make_vectors_df(
        spark,
        [
            *rows,
            *enumerate(invalid, 900),
            (None, [9.0]),
            rows[0],
            (rows[1][0], [-99.0]),
        ],
    )
    results = search(
        build_index(vectors, vectors_per_file=130), vectors, k=5, queries_per_block=200
    )
    assert sorted(tuple(row)[:4] for row in results.collect()) == sorted(
        brute_force_top_k(rows, 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [])], [(0, [1.0]), (1, [-2.0]), (2, [0.5])]])
def test_search_returns_all_neighbours_when_fewer_than_k(spark, rows):
    vectors = make_vectors_df(spark, rows)
    results = search(build_index(vectors), vectors).collect()
    assert sorted(tuple(row)[:4] for row in results) == sorted(
        brute_force_top_k(rows, 20)
    )


def test_search_prunes_most_exact_vector_reads(spark):
    vectors = make_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(0, 0.2, (6000, 24)).tolist())
    )
    results = search(build_index(vectors), vectors.filter("vec_id < 40"), k=10)
    assert max(row.vectors_read for row in results.collect()) < 600


def test_later_rounds_preserve_ties_and_complete_partial_top_k(spark):
    rows = list(
        enumerate(
            np.random.default_rng(3).integers(-1, 2, (210, 3)).astype(float).tolist(),
            -50,
        )
    )
    vectors = make_vectors_df(spark, rows)
    results = search(build_index(vectors, vectors_per_file=3), vectors, k=12)
    assert sorted(tuple(row)[:4] for row in results.collect()) == sorted(
        brute_force_top_k(rows, 12)
    )


def test_running_top_k_prunes_reads_in_later_files(spark):
    vectors = make_vectors_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(4000, 8)).tolist())
    )
    results = search(
        build_index(vectors, vectors_per_file=80), vectors.filter("vec_id < 40"), k=20
    )
    # Searching each file independently would read at least k vectors per file.
    assert np.median([row.vectors_read for row in results.collect()]) < 20


def test_search_rejects_zero_k(spark):
    vectors = make_vectors_df(spark, [(0, [1.0])])
    with pytest.raises(ValueError, match="at least one"):
        search(build_index(vectors), vectors, k=0)


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    assert_equals_sql(
        queries.nearest_vectors(spark, medium_dir),
        queries.NEAREST_VECTORS_SQL,
        medium_dir,
    )
