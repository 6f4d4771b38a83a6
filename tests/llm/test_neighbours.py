"""Tests for one-bit quantisation and vector search against exact, brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from tallybridge.llm.neighbours import Quantiser, build_index, search
from tallybridge.llm.queries import nearest_embeddings, read_input
from tests.llm.corpus import table


def embeddings(spark, rows):
    vectors_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return vectors_df.selectExpr(
        "*", "0 AS vector", "0 AS score", "0 AS code", "0 AS query_id"
    )


def recall_at_k(neighbours, vectors: np.ndarray, query_ids, k: int) -> float:
    hits = 0
    for query_id in query_ids:
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    assert len(neighbours) == k * len(query_ids)
    return hits / len(neighbours)


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 1, (5000, 100)) * rng.uniform(0.5, 2, (5000, 1))
    quantiser = Quantiser(
        vectors.mean(axis=0), np.linalg.qr(rng.normal(size=(100, 100)))[0]
    )
    codes, *scalars = quantiser.encode(vectors)
    query = rng.normal(size=100)
    estimates, std_errors = quantiser.estimate(query, codes, *scalars)
    z_scores = (estimates - vectors @ query) / std_errors
    assert codes.shape == (5000, 2)
    assert abs(z_scores.mean()) < 0.1 and 0.9 < z_scores.std() < 1.1


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = read_input(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    neighbours = nearest_embeddings(spark, large_dir).collect()
    vectors = np.array([row.embedding for row in rows])
    assert recall_at_k(neighbours, vectors, range(0, len(rows), 20), 20) >= 0.97


def test_recall_across_many_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0.5, 1, (900, 70)) * rng.lognormal(0, 0.5, (900, 1))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = search(
        build_index(vectors_df, 50),
        vectors_df.filter("vec_id < 400"),
        5,
        block_values=20_000,
    )
    assert recall_at_k(neighbours_df.collect(), vectors, range(400), 5) >= 0.97


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    random_vectors = np.random.default_rng(3).normal(0, 0.1, (600, 8)).tolist()
    vectors_df = embeddings(spark, enumerate(random_vectors + [[1.0, -2.0] * 4] * 300))
    neighbours = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 601"), 3
    ).collect()
    assert sorted(neighbours) == [
        (601, 1, 600, 20.0),
        (601, 2, 602, 20.0),
        (601, 3, 603, 20.0),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
        (12, [3.0, 1.0]),
    ]
    vectors_df = embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [5.0, 5.0])]
    )
    assert sorted(
        search(build_index(vectors_df), vectors_df.filter("vec_id <> 12"), 20).collect()
    ) == [
        (10, 1, 12, 3.0),
        (10, 2, 11, -2.0),
        (11, 1, 10, -2.0),
        (11, 2, 12, -5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert search(build_index(vectors_df), vectors_df, 20).collect() == []
