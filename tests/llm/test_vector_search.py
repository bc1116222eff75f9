"""Test ball tree search against brute-force inner product search."""

from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm.ball_tree import NO_SCORE, BallTree, TopKResults
from lapsewatch.llm.queries import nearest_vectors
from lapsewatch.llm.vector_search import top_inner_products
from tests.llm.corpus import assert_matches_sql, collect_row_counts


def brute_force_top_k(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results.update(
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )
    return results


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(nearest_vectors(spark, corpus), "nearest_vectors", corpus)


def test_sharded_search_matches_brute_force_with_duplicate_vectors(spark):
    points = np.random.default_rng(0).integers(-3, 4, (300, 4))
    points[::3] = [3, 3, -1, 0]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::2]),
        make_vectors_df(spark, rows),
        k=5,
        shard_values=100,
    )
    assert collect_row_counts(result_df) == brute_force_top_k(rows[::2], rows, 5)


def test_handles_duplicate_ragged_and_large_magnitude_vectors_with_fewer_than_k_candidates(
    spark,
):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 3, -1]),
        (3, [1]),
        (3, [1]),
        (4, []),
        (2**63 - 1, [-1, 2, 3]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (None, [9]), (6, None)])
    assert collect_row_counts(
        top_inner_products(vectors_df, vectors_df, k=20)
    ) == brute_force_top_k(rows, rows, 20)


@pytest.mark.parametrize("spread", [0, 3])
def test_bounds_prune_most_candidates_in_clustered_shard(spread):
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (8, 16))[rng.integers(8, size=4000)]
    points = points + rng.integers(-spread, spread + 1, points.shape)
    ids = np.arange(4000)
    top_k = TopKResults(np.full((50, 10), NO_SCORE), np.full((50, 10), NO_SCORE))
    num_scored = BallTree.build(points.astype(float), ids, leaf_points=32).search(
        points[:50] * 1.0, ids[:50], top_k
    )
    scores = points[:50] @ points.T
    np.fill_diagonal(scores, -(10**9))
    assert (top_k.ids == np.argsort(-scores, kind="stable")[:, :10]).all()
    assert num_scored < 0.35 * scores.size
