"""Tests for cross-polytope LSH search against a brute-force baseline."""

import math

import numpy as np
import pytest

from launchodds.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from launchodds.llm.vector_search import SearchPlan, VectorIndex, find_cheapest_plan
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_records

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[dict], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate result scores and ranking, then return recall@k. IDs are row indices into `vectors`."""
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        neighbours = sorted(
            (row["rank"], row["vec_id"], row["score"])
            for row in results
            if row["query_id"] == query_id
        )
        ranks, ids, actual_scores = zip(*neighbours, strict=True)
        assert (
            ranks == tuple(range(1, k + 1))
            and query_id not in ids
            and len(set(ids)) == k
        )
        assert actual_scores == pytest.approx(scores[list(ids)], abs=1e-12) and list(
            actual_scores
        ) == sorted(actual_scores, reverse=True)
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores)[:k]) & set(ids))
    return hits / k / len(query_ids)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("buckets", [1, 256, 5000])
def test_probes_start_at_primary_bucket_and_are_distinct(buckets):
    hasher = CrossPolytopeHash.sized(20, buckets, 3, 1)
    vectors = np.random.default_rng(1).normal(size=(3000, 20))
    probes = hasher.probes(vectors, 10)
    assert np.array_equal(probes[:, :, :1], hasher.probes(4 * vectors, 1))
    assert np.array_equal(probes[:, :, :4], hasher.probes(vectors, 4))
    assert all(len(set(row.ravel())) == 30 for row in probes)
    assert 2**hasher.bits / 3 < len(set(probes[:, 0, 0])) <= 2**hasher.bits


def test_probes_are_prefix_of_full_bucket_ranking():
    hasher = CrossPolytopeHash.sized(16, 2**12, 2, 1)
    vectors = np.random.default_rng(1).normal(size=(50, 16))
    ranked_buckets = hasher.probes(vectors, 2**12)
    assert sorted(ranked_buckets[0, 0]) == list(range(2**12))
    assert np.array_equal(hasher.probes(vectors, 100), ranked_buckets[:, :, :100])


def test_cheapest_plan_balances_table_and_probe_costs():
    required_probes = np.array(
        [[9, 9, 8, 2], [1, 7, 7, 7], [math.inf, 30, 20, 3], [math.inf] * 4]
    )
    assert find_cheapest_plan(
        required_probes, 0.75, table_cost=100, probe_cost=1
    ) == SearchPlan(tables=3, probes=20)
    assert find_cheapest_plan(
        required_probes, 0.75, table_cost=10, probe_cost=1
    ) == SearchPlan(tables=4, probes=3)
    assert find_cheapest_plan(
        required_probes, 0.5, table_cost=100, probe_cost=1
    ) == SearchPlan(tables=3, probes=8)
    assert (
        find_cheapest_plan(required_probes, 0.8, table_cost=100, probe_cost=1) is None
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.5])
def test_recall_is_at_least_90_percent(spark, spread_of_lengths):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(
        0, spread_of_lengths, (1500, 1)
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = collect_records(
        VectorIndex(vectors_df, tables=8).search(
            vectors_df.where("vec_id % 10 = 0"), 10, sample_size=50
        )
    )
    assert compute_recall(actual, vectors, range(0, 1500, 10), 10) >= 0.9


def test_skewed_bucket_of_identical_vectors_breaks_ties_by_lowest_id(
    spark, as_if_large
):
    vectors_df = create_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(120)], VECTORS_SCHEMA
    )
    actual = collect_records(
        VectorIndex(vectors_df, tables=2, block_rows=16).search(
            vectors_df.where("vec_id % 3 = 1"), 3
        )
    )
    expected = {
        query_id: [0, 2, 3] if query_id == 1 else [0, 1, 2]
        for query_id in range(1, 120, 3)
    }
    assert sorted((row["query_id"], row["rank"], row["vec_id"]) for row in actual) == [
        (query_id, rank, vec_id)
        for query_id, ids in expected.items()
        for rank, vec_id in enumerate(ids, start=1)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-1.0, -2.0]),
        (12, [3.0]),
        (12, [4.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
        ),
        "score",
        "rank",
        "buckets",
    )
    actual = collect_records(
        VectorIndex(vectors_df, tables=1).search(vectors_df.where("vec_id <= 10"))
    )
    assert sorted(tuple(row.values()) for row in actual) == [
        (10, 1, 12, 3.0),
        (10, 2, 11, -5.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = VectorIndex(create_df(spark, [], VECTORS_SCHEMA))
    assert (
        index.search(create_df(spark, [(1, [0.0, 1.0])], VECTORS_SCHEMA)).count() == 0
    )
