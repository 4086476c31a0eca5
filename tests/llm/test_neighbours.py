"""Tests for nearest neighbour search against brute force."""

import json
import logging
from collections import defaultdict

import numpy as np
import pytest

from graphdocs.llm import neighbours, routing
from graphdocs.llm.jobs import similar_vectors, table
from graphdocs.workspace import small_table
from tests.llm.corpus import column
from tests.support import connect, rows


def make_vectors_df(spark, pairs):
    return small_table(spark, pairs, "vec_id bigint, embedding array<double>")


def brute_force_knn(
    vectors_by_id: dict, query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array(list(vectors_by_id))
    vectors = np.array(list(vectors_by_id.values()))
    query = np.array(vectors_by_id[query_id])
    similarities = (
        (vectors * query).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(query)
    )
    return [
        (ids[i], similarities[i])
        for i in np.lexsort((ids, -similarities))[: k + 1]
        if ids[i] != query_id
    ][:k]


def hits_by_query(result) -> dict[int, list[tuple[int, float]]]:
    hits = defaultdict(list)
    for query_id, rank, vec_id, score in rows(result):
        hits[query_id].append((vec_id, score))
        assert rank == len(hits[query_id])
    return hits


def recall(hits: dict, vectors_by_id: dict) -> float:
    return np.mean(
        [
            vec_id in dict(hits[query_id])
            for query_id in hits
            for vec_id, _ in brute_force_knn(vectors_by_id, query_id, 5)
        ]
    )


@pytest.fixture(scope="module")
def stored(large_data) -> dict:
    return dict(
        zip(
            *(
                column(large_data, "embeddings", name)
                for name in ("vec_id", "embedding")
            ),
            strict=True,
        )
    )


def test_job_meets_recall_target_with_exact_scores(spark, large_data, stored):
    result = similar_vectors(spark, large_data)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    hits = hits_by_query(result)
    assert {query_id: len(query_hits) for query_id, query_hits in hits.items()} == {
        vec_id: 5 for vec_id in stored if vec_id % 50 == 0
    }
    assert recall(hits, stored) >= 0.95
    for query_id, query_hits in hits.items():
        exact_scores = dict(brute_force_knn(stored, query_id, len(stored)))
        assert query_hits == [
            (vec_id, pytest.approx(exact_scores[vec_id], abs=1e-14))
            for vec_id, _ in query_hits
        ]


def test_measured_recall_generalizes_to_held_out_queries(spark, large_data, stored):
    embeddings = table(spark, large_data, "embeddings")
    index = neighbours.build_index(embeddings, sample_size=1_000)
    recalls = neighbours.measure_recall(index, embeddings.filter("vec_id % 2 = 0"), 5)
    probes = 1 + sum(measured_recall < 0.95 for measured_recall in recalls)
    assert sum(index.sizes) == len(stored)
    assert probes < 0.85 * len(index.sizes)
    assert (
        recall(
            hits_by_query(
                neighbours.search(
                    index, embeddings.filter("vec_id % 10 = 1"), 5, probes
                )
            ),
            stored,
        )
        > 0.9
    )


def test_graph_partitions_are_balanced_and_router_recovers_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.normal(3, size=(16, 24))
    points = routing.normalize_rows(
        centroids[np.arange(2_400) % 16] + 0.3 * rng.normal(size=(2_400, 24))
    )
    graph = routing.build_knn_graph(points)
    partition_ids = routing.partition_graph(points, graph, 8)
    assert np.bincount(partition_ids).max() <= 331
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85
    routes = routing.fit_router(points[:800], 8).likeliest(points, 2)
    assert (routes[graph, :1] == routes[:, None, :]).any(axis=2).mean() > 0.95


def test_skewed_partition_is_salted_and_ties_break_by_lowest_id(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(neighbours, "CELL_NUMBERS", 8 * 25)
    points = np.random.default_rng(2).normal(size=(300, 8))
    vectors_by_id = {
        vec_id: list(points[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(300)
    }
    index = neighbours.build_index(
        make_vectors_df(spark, vectors_by_id.items()), n_partitions=3
    )
    hits = hits_by_query(
        neighbours.search(
            index, make_vectors_df(spark, list(vectors_by_id.items())[:60]), 5, probes=3
        )
    )
    assert {
        query_id: [vec_id for vec_id, _ in query_hits]
        for query_id, query_hits in hits.items()
    } == {
        query_id: [vec_id for vec_id, _ in brute_force_knn(vectors_by_id, query_id, 5)]
        for query_id in range(60)
    }


def test_top_k_is_exact_without_rescanning_scores_per_rank():
    scanned_sizes = []

    class ArgmaxSpy(np.ndarray):
        def argmax(self, **kwargs):
            scanned_sizes.append(self.size)
            return np.asarray(self).argmax(**kwargs)

    # Small integers give exact dot products, with many ties and duplicates.
    points = np.random.default_rng(3).integers(-2, 3, size=(2_001, 5)).astype(float)
    ids = np.arange(2_001) // 2
    query_idx, candidate_idx = neighbours._top_k_pairs(
        10, ids[:50], points[:50].view(ArgmaxSpy), ids, points
    )
    scores = np.where(ids[:50, None] == ids, -np.inf, points[:50] @ points.T)
    assert [candidate_idx[query_idx == n].tolist() for n in range(50)] == np.argsort(
        -scores, kind="stable"
    )[:, :10].tolist()
    assert 0 < sum(scanned_sizes) < scores.size


def test_ignores_invalid_rows_and_extra_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [3e-300, 4e-300]),
        (1, [3e-300, 4e-300]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score", "4 AS partition"
    )
    assert rows(
        neighbours.nearest_neighbours(vectors_df, vectors_df.filter("vec_id <> 2"), 5)
    ) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 1, pytest.approx(0.6)),
        (0, 3, 2, -1),
        (1, 1, 0, pytest.approx(0.6)),
        (1, 2, 2, pytest.approx(-0.6)),
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]])
def test_returns_no_hits_without_candidates(spark, pairs):
    assert neighbours.nearest_neighbours(
        make_vectors_df(spark, pairs), make_vectors_df(spark, pairs), 5
    ).isEmpty()
