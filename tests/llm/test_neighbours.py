"""Tests for nearest-neighbour search over learned partitions, checked against a brute-force scan in NumPy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from pledgecast.llm import queries, routing
from pledgecast.llm.neighbours import (
    IndexSettings,
    PartitionIndex,
    _cap_duplicate_vectors,
)
from tests.llm import corpus
from tests.support import assert_same_rows, read_records, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id][0]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(nearest, start=1)
        )


def make_clustered_vectors(n_rows, n_clusters=16):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_clusters, 24))
    return routing.normalise_vectors(
        centres[np.arange(n_rows) % n_clusters] + 0.4 * rng.normal(size=(n_rows, 24))
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_records(large_dir, "embeddings")
    }
    expected = list(
        brute_force_neighbours(
            list(vectors.items()), [n for n in vectors if n % 20 == 0], 20
        )
    )
    actual = sorted(collect_sorted_rows(queries.nearest_neighbours(spark, large_dir)))
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in expected
    ) and recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    dot_products = [
        np.dot(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-12)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    neighbours = routing.build_knn_graph(make_clustered_vectors(1600), degree=10)
    partition_ids = routing.partition_graph(neighbours, 16, seed=0)
    assert (
        set(Counter(partition_ids).values()) == {100}
        and (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.1
    )
    assert set(Counter(routing.partition_graph(neighbours, 7, seed=0)).values()) == {
        228,
        229,
    }


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(4000).tolist()))
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    index = PartitionIndex.build(
        vectors_df, IndexSettings(partitions=16, sample_rows=1000, audit_queries=50)
    )
    queries_df = vectors_df.filter("vec_id < 200")
    assert (
        index.vectors.count() == 4000
        and index.recall_by_probes(queries_df, 10)[2] > 0.96
    )
    assert (
        recall(
            collect_sorted_rows(index.search(queries_df, 10)),
            list(brute_force_neighbours(rows, range(200), 10)),
        )
        >= 0.9
    )


def test_probing_all_partitions_is_exact_with_many_duplicates(spark, as_if_large):
    matrix = make_clustered_vectors(600) * np.random.default_rng(1).uniform(
        0.1, 9, (600, 1)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    index = PartitionIndex.build(vectors_df, IndexSettings(partitions=6, block_rows=40))
    assert_same_rows(
        collect_sorted_rows(
            index.search(vectors_df.filter("vec_id < 90"), 5, probes=6)
        ),
        brute_force_neighbours(rows, range(90), 5),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_caps_duplicate_vectors_without_changing_results(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("as_if_large")
    duplicates = [(1, [1.0, 1.0])] * 50 + [(n, [1.0, 1.0]) for n in range(2, 1000)]
    rows = [*duplicates, (1000, [3.0, 0.0]), (1001, [0.0, -1.0])]
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    assert index.vectors.count() == len(rows)
    assert sorted(
        row.vec_id for row in _cap_duplicate_vectors(index.vectors, 3).collect()
    ) == [1, 1, 1, 2, 3, 4, 1000, 1001]
    assert_same_rows(
        collect_sorted_rows(index.search(vectors_df, 3)),
        brute_force_neighbours(rows, range(1, 1002), 3),
    )


def test_duplicates_do_not_change_learned_partitions(spark):
    rows = list(enumerate(make_clustered_vectors(400).tolist()))
    duplicates = [(n, rows[0][1]) for n in range(400, 600)]
    baseline_router, router_with_duplicates = (
        PartitionIndex.build(corpus.table(spark, data, VECTORS_SCHEMA)).router
        for data in (rows, rows + duplicates)
    )
    assert baseline_router.n_partitions == 12 and np.array_equal(
        baseline_router.weights, router_with_duplicates.weights
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [(10, None), (11, []), (12, [0.0, -0.0]), (13, [1.0, None])]
    invalid_rows += [(14, [1.0, math.nan]), (15, [-math.inf, 1.0])]
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.5, 0.0]),
        (3, [0.5, 0.0]),
        (None, [9.0, 9.0]),
        *invalid_rows,
    ]
    vectors_df = corpus.with_clashing_columns(corpus.table(spark, rows, VECTORS_SCHEMA))
    assert collect_sorted_rows(
        PartitionIndex.build(vectors_df).search(vectors_df, 20)
    ) == [
        *[(1, 1, 3, 0.5), (1, 2, 3, 0.5), (1, 3, 2, -3.0)],
        *[(2, 1, 3, -1.5), (2, 2, 3, -1.5), (2, 3, 1, -3.0)],
        *[(3, 1, 1, 0.5), (3, 2, 2, -1.5)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])] * 5000])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    assert (
        PartitionIndex.build(vectors_df, IndexSettings(sample_rows=10))
        .search(vectors_df, 3)
        .count()
        == 0
    )
