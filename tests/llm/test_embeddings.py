"""Test embedding deduplication and nearest-neighbour search against brute force, using synthetic vectors."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spokeline.llm.embedding_dedup import group_similar_vectors
from spokeline.llm.graph_search import (
    choose_beam_width,
    exact_search,
    compute_recall,
    search,
)
from spokeline.llm.neighbour_graph import (
    build_graph,
    choose_degree,
    read_graph,
    write_graph,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    create_embeddings_df,
    reference_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def pairwise_cosine_similarity(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(np.eye(len(unit_vectors)), -np.inf, unit_vectors @ unit_vectors.T)


@pytest.mark.parametrize("dimensions, decay", [(3, 1.0), (70, 0.95)])
def test_groups_match_brute_force_across_blocks(spark, dimensions, decay):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))
    matrix = centroids[rng.integers(40, size=400)] + 0.22 * rng.normal(
        size=(400, dimensions)
    )
    matrix *= decay ** np.arange(dimensions)
    matrix = rng.permutation(
        np.vstack([matrix, np.repeat(matrix[:1], 200, axis=0), 1e-9 * matrix[:5]])
    )
    adjacency = pairwise_cosine_similarity(matrix) >= 0.95
    groups = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]
    assert to_multiset(
        group_similar_vectors(
            create_embeddings_df(spark, matrix.tolist()), block_size=50
        )
    ) == to_multiset(expected)


def test_similarity_threshold_uses_double_precision(spark):
    threshold_angle = np.arccos(0.95)
    vectors = [
        [np.cos(angle), np.sin(angle)]
        for angle in (0, threshold_angle - 1e-12, -threshold_angle - 1e-12)
    ]
    assert to_multiset(
        group_similar_vectors(create_embeddings_df(spark, vectors))
    ) == to_multiset([(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_grouping_handles_invalid_vectors_duplicate_rows_and_null_ids(spark):
    rows = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        (20, [1.0]),
        (21, [2.0, 0.0]),
        (21, [2.0, 0.0]),
        (None, [1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None]] + [
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
    assert to_multiset(
        group_similar_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        )
    ) == to_multiset(expected)


def test_narrow_beam_has_high_recall_with_dense_cluster(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 12))
    matrix[::3] = matrix[0] + 0.05 * rng.normal(size=(1000, 12))
    embeddings_df = create_embeddings_df(spark, matrix.tolist())
    graph = build_graph(embeddings_df, degree=12, block_size=400)
    adjacency = dict(graph.circles.collect())
    nearest = np.argsort(-pairwise_cosine_similarity(matrix), axis=1)[:, :5]
    assert len(adjacency) == 3000 and max(map(len, adjacency.values())) <= 25
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in adjacency
                for neighbour in nearest[node]
            ]
        )
        >= 0.9
    )

    queries_df = embeddings_df.where("vec_id % 50 = 0")
    exact_df = exact_search(graph, queries_df)
    assert to_multiset(exact_df.drop("score")) == to_multiset(
        (q, r + 1, nearest[q, r]) for q in range(0, 3000, 50) for r in range(5)
    )
    unseen_df = create_embeddings_df(
        spark,
        [
            (-1 - i, vector)
            for i, vector in enumerate(rng.normal(size=(60, 12)).tolist())
        ],
    )
    result_df = search(
        graph, queries_df.union(unseen_df), beam=48, stride=16, min_recall=0
    )
    assert (
        compute_recall(result_df, exact_df) >= 0.95
        and compute_recall(result_df, exact_search(graph, unseen_df)) >= 0.9
    )
    indexed_pdf = result_df.where("query_id >= 0").toPandas()
    assert indexed_pdf.score.tolist() == pytest.approx(
        pairwise_cosine_similarity(matrix)[indexed_pdf.query_id, indexed_pdf.vec_id],
        abs=1e-12,
    )


def test_degree_and_beam_width_increase_with_graph_size():
    sizes = [0, 500_000, 1_000_000, 100_000_000]
    assert all(np.diff([choose_degree(size) for size in sizes]) > 0)
    assert all(np.diff([choose_beam_width(size) for size in sizes]) > 0)


def test_search_widens_beam_when_recall_is_low(spark):
    matrix = np.random.default_rng(7).normal(size=(1800, 24))
    embeddings_df = create_embeddings_df(spark, matrix.tolist())
    results = search(
        build_graph(embeddings_df, degree=6),
        embeddings_df.where("vec_id % 3 = 0"),
        beam=32,
        stride=32,
    ).collect()
    nearest = np.argsort(-pairwise_cosine_similarity(matrix), axis=1)[:, :5]
    assert (
        len(results) == 3000
        and np.mean([row.vec_id in nearest[row.query_id] for row in results]) >= 0.9
    )


def test_search_finds_neighbours_in_disconnected_graph(spark):
    embeddings_df = create_embeddings_df(
        spark, np.random.default_rng(8).normal(size=(200, 8)).tolist()
    )
    graph = build_graph(embeddings_df, max_iterations=0)
    disconnected_graph = replace(
        graph, circles=graph.circles.withColumn("circle", F.array("node"))
    )
    assert to_multiset(search(disconnected_graph, embeddings_df)) == to_multiset(
        exact_search(graph, embeddings_df)
    )


def test_near_duplicates_are_ranked_in_double_precision(spark):
    rng = np.random.default_rng(9)
    clusters = [(30, 1e-5), (700, 1e-4), (700, 1e-5)]
    matrix = np.vstack(
        [
            rng.normal(size=64) / 8 + noise * rng.normal(size=(size, 64))
            for size, noise in clusters
        ]
    )
    embeddings_df = create_embeddings_df(spark, matrix.tolist())
    result_df = search(
        build_graph(embeddings_df), embeddings_df.where("vec_id % 5 = 0"), min_recall=0
    )
    nearest = np.argsort(-pairwise_cosine_similarity(matrix), axis=1)[:, :5]
    assert to_multiset(result_df.drop("score")) == to_multiset(
        (q, r + 1, nearest[q, r]) for q in range(0, 1430, 5) for r in range(5)
    )


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_rows(spark):
    rows = [
        *INVALID_VECTORS,
        *[[1.0, 0.0], [2.0]] * 20,
        (6, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (99, [0.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    result_df = search(
        build_graph(embeddings_df),
        embeddings_df.where(
            F.col("vec_id").isin(0, 4, 6, 99) | F.col("vec_id").isNull()
        ),
        k=3,
    )
    assert to_multiset(result_df) == to_multiset(
        [(6, r, 6 + r, 1.0) for r in (1, 2, 3)]
        + [(99, r, 5 + r, 0.0) for r in (1, 2, 3)]
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [([[1.0]], []), ([[1.0], [-1.0]], [(0, 1, 1, -1.0), (1, 1, 0, -1.0)])],
)
def test_search_with_fewer_than_k_candidates(spark, vectors, expected):
    embeddings_df = create_embeddings_df(spark, vectors)
    assert to_multiset(
        search(build_graph(embeddings_df), embeddings_df)
    ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 40])
def test_graph_round_trip_preserves_search_results(spark, tmp_path, count):
    embeddings_df = create_embeddings_df(
        spark, np.random.default_rng(5).normal(size=(count, 6)).tolist() * 2
    )
    graph = build_graph(embeddings_df)
    path = str(tmp_path / "graph")
    write_graph(graph, path)
    result_df = search(read_graph(spark, path), embeddings_df)
    assert result_df.count() == 10 * count and to_multiset(result_df) == to_multiset(
        exact_search(graph, embeddings_df)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_graph(graph, path)
