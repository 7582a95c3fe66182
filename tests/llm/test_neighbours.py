"""Tests for the approximate nearest-neighbour index against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from daybrief.llm import neighbours, queries
from daybrief.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from daybrief.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
    search,
)
from tests.llm.samples import create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(matrix: np.ndarray, query_ids) -> list[tuple]:
    """Return the ten nearest neighbours for each row index in ``query_ids``."""
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:10]
        results += [
            (query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)
        ]
    return results


def generate_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 5, (30, 12))[rng.integers(0, 30, num_rows) ** 2 // 30]
    return (centres + rng.normal(size=centres.shape)).astype(np.float32)


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    vectors = generate_clustered_vectors(8000).astype(float)
    centroids = fit_balanced_centroids(vectors, 200)
    nearest = squared_distances(vectors, centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 4 * 8000 / 200
    actual, distances = CentroidGraph.of(centroids).nearest(vectors, 24)
    assert (actual[:, 0] == nearest).mean() > 0.99 and (np.diff(distances) >= 0).all()


def test_recall_on_sample_embeddings(spark, large_tables):
    table = pq.read_table(f"{large_tables}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = collect_sorted_rows(queries.nearest_vectors(spark, large_tables))
    exact = brute_force_neighbours(matrix, range(0, len(matrix), 100))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
    assert all(
        score == pytest.approx(math.dist(matrix[a], matrix[b]))
        for a, _, b, score in actual
    )


def test_clustered_vectors_are_replicated_and_need_few_probes(spark):
    matrix = generate_clustered_vectors(6000)
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = neighbours.build_index(vectors_df)
    exact_df = find_exact_neighbours(vectors_df, queries_df)
    assert_same_rows(
        collect_sorted_rows(exact_df),
        brute_force_neighbours(matrix, range(0, 6000, 20)),
    )
    assert (
        index.postings.select("vec_id").distinct().count()
        == 6000
        < index.list_sizes.sum()
    )
    assert (
        index.beam < len(index.list_sizes) / 5
        and recall(search(index, queries_df), exact_df) >= 0.9
    )


def test_recall_holds_when_every_sampled_vector_is_a_centroid(spark):
    matrix = np.random.default_rng(7).normal(size=(3000, 64)).astype(np.float32)
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    settings = neighbours.IndexSettings(list_size=30, sample_values=100 * 64)
    index = neighbours.build_index(vectors_df, settings)
    assert (
        recall(search(index, queries_df), find_exact_neighbours(vectors_df, queries_df))
        >= 0.95
    )
    assert len(index.list_sizes) == 100 and 1.01 < index.pruning_ratio < 2


def test_handles_skew_from_duplicate_vectors_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHELF_VALUES", 12 * 100)
    matrix = generate_clustered_vectors(1200)
    matrix[::3] = matrix[0]
    vectors_df = create_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 3 = 0"))
    assert collect_sorted_rows(result_df) == brute_force_neighbours(
        matrix, range(0, 1200, 3)
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    matrix = generate_clustered_vectors(6000)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, rows + rows[:1] * 20, VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df)
    postings_df, list_sizes = neighbours.contenders(index, 10)
    candidate_ids = collect_sorted_rows(
        postings_df.filter("vec_id % 3 = 0").select("vec_id").distinct()
    )
    assert (
        candidate_ids == [(n,) for n in range(0, 33, 3)]
        and postings_df.count() == list_sizes.sum()
    )
    result_df = search(index, vectors_df.filter("vec_id IN (0, 30, 5997)"))
    assert collect_sorted_rows(result_df) == brute_force_neighbours(
        matrix, (0, 30, 5997)
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0]), (3, [-3.0, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 4), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("NOT vec_id <=> 3"))
    )
    assert actual == [(1, 1, 2, 3.0), (1, 2, 3, 4.0), (2, 1, 1, 3.0), (2, 2, 3, 5.0)]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, indexed, asking):
    vectors_df, queries_df = (
        create_df(spark, [(1, [1.0])][:num_rows], VECTORS_SCHEMA)
        for num_rows in (indexed, asking)
    )
    result_df = find_nearest_neighbours(vectors_df, queries_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.count() == 0
    )


def test_finds_neighbours_for_mixed_dimension_vectors(spark):
    rows = [(n, [1.0, float(n)]) for n in range(5)] + [
        (100, [1.0] * 3),
        (101, [1.0, 1.0, 3.0]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = [(0, n, n, float(n)) for n in range(1, 5)] + [(100, 1, 101, 2.0)]
    assert (
        collect_sorted_rows(find_nearest_neighbours(vectors_df, queries_df)) == expected
    )
    assert (
        collect_sorted_rows(find_exact_neighbours(vectors_df, queries_df)) == expected
    )
    with pytest.raises(ValueError, match="lengths"):
        neighbours.build_index(vectors_df)


def test_postings_read_grow_sublinearly_when_list_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_VALUES", 4 * 10_000)
    read_counts = []
    for num_rows in (10_000, 40_000):
        vectors_df = create_df(
            spark,
            list(enumerate(generate_clustered_vectors(num_rows)[:, :4].tolist())),
            VECTORS_SCHEMA,
        )
        queries_df = vectors_df.filter("vec_id % 100 = 0")
        index = neighbours.build_index(
            vectors_df, neighbours.IndexSettings(max_lists=4)
        )
        assert index.postings.count() == index.list_sizes.sum() < 1.2 * num_rows
        assert (
            recall(
                search(index, queries_df), find_exact_neighbours(vectors_df, queries_df)
            )
            >= 0.95
        )
        read_counts.append(neighbours.postings_read(index, queries_df))
    assert read_counts[1] < 2 * read_counts[0] < 2 * 10_000 / 4
