"""Test exact top-k inner product search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from daybrief.definitions import definition_sql
from daybrief.llm import queries, tiles
from daybrief.llm.top_k import ImpactIndex, find_top_matches
from tests.llm import plain
from tests.llm.samples import (
    create_edge_case_embeddings,
    create_embeddings_df,
    random_embeddings,
)
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    measure_shuffle_partition_sizes,
)


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    vectors = plain.quantize_valid_vectors(rows, labelled=False)
    return sorted(
        (query_id, rank, *match)
        for query_id in plain.quantize_valid_vectors(query_rows, labelled=False)
        for rank, match in enumerate(
            plain.rank_by_inner_product(vectors, query_id)[:k], start=1
        )
    )


@given(
    st.data(),
    st.integers(1, 60),
    st.integers(1, 6),
    st.sampled_from([1, 3, 500, 10**9]),
)
def test_shard_search_is_exact_with_mixed_signs_and_ties(
    data, num_rows, num_dims, max_abs_value
):
    values = st.integers(-max_abs_value, max_abs_value)
    matrix = data.draw(arrays(np.int64, (num_rows, num_dims), elements=values))
    query = data.draw(arrays(np.int64, num_dims, elements=values))
    is_candidate = data.draw(arrays(bool, num_rows))
    k = data.draw(st.integers(1, 5))
    result = ImpactIndex.of(matrix).search(query, k, is_candidate)
    expected = sorted(
        (-int(matrix[row] @ query), row) for row in np.flatnonzero(is_candidate)
    )
    assert list(zip(-result.scores, result.rows)) == expected[:k]

    threshold = data.draw(st.sampled_from((matrix @ query).tolist())) + data.draw(
        st.integers(-1, 1)
    )
    result = ImpactIndex.of(matrix).search(query, k, is_candidate, threshold)
    assert result.rows.tolist() == [
        row for negated_score, row in expected[:k] if -negated_score >= threshold
    ]


def test_search_terminates_early_and_rescores_few_vectors_with_skewed_impacts():
    matrix = (
        (np.random.default_rng(1).pareto(1.5, (5000, 40)) * 4)
        .clip(0, 600)
        .astype(np.int64)
    )
    index = ImpactIndex.of(matrix)
    is_candidate = np.ones(len(matrix), bool)
    results = [index.search(query, 5, is_candidate) for query in matrix[:50]]
    for query, result in zip(matrix, results):
        assert (
            result.rows.tolist()
            == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
        )
    total_postings = sum(
        np.count_nonzero(matrix[:, query > 0]) for query in matrix[:50]
    )
    assert sum(result.postings_read for result in results) < total_postings / 4
    assert sum(result.rescored for result in results) < 50 * len(matrix) / 10


@pytest.mark.parametrize("tile_values", [200, 1 << 20])
def test_edge_case_rows_match_brute_force_across_tile_sizes(
    spark, monkeypatch, tile_values
):
    monkeypatch.setattr(tiles, "SHARD_VALUES", tile_values)
    monkeypatch.setattr(tiles, "BLOCK_VALUES", 10 * tile_values)
    rows = create_edge_case_embeddings()
    embeddings_df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(
        find_top_matches(embeddings_df, embeddings_df)
    ) == brute_force_top_k(rows, rows, 5)


def test_threshold_from_prior_shards_reduces_postings_read_and_rescoring():
    matrix = (
        (np.random.default_rng(1).pareto(1.5, (8000, 40)) * 4)
        .clip(0, 600)
        .astype(np.int64)
    )
    index = ImpactIndex.of(matrix[:1000])
    prior_vectors = matrix[1000:-50]
    is_candidate = np.ones(1000, bool)
    baseline = [index.search(query, 5, is_candidate) for query in matrix[-50:]]
    pruned = [
        index.search(query, 5, is_candidate, np.sort(prior_vectors @ query)[-5])
        for query in matrix[-50:]
    ]
    assert sum(result.postings_read for result in pruned) < sum(
        result.postings_read for result in baseline
    )
    assert sum(result.rescored for result in pruned) < sum(
        result.rescored for result in baseline
    )


def test_ties_at_threshold_are_broken_by_id_across_shards(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD_VALUES", 200)
    monkeypatch.setattr(tiles.Tiling, "tile_shape", lambda _: (8, 1))
    rows = create_edge_case_embeddings()
    embeddings_df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(
        find_top_matches(embeddings_df, embeddings_df)
    ) == brute_force_top_k(rows, rows, 5)


def test_fewer_than_k_candidates_returns_all_including_negative_scores(spark):
    embeddings_df = create_embeddings_df(
        spark, [(1, [1.0, 0.0], 0), (2, [-1.0, 0.0], 0), (3, [0.0, 1.0], 0)]
    )
    matches_df = find_top_matches(embeddings_df, embeddings_df.filter("vec_id = 1"))
    assert collect_sorted_rows(matches_df) == [(1, 1, 3, 0), (1, 2, 2, -65536)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = create_embeddings_df(spark, random_embeddings(1, 1))
    empty_df = create_embeddings_df(spark, [])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert collect_sorted_rows(find_top_matches(vectors_df, queries_df)) == []


def test_rejects_scores_that_overflow_int64(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1e30], 0), (2, [-1e30], 0)])
    with pytest.raises(Exception, match="use a smaller scale"):
        find_top_matches(embeddings_df, embeddings_df).collect()


def test_duplicate_vectors_and_one_long_vector_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD_VALUES", 3200)
    rows = [(vec_id, [0.5] * 16, 0) for vec_id in range(2000)] + [(-1, [0.5] * 3000, 0)]
    vectors_df = tiles.quantize_vectors(create_embeddings_df(spark, rows), 256)

    def measure_shard_sizes(shards: list[pa.Table], _: pa.Table) -> pa.Table:
        return pa.table({"size": [tiles.as_matrix(shard).size for shard in shards]})

    sizes_df = tiles.Tiling.plan(vectors_df, vectors_df).meet(
        vectors_df, measure_shard_sizes, "size long"
    )
    assert max(collect_sorted_rows(sizes_df))[0] < 4000


def test_multi_shard_tiles_reduce_shuffle_size_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "SHARD_VALUES", 160)
    monkeypatch.setattr(tiles, "BLOCK_VALUES", 2000)
    rows = random_embeddings(3, 240)
    shuffle_bytes = []
    embeddings_df = create_embeddings_df(spark, rows)
    expected = brute_force_top_k(rows, rows, 5)
    for shape in ((1, 1), (tiles.TILE_SHARDS, tiles.TILE_BLOCKS)):
        monkeypatch.setattr(tiles.Tiling, "tile_shape", lambda _, shape=shape: shape)
        matches_df = find_top_matches(embeddings_df, embeddings_df)
        shuffle_bytes.append(sum(map(sum, measure_shuffle_partition_sizes(matches_df))))
        assert collect_sorted_rows(matches_df) == expected
    assert shuffle_bytes[1] < shuffle_bytes[0] / 2


@given(st.integers(1, 10**5), st.integers(1, 10**3))
def test_tile_shape_is_bounded_and_preserves_parallelism(spark, num_shards, num_blocks):
    shards_per_tile, blocks_per_tile = tiles.Tiling(
        spark.range(0), num_shards, num_blocks
    ).tile_shape()
    target_tiles = tiles.TILES_PER_CORE * spark.sparkContext.defaultParallelism
    assert (
        1 <= shards_per_tile <= tiles.TILE_SHARDS
        and 1 <= blocks_per_tile <= tiles.TILE_BLOCKS
    )
    assert num_shards * num_blocks / (shards_per_tile * blocks_per_tile) >= min(
        num_shards * num_blocks, target_tiles
    )


def test_sample_table_results_match_sql_definition(spark, large_tables):
    cte = f"WITH embeddings AS (FROM '{large_tables}/embeddings.parquet')"
    sql = f"{cte} FROM ({definition_sql(queries.best_matches)})"
    assert (
        assert_matches_sql(queries.best_matches(spark, large_tables), large_tables, sql)
        > 0
    )
