"""Tests for hard-negative mining against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from daybrief.llm import tiles
from daybrief.llm.hard_negatives import ColumnStore, MiningConfig, mine_hard_negatives
from tests.llm import plain
from tests.llm.samples import (
    create_edge_case_embeddings,
    create_embeddings_df,
    random_embeddings,
)
from tests.support import collect_sorted_rows


def brute_force_triples(
    rows: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = plain.quantize_valid_vectors(rows, labelled=True)
    triples = []
    for anchor, (label, _) in vectors.items():
        scored = plain.rank_by_inner_product(vectors, anchor)
        positives = [pair for pair in scored if vectors[pair[0]][0] == label]
        for positive, positive_score in positives[: config.positives]:
            hard_negatives = [
                (candidate, score)
                for candidate, score in scored
                if vectors[candidate][0] != label
                and config.min_percent * positive_score
                <= 100 * score
                <= config.max_percent * positive_score
            ]
            for rank, (negative, score) in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triples)


@given(st.data(), st.integers(1, 60), st.integers(1, 20), st.sampled_from([1, 3, 40]))
def test_scan_keeps_top_k_per_score_range(data, num_rows, dimension, max_value):
    values = st.integers(-max_value, max_value)
    matrix = data.draw(arrays(np.int64, (num_rows, dimension), elements=values))
    anchor = data.draw(arrays(np.int64, dimension, elements=values))
    is_candidate = data.draw(arrays(bool, num_rows))
    k = data.draw(st.integers(1, 4))
    scores = matrix @ anchor
    bounds = data.draw(
        arrays(np.int64, (2, 3), elements=st.sampled_from([0, *scores.tolist()]))
    )
    lows, highs = np.sort(bounds, axis=0)

    result = ColumnStore.of(matrix).scan(anchor, is_candidate, lows, highs, k)
    assert result.scores.tolist() == scores[result.rows].tolist()
    for low, high, top_k in zip(lows, highs, result.firsts(lows, highs, k)):
        in_range = [
            row for row in np.flatnonzero(is_candidate) if low <= scores[row] <= high
        ]
        assert (
            result.rows[top_k].tolist()
            == sorted(in_range, key=lambda row: -scores[row])[:k]
        )


def test_scan_skips_most_values_when_few_dimensions_dominate():
    scales = 1000 * 0.8 ** np.random.default_rng(1).permutation(64) + 1
    matrix = (np.random.default_rng(2).normal(size=(5000, 64)) * scales).astype(
        np.int64
    )
    positive_score = int(np.sort(matrix @ matrix[0])[-5])
    score_range = np.array([3 * positive_score // 10]), np.array(
        [9 * positive_score // 10]
    )
    result = ColumnStore.of(matrix).scan(
        matrix[0], np.ones(len(matrix), bool), *score_range, 10
    )
    assert len(result.rows) == 10
    assert result.values_read < len(matrix) * np.count_nonzero(matrix[0]) / 3


@pytest.mark.parametrize("tile_values", [200, 1 << 20])
def test_edge_cases_match_brute_force_for_any_tile_size(
    spark, monkeypatch, tile_values
):
    monkeypatch.setattr(tiles, "SHARD_VALUES", tile_values)
    monkeypatch.setattr(tiles, "BLOCK_VALUES", 10 * tile_values)
    rows = create_edge_case_embeddings()
    df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(mine_hard_negatives(df, df)) == brute_force_triples(rows)


def test_pruning_across_tile_shards_preserves_ties(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD_VALUES", 200)
    monkeypatch.setattr(tiles, "BLOCK_VALUES", 2000)
    monkeypatch.setattr(tiles.Tiling, "tile_shape", lambda _: (5, 2))
    rows = create_edge_case_embeddings()
    df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(mine_hard_negatives(df, df)) == brute_force_triples(rows)


def test_supports_custom_config_and_string_labels(spark):
    rows = random_embeddings(2, 150)
    config = MiningConfig(2, 3, 55, 100)
    df = create_embeddings_df(spark, rows).selectExpr(
        "vec_id", "embedding", "'kind ' || label AS label"
    )
    assert collect_sorted_rows(
        mine_hard_negatives(df, df, config)
    ) == brute_force_triples(rows, config)


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {2: 10, 3: 0, 4: -10, 10: 2, 11: 3, 12: 9, 13: 10, 14: 0, 15: -5}
    rows = [(1, [1 / 256], 0)] + [
        (n, [s / 256], int(n >= 10)) for n, s in scores.items()
    ]
    df = create_embeddings_df(spark, rows)
    assert collect_sorted_rows(mine_hard_negatives(df, df.filter("vec_id = 1"))) == [
        (1, 2, 1, 12, 10, 9),
        (1, 2, 2, 11, 10, 3),
        (1, 3, 1, 14, 0, 0),
    ]


def test_empty_or_single_label_input_returns_no_rows(spark):
    single_label_df = create_embeddings_df(spark, random_embeddings(1, 9, labels=1))
    empty_df = create_embeddings_df(spark, [])
    for vectors_df, anchors_df in (
        (empty_df, empty_df),
        (single_label_df, empty_df),
        (empty_df, single_label_df),
        (single_label_df, single_label_df),
    ):
        assert collect_sorted_rows(mine_hard_negatives(vectors_df, anchors_df)) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="in order"):
        MiningConfig(min_percent=95)
    with pytest.raises(ValueError, match="at least 1"):
        MiningConfig(negatives=0)
