"""Tests for the Jaccard similarity join against a brute-force reference."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from daybrief.definitions import definition_sql
from daybrief.llm import jaccard_join, queries, shingles
from daybrief.llm.jaccard_join import (
    keep_one_per_group,
    find_similar_texts,
    group_near_duplicates,
)
from daybrief.llm.rtree import Boxes, RTreeForest
from daybrief.sources.scratch import Scratch
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    replace_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings, measure_shuffle_partition_sizes


def compute_duplicate_groups(spark, texts: list) -> list[tuple]:
    return collect_sorted_rows(
        group_near_duplicates(documents(spark, texts)).drop("text_hash")
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size thresholds so that a small corpus exercises the large-corpus code paths."""
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard_join, "CROWDED_BUCKET", 8)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    monkeypatch.setattr(jaccard_join, "BATCH_ROWS", 2000)


@pytest.fixture(scope="module")
def variants() -> list[str]:
    """Generate clusters of edited texts above and below the similarity threshold.

    Also includes a chain of overlapping texts and a set of texts with a common prefix.
    """
    rng = random.Random(2)
    texts = [
        replace_words(
            generate_text(cluster_id, 100), *rng.sample(range(100), rng.randrange(5))
        )
        for cluster_id, cluster_size in enumerate([120, 30, 3, 3, 2, 2])
        for _ in range(cluster_size)
    ]
    words = generate_text(50, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    return texts + [
        f"{generate_text(60, 60)} {generate_text(100 + n, n)}" for n in range(40)
    ]


def test_rtree_returns_exactly_the_pairs_whose_overlap_bound_meets_threshold():
    rng = np.random.default_rng(3)
    counts = rng.poisson(6, (700, 8))
    tree_ids = rng.choice([5, 9, 11], 700, p=[0.9, 0.098, 0.002])
    sizes = counts.sum(axis=1)
    points = Boxes(
        tree_ids, counts, sizes, sizes - rng.integers(0, 5, 700), np.arange(700)
    )
    actual = [
        pair for batch in RTreeForest(points).search(points, 80) for pair in zip(*batch)
    ]
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    overlap = np.minimum(overlap, np.minimum.outer(points.reach, points.reach))
    meets_threshold = 180 * overlap >= 80 * np.add.outer(sizes, sizes)
    expected = np.triu(meets_threshold & (tree_ids[:, None] == tree_ids), 1)
    assert 0 < expected.sum() < 700**2 / 20 and sorted(actual) == list(
        zip(*expected.nonzero())
    )


@pytest.mark.parametrize("percent", [60, 80])
def test_finds_all_similar_pairs_with_correct_similarity(
    spark, variants, tiny_tasks, percent
):
    texts = list(dict.fromkeys(variants))
    members_df, sets_df, edges_df = find_similar_texts(documents(spark, texts), percent)
    doc_id_by_set = dict(
        members_df.join(sets_df, "digest").select("set_id", "doc_id").collect()
    )
    actual = {
        tuple(sorted((doc_id_by_set[a], doc_id_by_set[b]))): similarity
        for a, b, similarity in edges_df.collect()
    }
    assert actual == pytest.approx(plain.similar_pairs(dict(enumerate(texts)), percent))


def test_groups_match_reference_with_oversized_buckets(spark, variants, tiny_tasks):
    assert compute_duplicate_groups(spark, variants) == plain.find_duplicate_groups(
        dict(enumerate(variants))
    )


def test_large_near_duplicate_group_needs_about_one_edge_per_document(spark):
    texts = [f"{generate_text(1, 150)} ending{n}" for n in range(1500)]
    assert (
        find_similar_texts(documents(spark, texts), every_link=False).links.count()
        == 1499
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = generate_text(9, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts = [*boundary_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4]]
    texts += [" ONE\n", "one one", replace_words(EDGE_CASE_TEXTS[-1], 7)]
    actual = compute_duplicate_groups(spark, texts)
    assert actual == plain.find_duplicate_groups(dict(enumerate(texts)))
    assert actual[:3] == [(0, 100, 0), (1, 80, 0), (2, 79, 2)]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = create_edge_case_documents(spark)
    expected_df = edge_case_df.filter("NOT doc_id <=> 2").distinct()
    assert collect_sorted_rows(keep_one_per_group(edge_case_df)) == collect_sorted_rows(
        expected_df
    )
    assert compute_duplicate_groups(spark, []) == []


def test_pairs_use_doc_ids_and_link_exact_duplicates_to_lowest_id(spark):
    longer_text = f"{generate_text(1)} more"
    extra_docs = [
        (7, longer_text, "xx"),
        (8, longer_text, "xx"),
        (9, "", "xx"),
        (None, longer_text, "xx"),
    ]
    extra_docs = with_conflicting_columns(
        create_df(spark, extra_docs, "doc_id long, text string, lang string")
    )
    pairs = collect_sorted_rows(
        jaccard_join.find_similar_pairs(
            create_edge_case_documents(spark).union(extra_docs)
        )
    )
    assert pairs == [(1, 2, 1.0, True), (1, 7, 116 / 117, False), (7, 8, 1.0, True)]
    assert jaccard_join.find_similar_pairs(documents(spark, [])).count() == 0


def test_query_and_sql_definition_match_reference_on_sample_corpus(
    spark, medium_tables
):
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    expected = plain.find_duplicate_groups(dict(zip(table["doc_id"], table["text"])))
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, medium_tables)) == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        sql_rows = connection.sql(definition_sql(queries.near_duplicates)).fetchall()
    assert sorted(sql_rows) == expected


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record shuffle partition sizes for saved scratch tables, using large-corpus query plans."""
    shuffle_sizes, original_save = [], Scratch.save

    def measure_and_save(scratch: Scratch, df):
        shuffle_sizes.extend(
            measure_shuffle_partition_sizes(df) if "shared" not in df.columns else ()
        )
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", measure_and_save)
    large_corpus_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_corpus_conf):
        yield shuffle_sizes


def test_compares_templated_texts_without_shuffling_pairs(spark, shuffles):
    rng = random.Random(4)
    words = generate_text(3, 400).split()
    texts = [
        " ".join(
            f"v{rng.randrange(4)}" if i % 28 == 9 else w for i, w in enumerate(words)
        )
        for _ in range(700)
    ]
    members_df, sets_df, edges_df = find_similar_texts(documents(spark, texts))
    doc_id_by_set = dict(
        members_df.join(sets_df, "digest").select("set_id", "doc_id").collect()
    )
    actual = {
        tuple(sorted((doc_id_by_set[a], doc_id_by_set[b]))): similarity
        for a, b, similarity in edges_df.collect()
    }
    assert actual and actual == pytest.approx(
        plain.similar_pairs(dict(enumerate(texts)), 80)
    )
    assert sum(map(sum, shuffles)) < 10 * sum(map(len, texts))


def test_large_duplicate_group_does_not_skew_partitions(spark, shuffles, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    monkeypatch.setattr(jaccard_join, "BATCH_ROWS", 16)
    texts = [
        f"{generate_text(0 if n < 1500 else n // 2, 40)} ending{n}" for n in range(4500)
    ]
    groups = [row[2] for row in compute_duplicate_groups(spark, texts)]
    assert groups == [0 if n < 1500 else n - n % 2 for n in range(4500)]
    large_shuffles = [
        sizes for sizes in shuffles if len(sizes) > 1 and sum(sizes) > 20_000
    ]
    assert len(large_shuffles) > 10 and all(
        max(sizes) < sum(sizes) / 4 for sizes in large_shuffles
    )
