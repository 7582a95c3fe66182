"""Tests for the additive model and the document quality classifier built on it."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybrief.llm import queries
from daybrief.llm.additive_model import fit_additive_model
from daybrief.llm.corpus import hash_sample, read
from daybrief.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS = "doc_id long, quality int"


def holdout_accuracy(label_fn, **fit_kwargs) -> float:
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    features[:, 3] = 5
    labels = label_fn(features).astype(int)
    model = fit_additive_model(features[:3000], labels[:3000], **fit_kwargs)
    return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()


def test_main_effects_learn_nonlinear_functions():
    assert (
        holdout_accuracy(lambda x: x[:, 0] ** 2 + np.sin(4 * x[:, 1]) > 0.4, pairs=0)
        > 0.95
    )


def test_learning_an_interaction_requires_pairwise_term():
    def has_opposite_signs(x):
        return x[:, 0] * x[:, 2] < 0

    assert holdout_accuracy(has_opposite_signs, pairs=0) < 0.6
    assert holdout_accuracy(has_opposite_signs, pairs=1) > 0.95


def test_holdout_accuracy_on_sample_documents(spark, medium_tables):
    scores_df = queries.quality_scores(spark, medium_tables)
    labels_df = read(spark, medium_tables, "labels")
    holdout_pdf = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert scores_df.count() == 1000 and set(holdout_pdf.quality) == {0, 1}
    assert (holdout_pdf.predicted == holdout_pdf.quality).mean() > 0.97


def test_handles_edge_case_documents_and_labels(spark):
    # Even-numbered documents are synthetic low-quality text.
    texts = [
        generate_text(n) if n % 2 else generate_text(n).upper().replace(" ", "!! ")
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)]
    edge_case_labels = [(1, 1), (None, 0), (3, None), (5, 7), (999, 0)]
    training_df = with_conflicting_columns(documents(spark, texts))
    model = fit_quality_model(
        training_df.union(training_df),
        create_df(spark, labels + edge_case_labels, LABELS),
    )
    baseline_model = fit_quality_model(training_df, create_df(spark, labels, LABELS))
    edge_case_texts_df = documents(spark, EDGE_CASE_TEXTS)
    scored = collect_sorted_rows(score_quality(edge_case_texts_df, model))
    assert (
        scored == collect_sorted_rows(score_quality(edge_case_texts_df, baseline_model))
        and scored[0][1:] == scored[1][1:]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    assert (
        filter_by_quality(documents(spark, [None, ""]), model).count()
        == 2 * scored[0][2]
    )
    edge_case_df = create_edge_case_documents(spark).where("text IS NOT NULL")
    assert collect_sorted_rows(
        filter_by_quality(edge_case_df, model)
    ) == collect_sorted_rows(edge_case_df)
    assert [
        row.doc_id % 2 for row in filter_by_quality(training_df, model).collect()
    ] == [1] * 30


def test_model_fitted_without_labels_accepts_all_documents(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, [], LABELS))
    assert collect_sorted_rows(score_quality(documents(spark, [None]), model)) == [
        (0, pytest.approx(0.9), 1)
    ]
    assert score_quality(documents(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(hash_sample(spark.range(0, 5000, 1, n), "id", 100))
        for n in (1, 4)
    )
    assert len(first) == 100 and first == second


def test_log_odds_equal_intercept_plus_term_contributions():
    features = np.random.default_rng(2).integers(-4, 5, (500, 3)).astype(float)
    model = fit_additive_model(
        features,
        (features[:, 0] * features[:, 1] > features[:, 2]).astype(int),
        pairs=2,
    )

    def compute_log_odds(row: np.ndarray) -> float:
        return model.intercept + sum(
            term.table[
                tuple(
                    sum(bin_edges < row[i])
                    for i, bin_edges in zip(term.features, term.edges)
                )
            ]
            for term in model.terms
        )

    expected = [1 / (1 + math.exp(-compute_log_odds(row))) for row in features]
    assert model.probabilities(features) == pytest.approx(expected)


def test_holdout_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    holdout_labels = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    for row in holdout_labels:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{small_tables}/documents.parquet", tmp_path / "documents.parquet")
    flipped_df, original_df = (
        queries.quality_scores(spark, path) for path in (str(tmp_path), small_tables)
    )
    assert holdout_labels and collect_sorted_rows(flipped_df) == collect_sorted_rows(
        original_df
    )
