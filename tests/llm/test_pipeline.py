"""End-to-end tests for the four-stage corpus pipeline."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daybrief.llm.corpus import read
from daybrief.sources.scratch import materialize
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_words,
    generate_text,
    get_tokenizer_path,
)

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    for name, schema, records in (
        ("documents", DOCUMENTS_SCHEMA, rows),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.nulls(len(table), pa.string()))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_filters_out_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 150 + 5 * n), "xx") for n in range(80)]
    clean += [(80, generate_text(80, 30_000), "xx")]
    clean += [(None, generate_text(81, 200), "xx"), (82, generate_text(82, 200), None)]
    # Synthetic low-quality, too-short and duplicate documents.
    low_quality = [
        (100 + n, generate_text(100 + n).upper().replace(" ", "!! "), "xx")
        for n in range(20)
    ]
    too_short = [(200 + n, generate_text(200 + n, 12), "xx") for n in range(8)]
    duplicates = [
        clean[0],
        (300, clean[1][1], "xx"),
        (301, replace_words(clean[40][1], 9), "xx"),
    ]
    labels = [
        (row[0], int(row not in low_quality)) for row in clean + low_quality + too_short
    ]
    empty = [(400, None, None), (401, "", "xx")]
    corpus_dir = write_corpus(
        tmp_path, clean + low_quality + too_short + duplicates + empty, labels
    )

    docs_df = read(spark, corpus_dir, "documents")
    columns = docs_df.columns
    expected_by_stage = [clean + too_short + duplicates, clean + duplicates, clean]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
        actual = [
            tuple(row)[:3] for row in docs_df.collect() if row.text or expected is clean
        ]
        assert docs_df.columns == columns and sorted(actual, key=str) == sorted(
            expected, key=str
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row[0] for row in clean}


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1), "xx")]])
def test_pipeline_runs_on_empty_or_single_document_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows, [])).count() == len(
        rows
    )


def test_training_set_contains_tokens_of_retained_documents(spark, tmp_path, output):
    text = generate_text(1, 100)
    corpus_dir = write_corpus(
        tmp_path, [(1, text, "xx"), (2, text, "xx"), (3, "stub", "xx")], []
    )
    corpus_pipeline.write_training_set(spark, corpus_dir, output)
    assert [row.doc_id for row in read(spark, output, "documents").collect()] == [1]
    (sequence,) = read(spark, output, "sequences").collect()
    token_ids = (
        Tokenizer.from_file(get_tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *token_ids,
        0,
    ] and sequence.doc_ids == [1]
