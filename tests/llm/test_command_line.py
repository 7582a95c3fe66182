"""Tests for the corpus operators' command-line interface."""

import pyarrow.parquet as pq

from daybrief.llm.__main__ import main


def test_packed_sequences_preserve_total_token_count(spark, small_tables, tmp_path):
    for job in ("tokens", "sequences"):
        main([job, "--input", small_tables, "--output", str(tmp_path / job)])
    encoded, packed = (
        pq.read_table(tmp_path / job)["ids"] for job in ("tokens", "sequences")
    )
    sequence_lengths = [len(ids) // 4 for ids in packed.to_pylist()]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) == sum(
        len(ids) + 1 for ids in encoded
    )
