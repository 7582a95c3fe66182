"""Filter and deduplicate raw documents, then pack them into training sequences.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder must contain ``documents.parquet`` and ``labels.parquet``. Each stage's result is
written to the cluster's checkpoint directory and read back as the next stage's input. The output
folder receives the filtered ``documents.parquet`` and their token ids as ``sequences.parquet``.

Null text is treated as empty and is dropped by the quality rules, if not earlier. Text is never
truncated for scoring. Duplicate rows get the same result from the quality filters, and
near-duplicate removal keeps one of them. Extra columns pass through all three filters unchanged,
regardless of their names or null values. Empty input produces empty output.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybrief.llm import jaccard_join, quality_classifier, quality_rules, queries
from daybrief.llm.corpus import read
from daybrief.session import build_session
from daybrief.sources.scratch import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and keep the documents it accepts."""
    model = quality_classifier.fit_quality_model(
        docs, queries.training_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_quality(docs, model)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the length, repetition and perplexity rules."""
    return quality_rules.filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each group."""
    return jaccard_join.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest that maps each document chunk to its sequence and offset."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir`` and return the final result."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_set(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the filtered documents and their packed training sequences to ``output``."""
    _apply_stages(STAGES[:-1], spark, sf_dir).write.parquet(
        f"{output}/documents.parquet"
    )
    queries.training_sequences(spark, output).write.parquet(
        f"{output}/sequences.parquet"
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = scratch.advance(docs, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    write_training_set(build_session("corpus-pipeline"), *sys.argv[1:])
