"""Run a corpus operator on the tables in a folder and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybrief.llm import (
    hard_negatives,
    jaccard_join,
    licenses,
    queries,
    spelling_variants,
    tokens,
)
from daybrief.llm.corpus import read
from daybrief.session import build_session


def license_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and notices in each document, with their positions and scores."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate document pairs and their similarity scores."""
    return jaccard_join.find_similar_pairs(read(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as token ids."""
    return tokens.encode(read(spark, folder, "documents"), queries.tokenizer_file())


def training_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is a multiple of 100."""
    embeddings = read(spark, folder, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    )


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map spelling variants in the documents to their more common spelling."""
    words = spelling_variants.extract_words(read(spark, folder, "documents"))
    return spelling_variants.group_variants(words)


JOBS = {
    "articles": queries.page_articles,
    "urls": queries.url_verdicts,
    "licenses": license_spans,
    "quality-scores": queries.quality_scores,
    "quality-rules": queries.quality_verdicts,
    "model-scores": queries.language_model_scores,
    "duplicates": queries.near_duplicates,
    "duplicate-pairs": duplicate_pairs,
    "neighbours": queries.nearest_vectors,
    "best-matches": queries.best_matches,
    "hard-negatives": training_triples,
    "spelling-variants": word_variants,
    "tokens": token_ids,
    "sequences": queries.training_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m daybrief.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of the tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"daybrief {args.job}"), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
