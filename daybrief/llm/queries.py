"""Corpus queries with default settings, each taking a SparkSession and an input folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm import (
    jaccard_join,
    language_model,
    licenses,
    main_text,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    tokens,
    top_k,
    urls,
)
from daybrief.llm.corpus import in_fold, read
from daybrief.sources import files

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing host-level boilerplate."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Locate license mentions in each document and list the license notices it contains."""

    def labels_expr(spans_col: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_col}.label)), ',')"

    scanned = licenses.scan_licenses(read(spark, folder, "documents"))
    return scanned.withColumn(
        "phrases", F.filter("spans", lambda span: span.is_phrase)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        f"{labels_expr('phrases')} AS base_labels",
        f"{labels_expr('spans')} AS labels",
        "coalesce(array_max(spans.score), 0) AS score",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained with one of seven folds held out."""
    documents = read(spark, folder, "documents")
    is_holdout = in_fold(2, 7)
    model = language_model.fit_language_model(documents.filter(~is_holdout))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = tokens.encode(
        read(spark, folder, "documents"), tokenizer_file(), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.group_near_duplicates(read(spark, folder, "documents")).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the length, repetition and perplexity rules."""
    return quality_rules.evaluate_quality_rules(read(spark, folder, "documents")).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained with one of four label folds held out."""
    documents = read(spark, folder, "documents")
    model = quality_classifier.fit_quality_model(
        documents, training_labels(spark, folder)
    )
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return packing_manifest(read(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the documents and pack their token IDs into training sequences."""
    pieces = packing.tokenize_into_pieces(
        read(spark, folder, "documents"), tokenizer_file()
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ID is a multiple of 100."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0")
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 matches by inner product for each embedding whose ID is a multiple of 50."""
    vectors = read(spark, folder, "embeddings")
    return top_k.find_top_matches(vectors, vectors.filter("vec_id % 50 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block page URLs by rule, falling back to a model trained on url_labels or lists."""
    pages = read(spark, folder, "pages")
    if files.exists(spark, f"{folder}/url_labels.parquet"):
        labelled = read(spark, folder, "url_labels")
    else:
        labelled = urls.label_by_lists(pages, URL_RULES).union(
            urls.generate_contrastive_examples(pages)
        )
    return urls.classify_urls(pages, URL_RULES, urls.fit_url_model(labelled))


def tokenizer_file() -> str:
    """Return the default tokenizer's path, using the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the holdout fold (one of four)."""
    return read(spark, folder, "labels").filter(~_is_holdout())


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack ``documents``, replacing each piece's token IDs with a CRC32 checksum."""
    pieces = packing.tokenize_into_pieces(documents, tokenizer_file())
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _is_holdout() -> Column:
    return in_fold(2, 4)
