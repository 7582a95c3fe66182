"""Corpus table helpers and conventions shared by all document operators.

Operators select only the columns they need, so extra input columns never cause name collisions.
Null text is treated as an empty string. A null ``doc_id`` is passed through like any other id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53
    candidates = df.filter(hash_fraction < 2 * max_rows / max(df.count(), 1))
    return candidates.orderBy(hash_fraction).limit(max_rows)


def text_hash() -> Column:
    """Hash ``text`` to form a composite key with ``doc_id``, which may be null or duplicated."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text_hash"
    )


def filter_by_id_and_hash(
    documents: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join ``documents`` with ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    alias = "listed_" + max(documents.columns, key=len)
    keys = materialize(
        doc_keys.select(F.struct("doc_id", "text_hash").alias(alias)), "listed"
    )
    cond = (F.col("doc_id").eqNullSafe(keys[alias].doc_id)) & (
        text_hash() == keys[alias].text_hash
    )
    return documents.join(broadcast_if_small(keys), cond, how)
