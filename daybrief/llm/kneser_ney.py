"""A per-language modified Kneser-Ney model over byte n-grams, with counts computed in Spark.

The estimator follows Chen and Goodman ("An empirical study of smoothing techniques for language
modeling", 1998), with three discounts per order:

    p(byte | context) = discounted(context, byte) + backoff(context) * p(byte | shorter context)

Discounted probabilities and backoff weights are keyed by 64-bit hashes, which tasks look up in
sorted arrays. The model uses bytes because they need no word boundaries, vocabulary or n-gram
pruning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm.arrays import distinct, segment_sums, value_counts
from daybrief.llm.lookup import HashTable, Lookup, SortedEntries
from daybrief.llm.tasks import MEGABYTE, Columns, map_chunks
from daybrief.llm.texts import Texts
from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import Scratch

ORDER = 5
COUNTING_CHUNK_BYTES = 8 * MEGABYTE
BYTE_VALUES = 256


@dataclass(frozen=True)
class KneserNey:
    """Per-language discounted probabilities and backoffs for n-grams of up to ``order`` bytes."""

    order: int
    table: HashTable

    def lookup(self) -> Lookup:
        order = self.order

        def get_required_keys(chunk: pa.Table) -> np.ndarray:
            keys = []
            for language, _, texts in _split_by_language(chunk):
                ngrams = texts.windows(order)
                for size in range(order, 0, -1):
                    ngrams, _ = value_counts(ngrams & (1 << 8 * size) - 1)
                    keys += _lookup_keys(language, size, ngrams)
            return np.concatenate(keys)

        return Lookup(self.table, get_required_keys)


def language_hash() -> Column:
    """Hash ``lang`` into the model's ``language`` key. Null is treated as its own language."""
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def fit_kneser_ney(texts: DataFrame, order: int = ORDER) -> KneserNey:
    """Fit a model of the given ``order`` (1 to 7) from the n-grams of ``text`` by ``language``."""
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")

    def count_ngrams(chunk: pa.Table) -> Columns:
        parts = []
        for language, _, language_texts in _split_by_language(chunk):
            ngrams, counts = value_counts(language_texts.windows(order))
            parts.append((np.full(len(ngrams), language), ngrams, counts))
        return dict(
            zip(("language", "gram", "count"), map(np.concatenate, zip(*parts)))
        )

    scratch = Scratch(texts.sparkSession, "grams")
    schema = "language long, gram long, count long"
    order_counts = scratch.save(
        map_chunks(
            texts.select("text", "language"), count_ngrams, schema, COUNTING_CHUNK_BYTES
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts_by_order = []
    for size in range(order, 0, -1):
        counts_by_order.append(order_counts.withColumn("size", F.lit(size)))
        # Lower orders use continuation counts: the number of distinct bytes preceding the n-gram.
        suffix = F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1)
        order_counts = order_counts.groupBy("language", suffix.alias("gram")).count()
    ngrams = scratch.save(reduce(DataFrame.union, counts_by_order))
    return KneserNey(
        order,
        HashTable(
            _build_model_entries(ngrams, scratch.save(_estimate_discounts(ngrams)))
        ),
    )


def text_bits(chunk: pa.Table, entries: SortedEntries, order: int) -> np.ndarray:
    """Return the -log2 probability of each ``text`` and its end marker, given its ``language``."""
    result = np.zeros(chunk.num_rows)
    for language, rows, texts in _split_by_language(chunk):
        ngrams, codes = distinct(texts.windows(order))
        bits = -np.log2(probabilities(language, order, ngrams, entries))
        result[rows] = segment_sums(bits[codes], texts.offsets)
    return result


def probabilities(
    language: int, size: int, ngrams: np.ndarray, entries: SortedEntries
) -> np.ndarray:
    """Return the probability of each n-gram's last byte given the preceding ``size`` - 1 bytes."""
    if not size:
        return np.full(len(ngrams), 1 / BYTE_VALUES)
    suffixes, codes = distinct(ngrams & (1 << 8 * (size - 1)) - 1)
    lower_order_probs = probabilities(language, size - 1, suffixes, entries)[codes]
    prob_keys, backoff_keys = _lookup_keys(language, size, ngrams)
    return entries.get(prob_keys, 0) + entries.get(backoff_keys, 1) * lower_order_probs


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, per language and n-gram size.

    Falls back to half the count when there are too few n-grams for an in-range estimate.
    """
    counts_of_counts = [F.expr(f"count_if(count = {k}) AS n{k}") for k in (1, 2, 3, 4)]
    discounts = []
    for k in (1, 2, 3):
        estimate = (
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        discounts.append(
            f"if({estimate} > 0 AND {estimate} < {k}, {estimate}, {k} / 2)"
        )
    return (
        ngrams.groupBy("language", "size")
        .agg(*counts_of_counts)
        .selectExpr("language", "size", f"array({', '.join(discounts)}) AS discounts")
    )


def _build_model_entries(ngrams: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's backoff weight.

    A context has at most 256 n-grams, which bounds the size of each window partition.
    """
    context_window = Window.partitionBy("language", "size", F.shiftright("gram", 8))
    return (
        ngrams.join(broadcast_if_small(discounts), ["language", "size"])
        .withColumn("discount", F.expr("discounts[int(least(count, 3)) - 1]"))
        .withColumns(
            {
                "total": F.sum("count").over(context_window),
                "taken": F.sum("discount").over(context_window),
                "first_gram": F.min("gram").over(context_window),
            }
        )
        .selectExpr("""stack(2,
                language ^ (gram << 4 | size << 1), float((count - discount) / total),
                language ^ (gram >> 8 << 4 | size << 1 | 1),
                if(gram = first_gram, float(taken / total), NULL)
            ) AS (key, value)""")
        .dropna()
    )


def _lookup_keys(
    language: int, size: int, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability and backoff keys. The encoding must match ``_build_model_entries``."""
    return language ^ (ngrams << 4 | size << 1), language ^ (
        ngrams >> 8 << 4 | size << 1 | 1
    )


def _split_by_language(chunk: pa.Table) -> Iterator[tuple[int, np.ndarray, Texts]]:
    languages = chunk["language"].to_numpy()
    for language in np.unique(languages).tolist():
        rows = np.flatnonzero(languages == language)
        yield language, rows, Texts.of(chunk["text"].take(rows))
