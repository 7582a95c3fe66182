"""Filter out documents that are too short, too repetitive, or perplexity outliers.

Perplexity far above the norm for a language indicates garbled text or another language. Perplexity
far below it indicates a list, a template or a single repeated word.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.corpus import select_id_and_text, filter_by_id_and_hash, text_hash
from daybrief.llm.kneser_ney import ORDER, fit_kneser_ney, language_hash, text_bits
from daybrief.llm.lookup import SortedEntries, map_with_lookups
from daybrief.llm.tasks import MEGABYTE, Columns
from daybrief.llm.text_features import text_counts
from daybrief.llm.texts import Texts
from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import Scratch

SCORING_CHUNK_BYTES = 2 * MEGABYTE
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet.

    Each language's band is centred on the median log perplexity of its documents. It extends
    ``deviations`` robust standard deviations each way, and at least a factor of ``min_ratio``.
    Short texts have higher variance, so below ``settled_words`` the band widens with the inverse
    square root of the word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    deviations: float = 3.0
    min_ratio: float = 2.0
    settled_words: int = 400


def evaluate_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    order: int = ORDER,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` columns, rule results and ``text_hash``.

    - ``base_failed``: the document has too few words, or too many in repeated spans;
    - ``perplexity``: per word, counting the end token, under a Kneser-Ney model of all documents
      with the same ``lang``;
    - ``lower_band`` and ``upper_band``: the allowed perplexity range, null if every document in
      the language has ``base_failed``;
    - ``kept``: ``base_failed`` is false and the perplexity is within the band, inclusive.

    Null text is treated as empty and fails. A null ``lang`` is treated as a separate language.
    Duplicate rows are each counted and get identical results. Empty input gives empty output.
    """
    texts = select_id_and_text(documents, text_hash(), language_hash())
    model = fit_kneser_ney(texts, order)

    def compute_metrics(chunk: pa.Table, entries: SortedEntries) -> Columns:
        keys = {name: chunk[name] for name in ("doc_id", "text_hash", "language")}
        counts = text_counts(Texts.of(chunk["text"]))
        return (
            keys
            | counts
            | {"bits": text_bits(chunk, entries, order) / (counts["n_words"] + 1)}
        )

    integer_columns = ("doc_id", "text_hash", "language", *COUNT_COLUMNS)
    schema = ", ".join(f"{name} long" for name in integer_columns) + ", bits double"
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    scratch = Scratch(documents.sparkSession, "perplexity")
    metrics = map_with_lookups(
        texts, [model.lookup()], compute_metrics, schema, SCORING_CHUNK_BYTES
    )
    metrics = scratch.save(metrics.withColumn("base_failed", base_failed))
    bands = scratch.save(
        _perplexity_bands(metrics.filter("NOT base_failed"), thresholds)
    )

    half_width = (
        f"reach * sqrt(greatest({thresholds.settled_words} / greatest(n_words, 1), 1))"
    )
    return metrics.join(broadcast_if_small(bands), "language", "left").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"NOT base_failed AND abs(bits - median) <= {half_width} AS kept",
        "pow(2, bits) AS perplexity",
        f"pow(2, median - {half_width}) AS lower_band",
        f"pow(2, median + {half_width}) AS upper_band",
        "text_hash",
    )


def filter_by_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    order: int = ORDER,
) -> DataFrame:
    """Keep the rows that pass ``evaluate_quality_rules``, with all columns."""
    return filter_by_id_and_hash(
        documents,
        evaluate_quality_rules(documents, thresholds, order).filter("NOT kept"),
        "anti",
    )


def _perplexity_bands(metrics: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Compute the median bits per word and the band's half-width for each language.

    Rounding leaves a few thousand distinct values, so each task sends a small exact histogram.
    """
    quartiles = F.percentile(F.round("bits", 3), [0.25, 0.5, 0.75]).alias("quartiles")
    half_width = (
        F.expr("quartiles[2] - quartiles[0]") * thresholds.deviations / _NORMAL_IQR
    )
    return (
        metrics.groupBy("language")
        .agg(quartiles)
        .select(
            "language",
            F.expr("quartiles[1] AS median"),
            F.greatest(half_width, F.lit(math.log2(thresholds.min_ratio))).alias(
                "reach"
            ),
        )
    )
