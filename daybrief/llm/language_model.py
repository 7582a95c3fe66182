"""Score documents by how well a language model trained on the corpus compresses them.

Spark counts every word and short byte n-gram in the training documents, so the model grows with the
corpus. ``context_mixing`` converts the byte counts to probabilities; the word counts provide an
add-one smoothed unigram baseline. A-Z are lower-cased throughout.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.arrays import distinct, from_lists, segment_sums, value_counts
from daybrief.llm.context_mixing import (
    WINDOW,
    Mixer,
    all_predictor_keys,
    code_lengths,
    train_mixer,
)
from daybrief.llm.corpus import select_id_and_text
from daybrief.llm.lookup import HashTable, Lookup, SortedEntries, map_with_lookups
from daybrief.llm.tasks import MEGABYTE, Columns, chunks, map_chunks
from daybrief.llm.texts import Texts
from daybrief.sources.scratch import materialize

COUNTING_CHUNK_BYTES = 8 * MEGABYTE
SCORING_CHUNK_BYTES = 7 * MEGABYTE
# The mixer is trained on shards of about this many distinct windows, and the results are averaged.
WINDOWS_PER_SHARD = 150_000


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted on ``documents`` texts totalling ``tokens`` tokens (words and end markers)."""

    documents: int
    tokens: int
    word_counts: HashTable
    context_counts: HashTable
    mixer: Mixer


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on the full text of every row, including duplicates. Null text counts as empty.

    A model fitted on empty input assigns every byte the same probability.
    """

    def count_words_and_windows(chunk: pa.Table) -> Columns:
        texts = Texts.of(chunk["text"]).lowered()
        words = value_counts(texts.split().hashes())
        windows = value_counts(texts.windows(WINDOW))
        keys, counts = map(np.concatenate, zip(words, windows))
        return {
            "is_word": np.arange(len(keys)) < len(words[0]),
            "key": keys,
            "value": counts,
        }

    schema = "is_word boolean, key long, value long"
    partial_counts = map_chunks(
        select_id_and_text(documents).select("text"),
        count_words_and_windows,
        schema,
        COUNTING_CHUNK_BYTES,
    )
    counts = materialize(_sum_by_keys(partial_counts, "is_word", "key"), "counts")
    words, windows = (
        counts.filter(cond).drop("is_word") for cond in ("is_word", "NOT is_word")
    )
    totals = counts.selectExpr(
        "sum(value) FILTER (WHERE is_word)",
        "sum(value) FILTER (WHERE NOT is_word AND key & 255 = 255)",
        "count_if(NOT is_word)",
    )
    n_words, n_docs, n_windows = (total or 0 for total in totals.first())

    def count_contexts(chunk: pa.Table) -> Columns:
        keys, codes = distinct(all_predictor_keys(chunk["key"].to_numpy()))
        return {
            "key": keys,
            "value": np.bincount(codes, np.tile(chunk["value"], WINDOW)),
        }

    contexts = _sum_by_keys(
        map_chunks(windows, count_contexts, "key long, value double"), "key"
    )
    context_counts = HashTable(
        contexts.selectExpr("key", "float(value) AS value"), low_bits=8
    )
    mixer = _fit_mixer(windows, n_windows, context_counts)
    return LanguageModel(
        n_docs, n_words + n_docs, HashTable(words), context_counts, mixer
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and the likelihood scores of its full text.

    - ``score``: the log10 probability of the text's bytes and end marker under context mixing, and
      ``bits_per_byte``, the equivalent code length per byte, counting the end marker;
    - ``n_tokens``: the word count plus one end marker, and ``n_known``, the in-vocabulary count;
    - ``base_score``: the log10 probability of the tokens under an add-one unigram model, which
      reserves one extra entry for all out-of-vocabulary tokens.

    A null or empty text is scored as just the end marker. Duplicate rows are preserved and get
    equal scores, and empty input gives an empty result.
    """
    mixer, n_docs = model.mixer, model.documents
    denominator = model.tokens + model.word_counts.size + (n_docs > 0) + 1

    def score_chunk(
        chunk: pa.Table, word_counts: SortedEntries, contexts: SortedEntries
    ) -> Columns:
        texts = Texts.of(chunk["text"]).lowered()
        unigrams = zip(*(_unigram_sums(part, word_counts) for part in chunks(chunk)))
        n_words, n_known, numerators = map(np.concatenate, unigrams)
        bits = code_lengths(texts, contexts, mixer)
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_words + 1,
            "n_known": n_known + (n_docs > 0),
            "base_score": numerators
            + math.log10(n_docs + 1)
            - (n_words + 1) * math.log10(denominator),
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / np.diff(texts.offsets),
        }

    lookups = [
        Lookup(model.word_counts, _word_keys),
        Lookup(model.context_counts, _context_keys),
    ]
    schema = (
        "doc_id long, n_tokens long, n_known long,"
        " base_score double, score double, bits_per_byte double"
    )
    return map_with_lookups(
        select_id_and_text(documents), lookups, score_chunk, schema, SCORING_CHUNK_BYTES
    )


def _fit_mixer(windows: DataFrame, n_windows: int, context_counts: HashTable) -> Mixer:
    """Train one mixer per shard and average them. Windows are sharded and ordered by hash."""
    if not n_windows:
        return Mixer.untrained()
    shards = (
        windows.withColumn("turn", F.xxhash64(F.shiftright("key", 8)))
        .groupBy(F.pmod("turn", F.lit(math.ceil(n_windows / WINDOWS_PER_SHARD))))
        .agg(F.expr("sort_array(collect_list(struct(turn, key, value))) AS lane"))
        .selectExpr("lane.key AS windows", "lane.value AS counts")
    )

    def train_shards(chunk: pa.Table, entries: SortedEntries) -> Columns:
        vectors = [
            train_mixer(
                shard.values.to_numpy(), counts.values.to_numpy(), entries
            ).as_vector()
            for shard, counts in zip(chunk["windows"], chunk["counts"])
        ]
        return {"parameters": vectors}

    lookup = Lookup(
        context_counts,
        lambda shard: all_predictor_keys(from_lists(shard["windows"])[0]),
    )
    shard_params = map_with_lookups(
        shards,
        [lookup],
        train_shards,
        "parameters array<float>",
        MEGABYTE,
        "100 * size(windows)",
    )
    averages = (
        shard_params.select(F.posexplode("parameters"))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    return Mixer.from_vector(
        np.array([value for _, value in sorted(averages)], np.float32)
    )


def _unigram_sums(
    chunk: pa.Table, word_counts: SortedEntries
) -> tuple[np.ndarray, ...]:
    """Return each text's word count, in-vocabulary word count and sum of log10(count + 1)."""
    words = Texts.of(chunk["text"]).lowered().split()
    hashes, codes = distinct(words.hashes())
    counts = word_counts.get(hashes, 0)[codes]
    return (
        words.counts,
        segment_sums(counts > 0, words.offsets),
        segment_sums(np.log10(counts + 1.0), words.offsets),
    )


def _sum_by_keys(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("value").alias("value"))


def _word_keys(chunk: pa.Table) -> np.ndarray:
    return Texts.of(chunk["text"]).lowered().split().hashes()


def _context_keys(chunk: pa.Table) -> np.ndarray:
    return all_predictor_keys(
        value_counts(Texts.of(chunk["text"]).lowered().windows(WINDOW))[0]
    )
