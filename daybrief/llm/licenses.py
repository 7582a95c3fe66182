"""Detect licence notices in documents using n-gram matching and diagonal voting.

Each word n-gram of a document is joined to its positions in the templates. A match votes for the
diagonal "document position minus template position", so the matches of one notice share a diagonal.
Insertions and deletions shift later matches to a neighbouring diagonal, so nearby diagonals are
merged. A span with enough votes is then aligned with its template word by word.

The full texts are read once and never shuffled: the first of each run of consecutive matches
carries a context window of the surrounding words that the whole template could cover.
"""

from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm.arrays import ArrowColumn, to_lists
from daybrief.llm.corpus import select_id_and_text, text_hash
from daybrief.llm.license_texts import TEMPLATES, Template
from daybrief.llm.tasks import Columns, map_chunks
from daybrief.llm.texts import Texts

NGRAM_SIZE = 3
# Maximum number of words inserted or deleted at a single position.
MAX_SHIFT = 8
MIN_VOTE_SHARE = 0.2
MIN_SIMILARITY = 0.8
# Limit on the total word count of all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

SPAN_SCHEMA = "struct<label: string, is_phrase: boolean, first_word: long, last_word: long, score: double>"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and sorted ``spans`` that match a template.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters, indexed from
    0. A span's ``score`` is the length of its longest common subsequence with the template, divided
    by the length of the longer of the two. A span extends past its exact matches as far as that
    improves the score. Every occurrence of a phrase is reported. Among notices with overlapping
    matches only the best is kept, with ties going to the longer span, then the earlier one.

    Null or empty text has no words or spans, and long text is never truncated. Rows are
    deduplicated by id and text, other columns are ignored, and empty input gives empty output.
    """
    template_words, required, excluded = (
        _word_hashes(
            pa.array([getattr(t, attr) for t in templates], pa.string())
        ).to_pylist()
        for attr in ("text", "required", "excluded")
    )
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates must have words, and at most {MAX_TEMPLATE_WORDS} in all"
        )

    def verify_candidates(candidates: list[dict]) -> list[dict]:
        spans = []
        for candidate in candidates:
            template_id = candidate["template"]
            template = template_words[template_id]
            positions = [match["place"] for match in candidate["matches"]]
            match_range = range(
                min(positions), max(positions) + min(NGRAM_SIZE, len(template))
            )
            words = _words_by_position(candidate["matches"])
            excluded_words = set(excluded[template_id]) - set(template)
            score, first, last = _align_template(
                words, match_range, template, set(required[template_id]), excluded_words
            )
            if score and score >= min_similarity:
                label = templates[template_id].label
                is_phrase = templates[template_id].is_phrase
                bounds = {"first_word": first, "last_word": last, "voted": match_range}
                spans.append(
                    {"label": label, "is_phrase": is_phrase, **bounds, "score": score}
                )
        return _resolve_overlaps(spans)

    def verify_chunk(chunk: pa.Table) -> Columns:
        spans = list(map(verify_candidates, chunk["candidates"].to_pylist()))
        return {"doc_id": chunk["doc_id"], "n_words": chunk["n_words"], "spans": spans}

    candidates = _find_candidate_spans(
        _match_ngrams(documents, templates, template_words)
    )
    return map_chunks(
        candidates,
        verify_chunk,
        f"doc_id long, n_words long, spans array<{SPAN_SCHEMA}>",
    )


def _match_ngrams(
    documents: DataFrame, templates: Sequence[Template], template_words: list[list[int]]
) -> DataFrame:
    """Join document n-grams to template n-grams, keeping a placeholder row so no document is lost."""

    def hash_words(chunk: pa.Table) -> Columns:
        ids = {name: chunk[name] for name in ("doc_id", "text_hash")}
        return {**ids, "words": _word_hashes(chunk["text"])}

    def ngram_hash_expr(size: int) -> str:
        return f"xxhash64({size}, {', '.join(f'get(words, place + {n})' for n in range(size))})"

    # A template shorter than NGRAM_SIZE words is indexed as a single, shorter n-gram.
    ngram_sizes = sorted({min(NGRAM_SIZE, len(words)) for words in template_words})
    template_columns = {
        "template": range(len(templates)),
        "is_phrase": [template.is_phrase for template in templates],
        "words": template_words,
    }
    when_clauses = " ".join(
        f"WHEN {size} THEN {ngram_hash_expr(size)}" for size in ngram_sizes
    )
    ngram_index = (
        documents.sparkSession.createDataFrame(pa.table(template_columns))
        .selectExpr("*", f"greatest(size(words) - {NGRAM_SIZE - 1}, 1) AS grams")
        .selectExpr("*", "explode(sequence(0, grams - 1)) AS place")
        .selectExpr(
            f"CASE least(size(words), {NGRAM_SIZE}) {when_clauses} END AS gram",
            "template",
            "is_phrase",
            "place AS template_place",
            "get(words, place - 1) AS word_before",
            f"place + if(is_phrase, 0, {MAX_SHIFT}) AS reach_back",
            f"size(words) - place + if(is_phrase, 0, {MAX_SHIFT}) AS reach_on",
            f"if(is_phrase, grams, ceil(grams * {MIN_VOTE_SHARE})) AS min_votes",
        )
    )
    texts = select_id_and_text(documents, text_hash())
    return (
        map_chunks(texts, hash_words, "doc_id long, text_hash long, words array<long>")
        .selectExpr(
            "*", "size(words) AS n_words", "posexplode_outer(words) AS (place, word)"
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(ngram_hash_expr, ngram_sizes))})) AS gram",
        )
        .join(F.broadcast(ngram_index), "gram", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .withColumn("first", F.expr("greatest(place - reach_back, 0)"))
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "template",
            "is_phrase",
            "min_votes",
            "template_place",
            "place - template_place AS diagonal",
            """if(template IS NULL, NULL, struct(
                   place,
                   first,
                   if(get(words, place - 1) = word_before, NULL,
                      slice(words, first + 1, place + reach_on - first)) AS words
            )) AS match""",
        )
    )


def _find_candidate_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's ``candidates``: groups of nearby diagonals with enough votes."""
    group_keys = (*_DOCUMENT_COLUMNS, "template", "is_phrase", "min_votes")
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    # A diagonal that starts at the same template position is a separate occurrence of the notice.
    continues_span = (
        ~F.col("is_phrase")
        & (F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= MAX_SHIFT)
        & (F.col("start") != F.lag("start").over(diagonal_window))
    )
    candidate_expr = "if(votes >= min_votes, struct(template, matches), NULL)"
    return (
        matches.repartition("doc_id", "text_hash")
        .groupBy(*group_keys, "diagonal")
        .agg(
            F.expr("collect_set(match) AS matches"),
            F.expr("min(template_place) AS start"),
        )
        .withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(diagonal_window))
        .groupBy(*group_keys, "span")
        .agg(F.expr("flatten(collect_list(matches)) AS matches"))
        .withColumn("votes", F.size("matches"))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.expr(f"collect_list({candidate_expr}) AS candidates"))
    )


def _word_hashes(texts: ArrowColumn) -> pa.ListArray:
    words = Texts.of(texts).lowered().split(_SEPARATORS)
    return to_lists(words.hashes(), words.offsets)


def _words_by_position(matches: list[dict]) -> dict[int, int]:
    """Merge the context windows of ``matches`` into a map from document position to word hash."""
    words = {}
    for match in matches:
        words.update(enumerate(match["words"] or (), match["first"]))
    return words


def _align_template(
    words: dict[int, int],
    match_range: range,
    template: list[int],
    required: set[int],
    excluded: set[int],
) -> tuple[float, int, int]:
    """Return the score and the first and last positions of the best span covering ``match_range``.

    Ties go to the shortest span. A span must contain all ``required`` words and no ``excluded``
    ones, and may not be truncated just before an excluded word. The score is 0 if none qualifies.
    For each start position, Hyyro's bit-parallel algorithm computes the length of the longest
    common subsequence for all end positions.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(template):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(template)) - 1
    end = max(words) + 1
    best = (0.0, 0, match_range[0], match_range[-1])
    for first in (
        pos
        for pos, word in words.items()
        if pos <= match_range[0] and word in position_masks
    ):
        unmatched, missing = full_mask, set(required)
        for last in range(first, end):
            word = words.get(last)
            if word in excluded:
                break
            missing.discard(word)
            matched = unmatched & position_masks.get(word, 0)
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
            if last < match_range[-1] or missing:
                continue
            if word == template[-1] or not excluded & {
                words.get(last + 1),
                words.get(last + 2),
            }:
                lcs_length = len(template) - unmatched.bit_count()
                length = last - first + 1
                best = max(
                    best,
                    (lcs_length / max(length, len(template)), -length, first, last),
                )
    score, _, first, last = best
    return score, first, last


def _resolve_overlaps(spans: list[dict]) -> list[dict]:
    """Sort spans by position, keeping only the best of each cluster of overlapping notices.

    Overlap is based on the n-gram match range, since a truncated notice can extend into the next.
    """
    spans.sort(key=lambda span: (span["first_word"], span["last_word"], span["label"]))
    notices = [span for span in spans if not span["is_phrase"]]
    notices.sort(key=lambda span: span["voted"][0])
    cluster_starts, max_end = [], -1
    for index, span in enumerate(notices):
        if span["voted"][0] > max_end:
            cluster_starts.append(index)
        max_end = max(max_end, span["voted"][-1])
    best_ids = {
        id(
            max(
                notices[start:end],
                key=lambda s: (s["score"], s["last_word"] - s["first_word"]),
            )
        )
        for start, end in pairwise([*cluster_starts, len(notices)])
    }
    return [span for span in spans if span["is_phrase"] or id(span) in best_ids]
