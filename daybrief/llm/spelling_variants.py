"""Group rare spelling variants under a more frequent word at edit distance 1.

IDs are assigned to the nodes of two tries, one over the vocabulary and one over the reversed words.
A split of a word is then a pair of integers: its prefix node and its suffix node (Belazzougui,
"Faster and space-optimal edit distance 1 dictionary", 2009). A split either skips one code point
or falls between two.

Two words differ by a substitution if and only if skipping a code point in each gives the same pair.
They differ by an insertion if and only if a skipping split of the longer word equals a non-skipping
split of the shorter. Matches need no verification, and the number of words sharing a pair is at
most the alphabet size plus one.
"""

import string
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm.corpus import select_id_and_text
from daybrief.llm.tries import assign_node_ids
from daybrief.sources.scratch import Scratch

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
_LETTER_PATTERN = "[A-Za-zÀ-ÿ]"


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin letters.

    Only A-Z is lowercased. Texts are never truncated, and null or empty texts produce no rows.
    Duplicate rows are not removed, null IDs are preserved, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}+"), 0
    )
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    is_ascii = F.octet_length("run") == F.length("run")
    return (
        select_id_and_text(documents)
        .select("doc_id", F.explode(matches).alias("run"))
        .select(
            "doc_id",
            F.when(is_ascii, F.lower("run")).otherwise(ascii_lowercased).alias("word"),
        )
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` per distinct ``word``.

    Each input row is one occurrence of ``word``; other columns are ignored. Only non-null words
    with at least ``min_length`` code points and ``min_count`` occurrences are included, with no
    maximum length. Two words are neighbours if they differ by one inserted, deleted or substituted
    code point, and ``n_near`` is a word's neighbour count.

    A word's ``form`` is its most frequent neighbour (ties go to the first in code point order),
    provided it is at least ``min_ratio`` times as frequent. Otherwise ``form`` and its count
    ``form_n`` are null. Following ``form`` links transitively gives the ``root``; a word with no
    form is its own root. Empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    scratch = Scratch(occurrences.sparkSession, "variants")
    vocabulary = scratch.save(
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.expr("count(*) AS n"))
        .filter(F.col("n") >= min_count)
    )
    words = scratch.save(_with_trie_paths(vocabulary, scratch))
    meets_min_ratio = F.col("best.n") >= min_ratio * F.col("n")
    linked_words = scratch.save(
        words.join(
            _aggregate_neighbours(_find_shared_splits(words)), "word_id", "left"
        ).select(
            "word_id",
            "word",
            "n",
            F.expr("coalesce(n_near, 0) AS n_near"),
            F.when(meets_min_ratio, -F.col("best.precedence")).alias("form_id"),
        )
    )
    scratch.discard(vocabulary, words)
    return _propagate_roots(linked_words, scratch).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_trie_paths(vocabulary: DataFrame, scratch: Scratch) -> DataFrame:
    """Add an ordered ``word_id`` and the trie node IDs of shared ``prefixes`` and ``suffixes``."""
    prefix_paths = assign_node_ids(vocabulary.selectExpr("word AS key"), scratch)
    suffix_paths = assign_node_ids(
        vocabulary.selectExpr("reverse(word) AS key"), scratch
    )
    return vocabulary.join(
        prefix_paths.toDF("word", "word_id", "prefixes"), "word"
    ).join(suffix_paths.selectExpr("reverse(key) AS word", "path AS suffixes"), "word")


def _find_shared_splits(words: DataFrame) -> DataFrame:
    """Return the splits whose ``prefix`` and ``suffix`` each also occur in another word.

    Deleting any letter in a run of identical letters gives the same word, so ``shortens`` is set
    only for the first.
    """
    min_pos = "greatest(kept - size(suffixes) + 1, 0)"
    max_pos = "least(kept, size(prefixes) - 1)"
    return (
        words.selectExpr("*", "regexp_extract_all(word, '(?s).', 0) AS letters")
        .selectExpr("*", "explode(array(false, true)) AS skips")
        .selectExpr("*", "size(letters) - int(skips) AS kept")
        .selectExpr(
            "*",
            f"explode(if({min_pos} <= {max_pos}, sequence({min_pos}, {max_pos}), NULL)) AS at",
        )
        .selectExpr(
            "prefixes[at] AS prefix",
            "suffixes[kept - at] AS suffix",
            "word_id",
            "n",
            "skips",
            "skips AND NOT get(letters, at) <=> get(letters, at - 1) AS shortens",
        )
    )


def _aggregate_neighbours(splits: DataFrame) -> DataFrame:
    """Return the neighbour count and ``best`` candidate for each word that has neighbours.

    ``best`` is the most frequent among the word and its neighbours. A window over (prefix, suffix)
    computes each pair's word count and best word in one shuffle, without materializing word pairs.
    """
    split_window = Window.partitionBy("prefix", "suffix")
    n_skipping = F.count_if("skips").over(split_window)
    n_shorter = F.when(
        F.col("shortens"), F.count("*").over(split_window) - n_skipping
    ).otherwise(0)
    n_longer = F.count_if("shortens").over(split_window)
    return (
        splits.select(
            "word_id",
            F.when(F.col("skips"), n_skipping - 1 + n_shorter)
            .otherwise(n_longer)
            .alias("met"),
            F.expr("max(struct(n, -word_id AS precedence))")
            .over(split_window)
            .alias("best"),
        )
        .filter("met > 0")
        .groupBy("word_id")
        .agg(F.expr("sum(met) AS n_near"), F.expr("max(best) AS best"))
    )


def _propagate_roots(linked_words: DataFrame, scratch: Scratch) -> DataFrame:
    """Propagate each root to its variants, one tree level at a time.

    Counts shrink by at least the minimum ratio per level, so the trees are shallow. Joining on the
    form, whose children are all direct neighbours, prevents a root with many descendants from
    becoming a hot key.
    """
    null_form_cols = ("string(NULL) AS form", "bigint(NULL) AS form_n")
    levels = [
        linked_words.filter("form_id IS NULL").selectExpr(
            "*", *null_form_cols, "word AS root"
        )
    ]
    while not levels[-1].isEmpty():
        parents = levels[-1].selectExpr(
            "word_id AS form_id", "word AS form", "n AS form_n", "root"
        )
        levels.append(scratch.save(linked_words.join(parents, "form_id")))
    return reduce(DataFrame.unionByName, levels)
