"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Parsing, feature extraction, training and scoring all use Spark SQL expressions and aggregations.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from daybrief.llm.hashed_odds import HashedOdds, char_ngrams_by_word_sql
from daybrief.operators.skew import lookup_join
from daybrief.sources.scratch import Scratch

# Words that mark a host as gambling, pornography, drug selling, advertising or spam.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_FILE_SUFFIX_SQL = "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1)"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[.]')",
    "path_depth": "regexp_count(path, '/[^/]')",
    "longest_host_label": "array_max(transform(split(host, '[.]'), part -> length(part)))",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
    "host_suffix_length": "length(substring_index(host, '.', -1))",
    "host_suffix_is_common": "int(host RLIKE '[.](com|org|net|edu|gov|[a-z]{2})$')",
    "file_suffix_length": f"length({_FILE_SUFFIX_SQL})",
}
# Learned features: the odds of the highest-risk word, and of the host and file suffixes.
_LEARNT_FEATURES = {
    "host_word_odds": char_ngrams_by_word_sql("host"),
    "path_word_odds": char_ngrams_by_word_sql("lower(path || ' ' || query)"),
    "host_suffix_odds": "array(array(substring_index(host, '.', -1)))",
    "file_suffix_odds": f"array(array(lower({_FILE_SUFFIX_SQL})))",
}
FEATURES = (*_LEXICAL_FEATURES, "url_entropy", "host_entropy", *_LEARNT_FEATURES)

# Prefixes for the word inserted into a contrastive example; * is replaced by pseudorandom letters.
_HOST_PREFIXES = ("", "www.", "*-", "*.")


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return in_domain & F.col("path").startswith(self.path)


class UrlModel(NamedTuple):
    """Learned ``odds`` for character n-grams and suffixes, and ``trees`` trained on all features."""

    odds: HashedOdds
    trees: BoostedTrees


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule takes precedence, with ties going to ``block``. If no rule matches,
    ``rule`` is null and the URL is blocked if its ``block_score`` exceeds ``threshold``. URLs are
    never truncated. Duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored.
    """
    features_df = _with_features(_parse_urls(pages, "page_id")).withColumns(
        model.odds.features()
    )
    scored_df = features_df.withColumn("score", model.trees.probability())
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored_df.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
        F.col("score").alias("block_score"),
    )


def fit_url_model(
    labelled_df: DataFrame,
    trees: int = 12,
    max_depth: int = 3,
    learning_rate: float = 0.4,
) -> UrlModel:
    """Train a model on all rows of ``url`` and ``label`` (1 to block, 0 to allow).

    Each host has equal weight, split across its rows, including duplicates. The trees are trained
    on out-of-fold odds from a two-fold split by host, matching how unseen hosts are scored.

    Rows with any other label are ignored, and a null URL is treated as an empty string. A model
    trained on no rows blocks nothing.
    """
    scratch = Scratch(labelled_df.sparkSession, "urls")
    parsed_df = _parse_urls(labelled_df.filter(F.col("label").isin(0, 1)), "label")
    host_weights = scratch.save(
        parsed_df.groupBy("host").agg(F.expr("1 / count(*) AS weight"))
    )
    weighted_df = lookup_join(parsed_df, host_weights, ["host"], "inner")
    examples = scratch.advance(
        host_weights, weighted_df.withColumn("half", F.expr("xxhash64(host) & 1"))
    )
    odds, odds_by_fold = HashedOdds.learn(examples, _LEARNT_FEATURES)
    in_fold_0 = F.col("half") == 0
    fold_0, fold_1 = (fold_odds.features() for fold_odds in odds_by_fold)
    out_of_fold = {
        name: F.when(in_fold_0, fold_1[name]).otherwise(fold_0[name])
        for name in _LEARNT_FEATURES
    }
    features_df = _with_features(examples).withColumns(out_of_fold)
    model = UrlModel(
        odds, fit_boosted_trees(features_df, FEATURES, trees, max_depth, learning_rate)
    )
    scratch.discard(examples)
    return model


def label_by_lists(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return ``url`` and ``label`` for the pages that keywords and rules can label automatically.

    A URL whose host contains one of ``abuse_words`` as a whole word is labelled 1 (block). Any
    other URL that a rule allows is labelled 0 (allow). Block rules produce no examples, since they
    may reflect a policy unrelated to the lexical features of unwanted URLs.
    """
    label = F.when(_host_contains_word(abuse_words), 1).when(
        _longest_matching_rule(rules)["verdict"] == "allow", 0
    )
    return _parse_urls(pages).select("url", label.alias("label")).dropna()


def generate_contrastive_examples(
    pages: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS, num_pairs: int = 8
) -> DataFrame:
    """Generate ``num_pairs`` block/allow URL pairs for each crawled host without an abuse word.

    List-based labels may correlate with spurious features, such as the presence of a hyphen. Both
    URLs in a pair have the same structure and length, but one has an abuse word where the other has
    pseudorandom letters. This forces the model to distinguish them by the word's spelling alone.
    """

    def random_choice(options: Sequence[str], salt: str) -> Column:
        return F.lit(list(options))[
            F.expr(f"pmod(hash(host, pair, '{salt}'), {len(options)})")
        ]

    def random_letters(salt: str, length: Column | int) -> Column:
        base_26 = F.expr(
            f"lower(reverse(conv(xxhash64(host, pair, '{salt}'), 10, 26)))"
        )
        return F.substring(F.translate(base_26, string.digits, "qrstuvwxyz"), 1, length)

    word = random_choice(abuse_words, "word")
    word_prefix = F.replace(
        random_choice(_HOST_PREFIXES, "lead"), F.lit("*"), random_letters("lead", 5)
    )
    inserted = F.when(F.col("label") == 1, word).otherwise(
        random_letters("word", F.length(word))
    )
    prefix = F.concat(word_prefix, inserted, random_choice(".-", "joint"))
    return (
        _parse_urls(pages)
        .filter((F.col("host") != "") & ~_host_contains_word(abuse_words))
        .groupBy("host")
        .agg(F.expr("min(url) AS url"))
        .withColumn("pair", F.explode(F.lit(list(range(num_pairs)))))
        .withColumn("label", F.explode(F.lit([0, 1])))
        .select(
            F.overlay("url", prefix, F.instr("url", "://") + 3, 0).alias("url"), "label"
        )
    )


def _host_contains_word(words: Sequence[str]) -> Column:
    word_pattern = "|".join(map(re.escape, words)) or "(?!)"
    return F.col("host").rlike(f"(?<![a-z])({word_pattern})(?![a-z])")


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    def extract(pattern: str) -> Column:
        return F.regexp_extract("url", pattern, 1)

    host = F.translate(
        extract("://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase
    )
    return df.select(
        *passthrough_cols, F.coalesce(F.col("url"), F.lit("")).alias("url")
    ).withColumns(
        {
            "host": host,
            "path": extract("://[^/?#]*([^?#]*)"),
            "query": extract(r"^[^?#]*\?([^#]*)"),
        }
    )


def _with_features(parsed_df: DataFrame) -> DataFrame:
    entropies = {f"{name}_entropy": _entropy_sql(name) for name in ("url", "host")}
    return parsed_df.withColumns(
        {name: F.expr(sql) for name, sql in (_LEXICAL_FEATURES | entropies).items()}
    )


def _entropy_sql(column: str) -> str:
    """Return SQL for the Shannon entropy of each string in ``column``, in bits per character."""
    symbols = f"array_distinct(regexp_extract_all({column}, '(?s).', 0))"
    frequencies = f"transform({symbols}, s -> 1 - length(replace({column}, s)) / length({column}))"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    rule_matches = [
        F.when(rule.fits(), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )
