"""Log-odds features over hashed text tokens, fitted and applied using only Spark SQL.

A feature is defined by a SQL expression that returns an array of words, each an array of tokens.
Its value is the maximum over words of the mean token log odds. Each feature has a fixed-size lookup
table that is embedded in the query plan as a literal, so scoring needs no join.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybrief.functions.literals import typed_literal

NUM_BUCKETS = 1 << 13
NGRAM_SIZE = 4
# Pseudo-count added to each bucket, split by class prior, so rare tokens have little influence.
SMOOTHING = 2.0


def char_ngrams_by_word_sql(text: str) -> str:
    """Build SQL for the character n-grams of each a-z run in ``text``, with boundary markers."""
    ngrams_sql = f"regexp_extract_all('<' || word || '>', '(?=(.{{{NGRAM_SIZE}}}))', 1)"
    words_sql = f"regexp_extract_all({text}, '[a-z]{{{NGRAM_SIZE - 2},}}', 0)"
    return f"transform({words_sql}, word -> {ngrams_sql})"


@dataclass(frozen=True)
class HashedOdds:
    """Per-feature SQL ``definitions`` and ``tables`` of log odds relative to the class prior."""

    definitions: Mapping[str, str]
    tables: dict[str, list[float]]

    @classmethod
    def learn(
        cls, examples: DataFrame, definitions: Mapping[str, str]
    ) -> tuple["HashedOdds", list["HashedOdds"]]:
        """Fit ``label`` odds, weighted by ``weight``, on all ``examples`` and on each ``half``."""
        map_args = ", ".join(
            f"'{name}', flatten({sql})" for name, sql in definitions.items()
        )
        weight_sums = (
            examples.selectExpr(
                "*", f"explode(map('', array(''), {map_args})) AS (feature, pieces)"
            )
            .withColumn("piece", F.explode(F.array_distinct("pieces")))
            .groupBy(
                "half", "feature", _hash_bucket(F.col("piece")).alias("bucket"), "label"
            )
            .agg(F.expr("sum(weight) AS weight"))
            .collect()
        )
        fold_models = [
            cls._of(definitions, [row for row in weight_sums if row.half == n])
            for n in (0, 1)
        ]
        return cls._of(definitions, weight_sums), fold_models

    @classmethod
    def _of(
        cls, definitions: Mapping[str, str], weight_sums: Sequence[Row]
    ) -> "HashedOdds":
        """Build the tables. The unnamed feature has one token per row, so it gives class totals."""
        weights, totals = Counter(), [1.0, 1.0]
        for row in sorted(weight_sums):
            weights[row.feature, row.bucket, int(row.label)] += row.weight
            totals[int(row.label)] += row.weight * (row.feature == "")
        priors = [SMOOTHING * total / sum(totals) for total in totals]

        def log_odds(name: str, bucket: int) -> float:
            negative, positive = (
                weights[name, bucket, n] / priors[n] + 1 for n in (0, 1)
            )
            return round(math.log(positive / negative), 1)

        tables = {
            name: [log_odds(name, n) for n in range(NUM_BUCKETS)]
            for name in definitions
        }
        return cls(definitions, tables)

    def features(self) -> dict[str, Column]:
        """Return a column expression per feature. A text with no words scores 0."""
        return {name: self._worst_word(name) for name in self.definitions}

    def _worst_word(self, name: str) -> Column:
        table = typed_literal(self.tables[name], "array<double>")

        def mean_log_odds(tokens: Column) -> Column:
            total = F.aggregate(
                tokens, F.lit(0.0), lambda acc, x: acc + table[_hash_bucket(x)]
            )
            return total / F.size(tokens)

        word_scores = F.transform(F.expr(self.definitions[name]), mean_log_odds)
        return F.coalesce(F.array_max(word_scores), F.lit(0.0))


def _hash_bucket(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(NUM_BUCKETS))
