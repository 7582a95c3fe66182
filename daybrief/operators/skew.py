"""Salted and broadcast joins for handling skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.operators.merging import merge_shard

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 10_000
MAX_BROADCAST_ROWS = 100_000
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Salting:
    """A salting plan for joining facts (many rows per ``key``) to a dimension (one or a few).

    Fact rows for each ``hot`` key are distributed across ``pieces`` salt buckets, and the matching
    dimension rows are replicated to every bucket. All other keys join as usual. ``rows`` is the
    number of fact rows measured. Facts with a null key should be filtered out first.
    """

    key: str
    hot: tuple
    pieces: int
    rows: int

    @classmethod
    def measure(cls, facts: DataFrame, key: str) -> "Salting":
        """Detect hot keys: those that would each fill a quarter of a shuffle partition.

        One pass over the key column builds a frequent-items sketch without shuffling by key. No key
        outside the top ``MAX_HOT_KEYS`` can account for 0.1% of the fact rows.
        """
        max_items_tracked = 4 * MAX_HOT_KEYS
        stats = (
            facts.filter(F.col(key).isNotNull())
            .select(key, merge_shard())
            .groupBy("shard")
            .agg(
                F.expr("count(*) AS rows"),
                F.expr(
                    f"approx_top_k_accumulate({key}, {max_items_tracked}) AS sketch"
                ),
            )
            .groupBy(F.lit("all shards"))
            .agg(
                F.expr("sum(rows) AS rows"),
                F.expr("approx_top_k_combine(sketch) AS sketch"),
            )
            .selectExpr("rows", f"approx_top_k_estimate(sketch, {MAX_HOT_KEYS})")
            .first()
        )
        total, top_key_counts = stats or (0, ())
        return cls._of(facts, key, dict(top_key_counts), total)

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str, size: str) -> "Salting":
        """Detect hot keys from a pre-aggregated table whose ``size`` column counts fact rows."""
        key_counts = (
            counts.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(size).alias("size"))
        )
        top_key_counts = key_counts.orderBy(F.desc("size")).take(MAX_HOT_KEYS)
        return cls._of(
            counts, key, dict(top_key_counts), counts.agg(F.sum(size)).first()[0] or 0
        )

    @classmethod
    def _of(
        cls, facts: DataFrame, key: str, top_key_counts: dict, total: int
    ) -> "Salting":
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(total / (4 * num_partitions), MIN_HOT_ROWS)
        hot_keys = {
            value: count for value, count in top_key_counts.items() if count > threshold
        }
        return cls(
            key,
            tuple(hot_keys),
            math.ceil(4 * max(hot_keys.values(), default=1) / threshold),
            total,
        )

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the facts into rows with hot keys and the remaining rows."""
        return facts.filter(self._is_hot()), facts.filter(~self._is_hot())

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add the salt column to the facts.

        The hash includes the input partition ID so that exact duplicates are distributed too.
        Unlike a random salt, it is deterministic across task retries.
        """
        salt = F.pmod(
            F.hash(*facts.columns, F.spark_partition_id()), F.lit(self.pieces)
        )
        return facts.withColumn(SALT_COLUMN, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Add the salt column to the dimension, replicating hot-key rows to every salt bucket."""
        max_salt = F.when(self._is_hot(), self.pieces - 1).otherwise(0)
        return dimension.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted inner, left or left semi join on the key and any columns in ``also``."""
        if how not in ("inner", "left", "left_semi"):
            raise ValueError(f"a {how} join cannot be salted")
        join_keys = [self.key, *also]
        if not self.hot:
            return facts.join(dimension, join_keys, how)
        return (
            self.spread(facts)
            .join(self.replicate(dimension), [*join_keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def keep_listed(
        self, facts: DataFrame, keys: DataFrame, max_keys: int
    ) -> DataFrame:
        """Left semi join the facts to ``keys``, which has at most ``max_keys`` rows.

        A large key set uses a salted shuffle join. A small one is broadcast without salt: the facts
        are not shuffled, and a second join key would make Spark reserve a whole memory page (up to
        64 MB) on the driver, even for very few keys.
        """
        if max_keys <= MAX_BROADCAST_ROWS:
            return facts.join(F.broadcast(keys), self.key, "left_semi")
        return self.join(facts, force_shuffle_join(keys), "left_semi")

    def _is_hot(self) -> Column:
        return F.col(self.key).isin(list(self.hot))


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a salted join, detecting hot keys with one extra pass over the key column of ``facts``."""
    return Salting.measure(facts, key).join(facts, dimension, how)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Broadcast join a materialized ``dimension`` if it is small; otherwise salt the first key."""
    if _is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    return Salting.measure(facts, keys[0]).join(facts, dimension, how, also=keys[1:])


def add_membership_flags(
    facts: DataFrame, members: DataFrame, flags: dict[str, str]
) -> DataFrame:
    """For each key column in ``flags``, add a flag for whether its value is in ``members``.

    ``members`` must be distinct and is broadcast if small. Otherwise, hot keys are salted, and null
    keys, which never match, are distributed across partitions.
    """
    can_broadcast = _is_broadcastable(members)
    flagged = facts
    for key, flag in flags.items():
        lookup = members.toDF(key).withColumn(flag, F.lit(True))
        if can_broadcast:
            flagged = flagged.join(F.broadcast(lookup), key, "left")
            continue
        salting = Salting.measure(facts, key)
        null_key_salt = F.hash(*facts.columns, F.spark_partition_id())
        salt = F.when(F.col(key).isNull(), null_key_salt).otherwise(F.col(SALT_COLUMN))
        salted = salting.spread(flagged).withColumn(SALT_COLUMN, salt)
        flagged = salted.join(
            salting.replicate(lookup), [key, SALT_COLUMN], "left"
        ).drop(SALT_COLUMN)
    return flagged.select(*facts.columns, *flags.values()).fillna(
        False, list(flags.values())
    )


def broadcast_if_small(
    df: DataFrame, derived_from: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its row count is small; otherwise return it unchanged.

    This assumes narrow rows. If ``df`` packs many values into arrays, pass its source table as
    ``derived_from`` to count that instead.
    """
    return (
        F.broadcast(df)
        if _is_broadcastable(df if derived_from is None else derived_from)
        else df
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is collected to the driver.

    Spark decides to broadcast based on compressed size, so millions of IDs can look like a small
    table.
    """
    return df.hint("merge")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
