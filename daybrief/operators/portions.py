"""Repartition by row count so that larger inputs get more tasks rather than larger tasks.

Spark sizes tasks by compressed bytes. Log rows compress to a few bytes each, so a task receives
millions of them, yet each row it holds in memory takes a hundred bytes or more.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.operators.skew import Salting

ROWS_PER_TASK = 500_000
_GROUP_COLUMN = "_group"


def repartition_by_size(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``ROWS_PER_TASK`` rows per task.

    ``size`` is the total number of rows held across all tasks.
    """
    if size <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(size / ROWS_PER_TASK)), *keys)


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` on high-cardinality keys, with nearly one group per row.

    Map-side aggregation would hold a whole input split in memory for little benefit, so rows are
    shuffled first. One extra pass counts the rows and detects groups large enough to skew that
    shuffle; those groups are still pre-aggregated map-side. Keys may be null.
    """
    hashed = df.withColumn(_GROUP_COLUMN, F.xxhash64(*keys))
    salting = Salting.measure(hashed, _GROUP_COLUMN)
    skewed, non_skewed = salting.split(hashed)
    aggregated = (
        repartition_by_size(non_skewed.drop(_GROUP_COLUMN), keys, salting.rows)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        aggregated.unionByName(skewed.groupBy(*keys).agg(*aggregates))
        if salting.hot
        else aggregated
    )
