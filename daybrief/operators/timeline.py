"""Skew-aware lag and as-of operations over each key's time-ordered rows.

Non-skewed keys use one shuffle and a regular window. That would put the entire history of a hot key
(e.g. a shared account) in one task, so hot keys are deduplicated before the shuffle and split into
time buckets that are processed in parallel. Only one or two rows per bucket enter the per-key
window. The ``at`` column holds the timestamp in microseconds, and keys must be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.clock import MINUTE, floor_to
from daybrief.operators.portions import repartition_by_size
from daybrief.operators.skew import Salting

TIME_BUCKET_SIZE = 10 * MINUTE


def with_previous_row(
    df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and add ``previous``, the ``at`` and ``tiebreak`` of the key's preceding row.

    ``keys``, ``at`` and ``tiebreak`` together must determine all other columns.
    """
    order_cols = ["at", *tiebreak]
    previous_row = F.lag(F.struct(*order_cols))
    salting = Salting.measure(df, keys[0])
    skewed_df, non_skewed_df = salting.split(df)
    non_skewed_result_df = (
        non_skewed_df.repartition(*keys)
        .distinct()
        .withColumn(
            "previous",
            previous_row.over(Window.partitionBy(*keys).orderBy(*order_cols)),
        )
    )
    if not salting.hot:
        return non_skewed_result_df

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*order_cols)
    # Each bucket's first and last rows share one partition per key; other rows stay in their bucket.
    interior_bucket = F.expr("if(previous IS NULL OR _next IS NULL, NULL, _slot)")
    boundary_window = Window.partitionBy(*keys, interior_bucket).orderBy(*order_cols)
    return non_skewed_result_df.unionByName(
        skewed_df.distinct()
        .withColumn("_slot", floor_to("at", TIME_BUCKET_SIZE))
        .withColumns(
            {
                "previous": previous_row.over(bucket_window),
                "_next": F.lead("at").over(bucket_window),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", previous_row.over(boundary_window))
        )
        .drop("_slot", "_next")
    )


def match_as_of(df: DataFrame, keys: Sequence[str], marks: str, asks: str) -> DataFrame:
    """As-of join probe rows (SQL condition ``asks``) to marker rows (SQL condition ``marks``).

    Returns one row per key and ``at`` of the probe rows. ``copies`` is the probe row count, and
    ``marked_at`` is the latest marker timestamp at or before ``at`` (unbounded lookback), or null.
    """

    def aggregate_by_timestamp(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*keys, "at").agg(
            F.expr("count_if(asks) AS copies"),
            F.expr("if(bool_or(marks), at, NULL) AS mark"),
        )

    flagged_df = df.selectExpr(*keys, "at", f"{marks} AS marks", f"{asks} AS asks")
    salting = Salting.measure(flagged_df, keys[0])
    skewed_df, non_skewed_df = salting.split(flagged_df)
    partitioned_df = repartition_by_size(non_skewed_df, keys, salting.rows)
    matched_df = _forward_fill_marks(
        aggregate_by_timestamp(partitioned_df), keys
    ).filter("copies > 0")
    if salting.hot:
        matched_df = matched_df.unionByName(
            _match_as_of_bucketed(aggregate_by_timestamp(skewed_df), keys)
        )
    return matched_df


def _forward_fill_marks(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*partition_cols).orderBy("at")
    return df.withColumn("marked_at", F.max("mark").over(running_window)).drop("mark")


def _match_as_of_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucket_keys = [*keys, "slot"]
    filled_df = _forward_fill_marks(
        df.withColumn("slot", floor_to("at", TIME_BUCKET_SIZE)), bucket_keys
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        filled_df.groupBy(bucket_keys)
        .agg(
            F.expr("max(marked_at) AS last_mark"),
            F.expr("bool_or(copies > 0 AND marked_at IS NULL) AS is_needed"),
        )
        .withColumn("carried", F.max("last_mark").over(preceding_window))
        .filter("is_needed AND carried IS NOT NULL")
    )
    return (
        filled_df.filter("copies > 0")
        .join(carryover_df, bucket_keys, "left")
        .selectExpr(*keys, "at", "copies", "coalesce(marked_at, carried) AS marked_at")
    )
