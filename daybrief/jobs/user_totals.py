"""Maintain lifetime totals per user by incrementally merging numbered batches.

The table version is the number of the last merged batch. Applying a batch and recording it as
applied are therefore a single atomic step, even if the job is interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.operators.activity import filter_valid_activity
from daybrief.sources.sinks import SnapshotTable

_TOTALS_SCHEMA = (
    "user_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, "
    "views bigint, likes bigint, messages bigint"
)


def merge_batch(activity: DataFrame, batch_id: int, output: str) -> bool:
    """Merge batch ``batch_id`` (1, 2, ...) into the totals; return False if already merged.

    Raises ValueError if the batch would leave a gap in the sequence, since the skipped batch would
    be lost.
    """
    totals = _totals_snapshots(activity.sparkSession, output)
    latest_version = totals.latest()
    next_batch_id = (latest_version or 0) + 1
    if batch_id < 1 or batch_id > next_batch_id:
        raise ValueError(f"the next batch to merge is {next_batch_id}, not {batch_id}")
    if batch_id < next_batch_id:
        return False
    increments = filter_valid_activity(activity).selectExpr(
        "user_id",
        "time AS first_time",
        "time AS last_time",
        f"if({m.IS_VIEW}, 1L, 0L) AS views",
        f"if({m.IS_LIKE}, 1L, 0L) AS likes",
        f"if({m.IS_MESSAGE}, 1L, 0L) AS messages",
    )
    merged = (
        totals.read(latest_version)
        .unionByName(increments)
        .groupBy("user_id")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            *m.sum_columns("views", "likes", "messages"),
        )
    )
    totals.write(merged, batch_id)
    return True


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per user, as of the last fully merged batch."""
    return _totals_snapshots(spark, output).current()


def _totals_snapshots(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/user_totals", _TOTALS_SCHEMA)
