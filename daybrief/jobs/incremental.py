"""Count active and new users incrementally, so each run reads one day of logs instead of 90.

The state table has one row per user with an array of active dates. Dates older than the lookback
are evicted, which bounds both array and table size. Each run writes a state snapshot versioned by
its run date and can be rerun from that snapshot.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import (
    LOOKBACK_DAYS,
    WINDOW_DAYS,
    days_before,
    in_days_before,
    scheduled_start,
)
from daybrief.operators.activity import filter_valid_activity, filter_by_load_time
from daybrief.sources.sinks import SnapshotTable, read_stored, replace_partition

_COUNTS_SCHEMA = "run_date date, date date, users bigint, new_users bigint"


def count_users_incrementally(activity: DataFrame, run_date: date, output: str) -> None:
    """Merge rows loaded since the last run's start into the state and write the daily counts.

    Run dates may be skipped, but a new run cannot precede a completed one. ``activity`` must
    include the ``loaded_at`` column.
    """
    min_date = days_before(run_date, LOOKBACK_DAYS)
    recent_df = filter_valid_activity(activity).filter(F.col("date") >= min_date)
    state = SnapshotTable(
        activity.sparkSession, f"{output}/active_dates", _active_dates(recent_df).schema
    )
    version = int(f"{run_date:%Y%m%d}")
    if not state.has(version):
        previous_version = state.latest()
        if previous_version is not None and previous_version > version:
            raise ValueError(f"the stored state is already past the run of {run_date}")
        watermark = previous_version and scheduled_start(
            date.fromisoformat(str(previous_version))
        )
        updates_df = _active_dates(
            filter_by_load_time(recent_df, watermark, scheduled_start(run_date))
        )
        state.write(
            _merge_active_dates(state.read(previous_version), updates_df, min_date),
            version,
        )
    counts = _daily_counts(state.read(version), run_date)
    replace_partition(counts, f"{output}/user_counts", "run_date", run_date)


def read_user_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return ``users`` and ``new_users`` for every date in each run's window, as of that run."""
    return read_stored(spark, f"{output}/user_counts", _COUNTS_SCHEMA)


def _active_dates(activity: DataFrame) -> DataFrame:
    return activity.groupBy("user_id").agg(F.expr("collect_set(date) AS dates"))


def _merge_active_dates(
    state_df: DataFrame, updates_df: DataFrame, min_date: date
) -> DataFrame:
    merged_dates = F.expr("coalesce(array_union(dates, arrived), dates, arrived)")
    return (
        state_df.join(
            updates_df.withColumnRenamed("dates", "arrived"), "user_id", "full"
        )
        .select(
            "user_id",
            F.filter(merged_dates, lambda day: day >= min_date).alias("dates"),
        )
        .filter("size(dates) > 0")
    )


def _daily_counts(state_df: DataFrame, run_date: date) -> DataFrame:
    return (
        state_df.selectExpr("dates", "array_min(dates) AS first_date")
        .selectExpr("first_date", "explode(dates) AS date")
        .filter(in_days_before(run_date, WINDOW_DAYS))
        .groupBy("date")
        .agg(
            F.expr("count(*) AS users"), m.count_where("date = first_date", "new_users")
        )
    )
