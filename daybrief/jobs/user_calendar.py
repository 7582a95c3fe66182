"""Maintain a table of each user's active dates, bucketed by user.

Identifying new users requires every user's first active date in the last 90 days. Computing that
from the logs reshuffles all those users on every run. This table keeps a user's dates in one
bucket, so the minimum needs no shuffle; only incoming rows are shuffled, on write. An account has
at most two rows per day however active it is, which prevents bucket skew.

Spark tracks bucketing only in its catalog. A marker file in the table directory records the bucket
count, so any session can register an external table, with a name derived from the path.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.dates import on_dates
from daybrief.jobs.arrivals import process_since_watermark
from daybrief.jobs.upkeep import UserStore
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.skew import broadcast_if_small
from daybrief.sources import files
from daybrief.sources.revisions import DatedTable
from daybrief.sources.scope import Scope
from daybrief.sources.scratch import Scratch
from daybrief.sources.tables import Source

_BUCKETS_MARKER_PREFIX = "_BUCKETS-"
_SCHEMA = "user_id bigint, service string, date date, month date"


class _BucketedMonths(DatedTable):
    def replace(self, df: DataFrame, folder: str, dates: set) -> None:
        """Overwrite the given month partitions through the catalog, with one file per bucket."""
        spark = df.sparkSession
        table_name = register_table(spark, folder)
        num_buckets = _read_bucket_count(spark, folder)
        for month in sorted(dates):
            days = (
                df.filter(F.col("month") == month)
                .drop("month")
                .repartition(num_buckets, "user_id")
            )
            target = f"{table_name} PARTITION (month = DATE'{month}')"
            spark.sql(f"INSERT OVERWRITE {target} SELECT * FROM {{days}}", days=days)


class CalendarStore(UserStore):
    """Erasure and compaction for the user calendar table."""

    table, column = _BucketedMonths("user_calendar", _SCHEMA), "month"

    def holding(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(ids), "user_id", "semi")

    def without(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(ids), "user_id", "anti")


def add_activity(activity: DataFrame, output: str, buckets: int | None = None) -> None:
    """Append active dates not yet in the table. Safe for overlapping, repeated or partial batches.

    The first batch sets the number of ``buckets``, which defaults to one per cluster core. This is
    also the number of read tasks and the maximum number of files a batch adds to a month partition.
    """
    spark = activity.sparkSession
    scratch = Scratch(activity.sparkSession, "calendar")
    if not _read_bucket_count(spark, output):
        initial_buckets = buckets or spark.sparkContext.defaultParallelism
        files.mark(spark, f"{_path(output)}/{_BUCKETS_MARKER_PREFIX}{initial_buckets}")
    num_buckets = _read_bucket_count(spark, output)
    if buckets not in (None, num_buckets):
        raise ValueError(
            f"the calendar in {output} has {num_buckets} buckets, not {buckets}"
        )

    active_days = (
        filter_valid_activity(activity).select("user_id", "service", "date").distinct()
    )
    incoming_df = scratch.save(CalendarStore(spark, output).admit(active_days))
    table_name = register_table(spark, output)
    dates = [day for (day,) in incoming_df.select("date").distinct().collect()]
    month_filter = F.col("month").isin({day.replace(day=1) for day in dates})
    existing_df = _days_per_user(
        spark.table(table_name).filter(month_filter & on_dates(dates)), "known"
    )
    (
        _days_per_user(incoming_df.repartition(num_buckets, "user_id"), "days")
        .join(existing_df, "user_id", "left")
        .selectExpr("user_id", "inline(array_except(days, coalesce(known, array())))")
        .withColumn("month", F.trunc("date", "month"))
        .write.insertInto(table_name)
    )
    scratch.discard(incoming_df)


def update_calendar(
    spark: SparkSession, location: Source, output: str, buckets: int | None = None
) -> None:
    """Update the calendar with the rows loaded since the last watermark."""
    load_batch = partial(add_activity, output=output, buckets=buckets)
    process_since_watermark(spark, location, f"{_path(output)}_taken", load_batch)


def read_calendar(
    spark: SparkSession, output: str, scope: Scope = Scope()
) -> DataFrame:
    """Read ``user_id``, ``service`` and ``date`` for the months in ``scope``, bucketed by user."""
    CalendarStore(spark, output).require_settled()
    first_date, last_date = scope.dates
    month_filter = (
        f"month BETWEEN DATE'{first_date.replace(day=1)}' AND DATE'{last_date}'"
    )
    return spark.table(register_table(spark, output)).filter(month_filter).drop("month")


def register_table(spark: SparkSession, output: str) -> str:
    """Register the table in the session catalog, recover its partitions and return its name."""
    num_buckets = _read_bucket_count(spark, output)
    if not num_buckets:
        raise FileNotFoundError(f"{output} holds no calendar of users yet")
    qualified_path = files.qualified(spark, _path(output))
    name = f"daybrief_calendar_{hashlib.sha256(qualified_path.encode()).hexdigest()[:16]}_{num_buckets}"
    escaped_path = qualified_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({_SCHEMA}) USING parquet PARTITIONED BY (month)
            CLUSTERED BY (user_id) SORTED BY (user_id) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"""
    )
    spark.catalog.recoverPartitions(name)
    return name


def _days_per_user(days: DataFrame, name: str) -> DataFrame:
    return days.groupBy("user_id").agg(
        F.expr(f"collect_set(struct(service, date)) AS {name}")
    )


def _read_bucket_count(spark: SparkSession, output: str) -> int | None:
    names = files.list_child_names(spark, _path(output))
    return next(
        (
            int(n.removeprefix(_BUCKETS_MARKER_PREFIX))
            for n in names
            if n.startswith(_BUCKETS_MARKER_PREFIX)
        ),
        None,
    )


def _path(output: str) -> str:
    return f"{output}/{CalendarStore.table.name}"
