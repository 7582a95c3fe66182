"""Maintain a history table of daily feed metrics, upserted each morning with late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.dates import scheduled_start
from daybrief.operators.activity import with_date, filter_by_load_time
from daybrief.plans.series import build_feed_daily, feed_summary
from daybrief.sources import sinks

_HISTORY_SCHEMA = (
    "date date, run_date date, users bigint, views bigint, likes bigint, ctr double"
)


def upsert_history(feed: DataFrame, run_date: date, output: str) -> None:
    """Overwrite the dates in this run's window using rows loaded before its scheduled start.

    The first run also backfills all earlier dates. The table is partitioned by date, so later runs
    do not open files for other dates. ``feed`` must include the ``loaded_at`` column.
    """
    path = _history_path(output)
    loaded_feed = with_date(filter_by_load_time(feed, None, scheduled_start(run_date)))
    if sinks.is_complete(feed.sparkSession, path):
        daily_metrics = build_feed_daily(loaded_feed, run_date)
        write_fn = sinks.replace_partitions
    else:
        daily_metrics = feed_summary(loaded_feed.filter(F.col("date") < run_date))
        write_fn = sinks.replace_table
    write_fn(daily_metrics.withColumn("run_date", F.lit(run_date)), path, "date")


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per date, with the ``run_date`` that last updated it."""
    return sinks.read_stored(spark, _history_path(output), _HISTORY_SCHEMA)


def _history_path(output: str) -> str:
    return f"{output}/feed_history"
